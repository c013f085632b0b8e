"""Legacy re-post jobs: pending ledger grades confirmed by an old-system grade record are
posted again with the legacy grade date, and the replies folded back into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.config import DEFAULT, Config
from marksync.functions.dates import normalize_grade_date
from marksync.functions.requests import grade_request, student_search_request
from marksync.operators import ledger as L
from marksync.operators import linkage as K
from marksync.operators import replies as R
from marksync.plans.backlog import HELD, REQUEST, post_outcomes
from marksync.session import new_run_dir
from marksync.sources.sinks import write_csv, write_table
from marksync.sources.tables import Tables


def legacy_matches(t: Tables) -> DataFrame:
    return K.match_legacy_grades(t.ledger, t.legacy_grades, t.legacy_enrolments)


def plan_legacy(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """One row per surviving (ledger id, normalised legacy date): a grade request with the
    ledger's student, section id and grade, or 'held' when the legacy date is unreadable.
    Grades are always posted, never dropped."""
    kept = K.dedupe_legacy_matches(legacy_matches(t)).select(
        "sid", normalize_grade_date(F.col("gradedate"), cfg.grade_date_formats).alias("finaldate")
    ).distinct()
    rows = t.ledger.select("id", "x_number", "coursenumber", "sectionnumber", "csobjectid",
                           "grade")
    j = kept.join(rows, kept["sid"] == rows["id"])
    held = F.col("finaldate").isNull()
    return j.select(
        "id", "x_number", "coursenumber", "sectionnumber", "grade", "finaldate",
        F.when(held, HELD).otherwise(REQUEST).alias("outcome"),
        F.when(~held, grade_request(F.col("finaldate"), F.col("csobjectid"), F.col("x_number"),
                                    F.col("grade"))).alias("body"),
    )


def repost_legacy(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Legacy re-post run: writes the outbox before any send."""
    out = new_run_dir(spark, "repost_legacy")
    return write_table(plan_legacy(Tables(spark, tables_dir), cfg), f"{out}/outbox")


def settled_legacy(t: Tables, cfg: Config = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The next ledger after the legacy re-posts' grade replies, and the audit lines."""
    sent = plan_legacy(t, cfg).filter(F.col("outcome") == REQUEST)
    sent_ids = sent.select(F.col("id").alias("sid")).distinct()
    outcomes = post_outcomes(t.registrar_replies.filter(F.col("kind") == R.GRADE)).join(
        sent_ids, "sid", "left_semi")
    ledger = L.apply_outcomes(t.ledger, outcomes, cfg.as_of, cfg.zone)
    audit = sent.join(outcomes, sent["id"] == outcomes["sid"]).select(
        "id", "x_number", "coursenumber", "sectionnumber", "grade", "finaldate", "poststatus",
        "reason", F.round(F.col("elapsed"), 2).alias("elapsed"),
    )
    return ledger, audit


def settle_legacy(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Folds the legacy re-posts' replies into the ledger; writes the audit CSV and the next
    ledger version."""
    out = new_run_dir(spark, "settle_legacy")
    ledger, audit = settled_legacy(Tables(spark, tables_dir), cfg)
    write_csv(write_table(audit, f"{out}/audit"), f"{out}/audit_csv")
    return write_table(ledger, f"{out}/ledger")


def match_legacy_grades(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return legacy_matches(Tables(spark, tables_dir))


def dedupe_legacy_matches(spark: SparkSession, tables_dir: str,
                          cfg: Config = DEFAULT) -> DataFrame:
    kept = K.dedupe_legacy_matches(legacy_matches(Tables(spark, tables_dir)))
    return K.number_legacy_matches(kept)


def legacy_mismatches(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return K.legacy_mismatches(t.ledger, t.legacy_grades, t.legacy_enrolments)


def match_students_by_email(spark: SparkSession, tables_dir: str,
                            cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return K.match_students_by_email(t.legacy_grades, t.learners)


def student_search_requests(spark: SparkSession, tables_dir: str,
                            cfg: Config = DEFAULT) -> DataFrame:
    """A registrar search for every legacy grade holder whose email no known student has."""
    t = Tables(spark, tables_dir)
    return K.student_search_emails(t.legacy_grades, t.learners).select(
        "email", "records", student_search_request(F.col("email")).alias("body"))


def student_identities(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """All identifiers of each person, to find grades that could go to two student numbers."""
    t = Tables(spark, tables_dir)
    return K.student_identities(t.learners, t.legacy_grades, t.legacy_enrolments)
