"""Posting jobs: derive postings, resolve their sections, and plan the registrar requests.

* scheduled runs (letter hourly, pass daily) post recent evidence and hold what cannot be
  sent: no letter, a section the registrar does not list or match, or a course key that does
  not split cleanly (scheduled runs rebuild the key from its parts);
* on-demand runs post chosen courses over all time, using the real course key.

The outbox and the held rows are written before anything is sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.config import DEFAULT, Config
from marksync.functions.keys import rebuild_key
from marksync.functions.numbering import number_within
from marksync.functions.requests import course_update_request, grade_request
from marksync.operators import postings as P
from marksync.operators import reports as R
from marksync.operators.eligibility import LETTER, PASS
from marksync.operators.replies import NO_EXACT_MATCH, UNLISTED, section_resolutions
from marksync.session import new_run_dir
from marksync.sources.sinks import write_table
from marksync.sources.tables import Tables

REQUEST, HELD, COURSE_UPDATE = "request", "held", "course_update"


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def letter_assignment_postings(spark: SparkSession, tables_dir: str,
                               cfg: Config = DEFAULT) -> DataFrame:
    return P.public(P.assignment_postings(_tables(spark, tables_dir), cfg))


def letter_quiz_postings(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return P.public(P.quiz_postings(_tables(spark, tables_dir), cfg))


def letter_postings(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The letter program's final postings over the look-back window."""
    return P.public(P.letter_postings(_tables(spark, tables_dir), cfg))


def pass_postings(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The pass program's postings over the look-back window."""
    return P.public(P.pass_postings(_tables(spark, tables_dir), cfg))


def _with_resolution(postings: DataFrame, replies: DataFrame, cfg: Config) -> DataFrame:
    res = section_resolutions(replies, cfg.section_page_size)
    return postings.join(res, ["coursenumber", "sectionnumber"], "left").withColumn(
        "resolution", F.coalesce(F.col("resolution"), F.lit(UNLISTED))
    )


def _held_reason(check_roundtrip: bool) -> Column:
    reason = (
        F.when(F.col("finallettergrade").isNull(), "no_letter")
        .when(F.col("resolution") == UNLISTED, UNLISTED)
        .when(F.col("resolution") == NO_EXACT_MATCH, NO_EXACT_MATCH)
    )
    if check_roundtrip:
        ok = F.coalesce(
            rebuild_key(F.col("coursenumber"), F.col("sectionnumber")) == F.col("idnumber"),
            F.lit(False),
        )
        reason = reason.when(~ok, "key_not_roundtrip")
    return reason


def _body(finaldate="finaldate") -> Column:
    return grade_request(F.col(finaldate), F.col("csobjectid"), F.col("x_number"),
                         F.col("finallettergrade"))


def resolve_postings(postings: DataFrame, replies: DataFrame, cfg: Config) -> DataFrame:
    """Postings with their section's registrar id, resolution and, if they cannot be sent,
    the first reason that applies."""
    return _with_resolution(postings, replies, cfg).withColumn("held_reason", _held_reason(True))


def plan_resolved(p: DataFrame) -> DataFrame:
    """One row per resolved posting ('request' with a numbered body, or 'held' with a
    reason), plus one 'course_update' row per course with an unlisted section, asking to
    make it Public."""
    requests = number_within(
        p.filter(F.col("held_reason").isNull()), ["coursenumber", "sectionnumber"],
        [F.col("x_number").asc_nulls_first(), F.col("uniqer").asc_nulls_last(),
         F.col("finallettergrade").asc_nulls_last(), F.col("finaldate").asc_nulls_last()],
        name="seq",
    ).select(
        F.lit(REQUEST).alias("outcome"), "coursenumber", "sectionnumber", "x_number",
        "finallettergrade", "seq", "held_reason", _body().alias("body"),
    )
    held = p.filter(F.col("held_reason").isNotNull()).select(
        F.lit(HELD).alias("outcome"), "coursenumber", "sectionnumber", "x_number",
        "finallettergrade", F.lit(None).cast("bigint").alias("seq"), "held_reason",
        F.lit(None).cast("string").alias("body"),
    )
    updates = p.filter(
        (F.col("resolution") == UNLISTED) & F.col("coursenumber").isNotNull()
    ).select("coursenumber").distinct().select(
        F.lit(COURSE_UPDATE).alias("outcome"), "coursenumber",
        F.lit(None).cast("string").alias("sectionnumber"),
        F.lit(None).cast("string").alias("x_number"),
        F.lit(None).cast("string").alias("finallettergrade"),
        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("held_reason"),
        course_update_request(F.col("coursenumber"), F.lit(None).cast("string"),
                              F.lit("Public")).alias("body"),
    )
    return requests.unionByName(held).unionByName(updates)


def plan_sync(postings: DataFrame, replies: DataFrame, cfg: Config) -> DataFrame:
    """The whole plan of a scheduled run, as one lazy DataFrame."""
    return plan_resolved(resolve_postings(postings, replies, cfg))


def run_sync(t: Tables, cfg: Config, program: str, out_dir: str) -> DataFrame:
    """Scheduled run of one program. The resolved postings are stored first (the plan's three
    parts all read them, so they are derived once), then the plan under ``out_dir/plan``, one
    folder per outcome: ``outcome=request`` and ``outcome=course_update`` are the outbox,
    ``outcome=held`` the held rows with their reasons. Nothing is sent before both exist."""
    postings = P.letter_postings(t, cfg) if program == LETTER else P.pass_postings(t, cfg)
    resolved = write_table(resolve_postings(postings, t.registrar_replies, cfg),
                           f"{out_dir}/postings")
    return write_table(plan_resolved(resolved), f"{out_dir}/plan", partition_by=("outcome",))


def outbox_of(plan: DataFrame) -> DataFrame:
    """The requests and course updates of a stored plan."""
    return plan.filter(F.col("outcome") != HELD)


def sync_letter_program(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Hourly letter-program run."""
    return run_sync(_tables(spark, tables_dir), cfg, LETTER, new_run_dir(spark, "sync_letter"))


def sync_pass_program(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Daily pass-program run."""
    return run_sync(_tables(spark, tables_dir), cfg, PASS, new_run_dir(spark, "sync_pass"))


def plan_course_postings(t: Tables, cfg: Config, chosen: DataFrame) -> DataFrame:
    """On-demand posting for the chosen courses (a DataFrame with an ``id`` column), routed
    by program, over all time and with the real course key; each course is derived on its own.
    A course in both category lists
    is a letter course, so it is left out of the pass branch."""
    cfg = cfg.all_time()
    letter = P.letter_postings(t, cfg, chosen, each_course=True).withColumn("program", F.lit(LETTER))
    letter_ids = t.courses.filter(
        F.col("category").isin(list(cfg.letter_categories)) if cfg.letter_categories
        else F.lit(False)).select("id")
    pass_chosen = chosen.select("id").join(letter_ids, "id", "left_anti")
    passed = P.pass_postings(t, cfg, pass_chosen, each_course=True).withColumn("program", F.lit(PASS))
    both = letter.select(*P.WIDE_COLUMNS, "program").unionByName(
        passed.select(*P.WIDE_COLUMNS, "program"))
    p = _with_resolution(both, t.registrar_replies, cfg).withColumn(
        "held_reason", _held_reason(False))
    return p.select(
        "courseid", "program", "coursenumber", "sectionnumber", "x_number", "finallettergrade",
        "finaldate",
        F.when(F.col("held_reason").isNull(), REQUEST).otherwise(HELD).alias("outcome"),
        "held_reason",
        F.when(F.col("held_reason").isNull(), _body()).alias("body"),
    )


def post_course_grades(spark: SparkSession, tables_dir: str, chosen: DataFrame,
                       cfg: Config = DEFAULT) -> DataFrame:
    """On-demand posting for chosen courses; the plan is written before any send."""
    out = new_run_dir(spark, "post_course_grades")
    return write_table(plan_course_postings(_tables(spark, tables_dir), cfg, chosen),
                       f"{out}/plan")


def sections_to_post(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.sections_to_post(P.letter_postings(t, cfg), P.pass_postings(t, cfg))


def number_postings(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.number_postings(P.letter_postings(_tables(spark, tables_dir), cfg))


def conflicting_postings(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Learners the scheduled letter run would post more than once in one section."""
    return R.conflicting_postings(P.letter_postings(_tables(spark, tables_dir), cfg))


def letter_distribution(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.letter_distribution(P.letter_postings(_tables(spark, tables_dir), cfg.all_time()))


def approx_distinct_completers(spark: SparkSession, tables_dir: str,
                               cfg: Config = DEFAULT) -> DataFrame:
    t = _tables(spark, tables_dir)
    c = cfg.all_time()
    return R.distinct_completers(P.letter_postings(t, c), P.pass_postings(t, c))


def ledger_reconciliation(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = _tables(spark, tables_dir)
    c = cfg.all_time()
    derived = P.letter_postings(t, c).select(*P.WIDE_COLUMNS).unionByName(
        P.pass_postings(t, c).select(*P.WIDE_COLUMNS))
    return R.ledger_reconciliation(derived, t.ledger)
