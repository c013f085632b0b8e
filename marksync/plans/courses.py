"""Course-state jobs: opening courses blocked by a missing section id, restoring their saved
state once resolved, and the section and course searches those runs rely on.

Opening runs in two probe rounds: an unfiltered and an Active-only course search for each
blocked course, then, for courses found Internal (invisible to the Active-only search), a
second Active-only probe after they were made Public. The observed state is saved in the
ledger before any change request is planned, so the original state is never lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.config import DEFAULT, Config
from marksync.functions.requests import (
    course_search_request, course_update_request, section_search_request,
)
from marksync.operators import course_state as C
from marksync.operators import ledger as L
from marksync.operators import replies as R
from marksync.session import new_run_dir
from marksync.sources.sinks import write_table
from marksync.sources.tables import Tables


def observed_state(t: Tables) -> DataFrame:
    return C.infer_course_state(L.courses_to_snapshot(t.ledger), t.registrar_replies)


def probe_requests(blocked: DataFrame, observed: DataFrame | None = None) -> DataFrame:
    """Course-search requests: round 1 (unfiltered and Active-only) for every blocked course;
    round 2 (Active-only) for the courses observed Internal."""
    courses = blocked.select("coursenumber").distinct()
    flags = F.explode(F.array(F.lit(False), F.lit(True))).alias("active_only")
    first = courses.select("coursenumber", F.lit(1).alias("round"), flags)
    rounds = first
    if observed is not None:
        second = observed.filter(F.col("course_applicability") == "Internal").select(
            "coursenumber", F.lit(2).alias("round"), F.lit(True).alias("active_only"))
        rounds = first.unionByName(second)
    return rounds.select(
        "coursenumber", "round", "active_only",
        course_search_request(F.col("coursenumber"), F.col("active_only")).alias("body"),
    )


def open_courses(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Course-opening run. Writes, in order: the probe requests, the ledger with the saved
    state, then the change requests (make Public, then Active), which it returns."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "open_courses")
    blocked = L.courses_to_snapshot(t.ledger)
    observed = write_table(C.infer_course_state(blocked, t.registrar_replies), f"{out}/observed")
    write_table(probe_requests(blocked, observed), f"{out}/probes")
    write_table(C.snapshot_course_state(t.ledger, observed), f"{out}/ledger")
    changes = C.course_change_requests(C.plan_course_changes(observed))
    return write_table(changes, f"{out}/outbox")


def restore_courses(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Restore run: writes the outbox of saved-state updates before any send."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "restore_courses")
    return write_table(C.restore_requests(L.courses_to_restore(t.ledger)), f"{out}/outbox")


def restored_ledger(ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """``undostatus`` 1 on every row of each course whose restore the registrar accepted."""
    courses = L.courses_to_restore(ledger).select("coursenumber")
    updates = R.latest_reply(
        R.distinct_replies(replies).filter(F.col("kind") == R.COURSE_UPDATE), ["coursenumber"]
    )
    accepted = R.with_judgement(updates).filter(F.col("success")).select("coursenumber")
    return L.mark_restored(ledger, courses.join(accepted, "coursenumber", "left_semi"))


def settle_restores(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "settle_restores")
    return write_table(restored_ledger(t.ledger, t.registrar_replies), f"{out}/ledger")


def courses_to_snapshot(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return L.courses_to_snapshot(Tables(spark, tables_dir).ledger)


def courses_to_restore(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return L.courses_to_restore(Tables(spark, tables_dir).ledger)


def infer_course_state(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return observed_state(Tables(spark, tables_dir))


def snapshot_course_state(spark: SparkSession, tables_dir: str,
                          cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.snapshot_course_state(t.ledger, observed_state(t))


def plan_course_changes(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return C.plan_course_changes(observed_state(Tables(spark, tables_dir)))


def course_update_requests(spark: SparkSession, tables_dir: str,
                           cfg: Config = DEFAULT) -> DataFrame:
    """One update per distinct saved (course, status, applicability) with something to set."""
    ledger = Tables(spark, tables_dir).ledger
    states = ledger.filter(
        F.col("course_status").isNotNull() | F.col("course_applicability").isNotNull()
    ).select("coursenumber", "course_status", "course_applicability").distinct()
    return states.select(
        "coursenumber", "course_status", "course_applicability",
        course_update_request(F.col("coursenumber"), F.col("course_status"),
                              F.col("course_applicability")).alias("body"),
    )


def search_requests(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """One section search per distinct section of unposted rows without a section id."""
    ledger = Tables(spark, tables_dir).ledger
    sections = ledger.filter(
        (F.col("poststatus") == 0) & F.col("csobjectid").isNull()
    ).select("coursenumber", "sectionnumber").distinct()
    return sections.select(
        "coursenumber", "sectionnumber",
        section_search_request(F.col("coursenumber"), F.col("sectionnumber"),
                               cfg.section_page_size).alias("body"),
    )


def flatten_section_results(spark: SparkSession, tables_dir: str,
                            cfg: Config = DEFAULT) -> DataFrame:
    return R.flatten_section_results(Tables(spark, tables_dir).registrar_replies)


def section_resolution_drift(spark: SparkSession, tables_dir: str,
                             cfg: Config = DEFAULT) -> DataFrame:
    """Sections whose searches have resolved to different registrar ids over time."""
    return R.resolution_drift(Tables(spark, tables_dir).registrar_replies, cfg.section_page_size)


def resolve_section_ids(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.section_resolutions(Tables(spark, tables_dir).registrar_replies,
                                 cfg.section_page_size)


def unlisted_courses(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    replies = Tables(spark, tables_dir).registrar_replies
    return R.unlisted_courses(R.section_resolutions(replies, cfg.section_page_size))


def classify_responses(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.classify_responses(Tables(spark, tables_dir).registrar_replies)


def posting_report(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.posting_report(Tables(spark, tables_dir).registrar_replies)


def run_summary(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.run_summary(Tables(spark, tables_dir).registrar_replies)


def failure_reasons(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return R.failure_reasons(Tables(spark, tables_dir).registrar_replies)
