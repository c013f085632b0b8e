"""Backlog jobs over the grade-posting ledger.

* lookup mode (:func:`resolve_backlog`): sections of unposted rows without a registrar
  section id are resolved from section-search replies and the id is written to every row
  of the section;
* post mode (:func:`drain_backlog`): pending rows become grade or drop requests;
* settle (:func:`settle_backlog`): the registrar's replies are folded back into the ledger,
  and an audit CSV of attempted grade posts is written.

Each job returns a DataFrame and, where it changes the ledger or plans sends, first writes the
new version or the outbox under the session's checkpoint folder, so a retried or restarted
run starts from stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.config import DEFAULT, Config
from marksync.functions.dates import normalize_grade_date
from marksync.functions.requests import drop_request, grade_request
from marksync.operators import ledger as L
from marksync.operators import replies as R
from marksync.session import new_run_dir
from marksync.sources.sinks import write_csv, write_table
from marksync.sources.tables import Tables
from marksync.sources.versions import in_force, put_in_force, record_of

REQUEST, HELD = "request", "held"
ACTION_GRADE, ACTION_DROP = "grade", "drop"


# ----------------------------------------------------------------------------- lookup mode


def resolved_backlog(ledger: DataFrame, replies: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The next ledger: each resolved section's id on every row of that section."""
    sections = L.unresolved_sections(ledger, cfg.shard).select("coursenumber", "sectionnumber")
    resolutions = R.resolve_section_ids(
        R.flatten_section_results(replies), sections, cfg.section_page_size
    ).filter(F.col("resolution") == R.RESOLVED)
    return L.backfill_section_ids(ledger, resolutions, cfg.as_of, cfg.zone)


def resolve_backlog(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Lookup-mode backlog run: writes the next ledger version and returns it."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "resolve_backlog")
    return write_table(resolved_backlog(t.ledger, t.registrar_replies, cfg), f"{out}/ledger")


# ------------------------------------------------------------------------------- post mode


def _action(grade: Column, cfg: Config) -> Column:
    """Withdrawals and no-shows (exact text) are dropped; everything else is a grade post."""
    drops = list(cfg.drop_grades)
    return F.when(F.coalesce(grade.isin(drops), F.lit(False)), ACTION_DROP).otherwise(ACTION_GRADE)


def plan_backlog(ledger: DataFrame, cfg: Config = DEFAULT, route_drops: bool = True) -> DataFrame:
    """One row per pending ledger row (backlog reason filter): its action, normalised date and
    request body, or 'held' when the grade date cannot be read."""
    rows = L.backlog_rows(ledger, cfg.shard)
    finaldate = normalize_grade_date(F.col("gradedate"), cfg.grade_date_formats)
    action = _action(F.col("grade"), cfg) if route_drops else F.lit(ACTION_GRADE)
    planned = rows.select("*", action.alias("action"), finaldate.alias("finaldate"))
    body = F.when(
        F.col("action") == ACTION_DROP,
        drop_request(F.col("x_number"), F.col("coursenumber"), F.col("grade"),
                     F.col("finaldate"), F.col("sectionnumber")),
    ).otherwise(
        grade_request(F.col("finaldate"), F.col("csobjectid"), F.col("x_number"), F.col("grade"))
    )
    held = F.col("finaldate").isNull()
    return planned.select(
        "id", "action", "finaldate",
        F.when(held, HELD).otherwise(REQUEST).alias("outcome"),
        F.when(~held, body).alias("body"),
    )


def drain_backlog(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Post-mode backlog run: writes the outbox (requests and held rows) before any send."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "drain_backlog")
    return write_table(plan_backlog(t.ledger, cfg), f"{out}/outbox")


# ------------------------------------------------------------------------------ settlement


def post_outcomes(replies: DataFrame) -> DataFrame:
    """Grade and drop replies to ledger rows (latest per sid), judged. A successful drop's
    reason is the row's grade, marked by ``reason_is_grade``."""
    j = R.with_judgement(R.latest_post_replies(replies))
    return j.select(
        "sid", "seq", "kind", "elapsed", "poststatus", "reason",
        ((F.col("kind") == R.DROP) & (F.col("poststatus") == 1)).alias("reason_is_grade"),
    )


def settled_backlog(ledger: DataFrame, replies: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The next ledger after folding in every grade and drop reply."""
    return L.apply_outcomes(ledger, post_outcomes(replies), cfg.as_of, cfg.zone)


def audit_lines(ledger: DataFrame, replies: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One line per attempted grade post of the backlog run that has a grade reply."""
    return audit_of(ledger, post_outcomes(replies), cfg)


def audit_of(ledger: DataFrame, outcomes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """:func:`audit_lines` for replies that are judged already."""
    planned = plan_backlog(ledger, cfg).filter(
        (F.col("action") == ACTION_GRADE) & (F.col("outcome") == REQUEST)
    ).select(F.col("id").alias("_pid"), "finaldate")
    outcomes = outcomes.filter(F.col("kind") == R.GRADE)
    rows = ledger.select("id", "x_number", "coursenumber", "sectionnumber", "csobjectid", "grade")
    return (
        rows.join(planned, rows["id"] == planned["_pid"])
        .join(outcomes, rows["id"] == outcomes["sid"])
        .select(
            "id", "x_number", "coursenumber", "sectionnumber", "csobjectid", "grade", "finaldate",
            "poststatus", "reason", F.round(F.col("elapsed"), 2).alias("elapsed"),
        )
    )


def audit_csv(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Writes the audit CSV (header, fixed column order) and returns its lines."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "audit_csv")
    lines = write_table(audit_lines(t.ledger, t.registrar_replies, cfg), f"{out}/audit")
    write_csv(lines, f"{out}/audit_csv")
    return lines


def settle_backlog(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Folds the replies into the ledger: writes the audit CSV and the next ledger version.

    The next run over the same extract goes on from that version: it folds in only outcomes that are
    new since then, and audits only posts of rows that were still unposted. A run that broke off
    leaves the version before it in force.
    """
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "settle_backlog")
    record = record_of(spark, "settle_backlog", t.ledger)
    number, last = in_force(spark, record)
    outcomes = write_table(post_outcomes(t.registrar_replies), f"{out}/outcomes")
    ledger, fresh = t.ledger, outcomes
    if last:
        ledger = spark.read.schema(t.ledger.schema).parquet(f"{last}/ledger")
        known = spark.read.schema(outcomes.schema).parquet(f"{last}/outcomes").select("sid", "seq")
        fresh = outcomes.join(known, ["sid", "seq"], "left_anti")
    lines = write_table(audit_of(ledger, fresh, cfg), f"{out}/audit")
    write_csv(lines, f"{out}/audit_csv")
    settled = write_table(L.apply_outcomes(ledger, fresh, cfg.as_of, cfg.zone), f"{out}/ledger")
    put_in_force(spark, record, number + 1, out)
    return settled


def preview_settlement(ledger: DataFrame, replies: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The ledger rows settling would change, each with its status and reason before and
    after: a dry run of the settle step that writes nothing, computed in the same single
    pass over the ledger as the settlement itself."""
    both = L.apply_outcomes(ledger, post_outcomes(replies), cfg.as_of, cfg.zone,
                            keep_before=True)
    same = F.lit(True)
    for c in ("poststatus", "reasonmodified", "timeposted", "timemodified"):
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_before"))
    return both.filter(~same).select(
        "id", "x_number", "coursenumber", "sectionnumber", "grade",
        F.col("poststatus_before"), F.col("poststatus").alias("poststatus_after"),
        F.col("reasonmodified_before").alias("reason_before"),
        F.col("reasonmodified").alias("reason_after"),
    )


def settle_preview(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """What settling the backlog's replies would change in the ledger, without writing."""
    t = Tables(spark, tables_dir)
    return preview_settlement(t.ledger, t.registrar_replies, cfg)


def pending_queue(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return L.pending_queue(Tables(spark, tables_dir).ledger)


def unresolved_sections(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return L.unresolved_sections(Tables(spark, tables_dir).ledger, cfg.shard)


def apply_outcomes(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Grade-post outcomes only (drop replies are left to :func:`settle_backlog`)."""
    t = Tables(spark, tables_dir)
    outcomes = post_outcomes(t.registrar_replies.filter(F.col("kind") == R.GRADE))
    return L.apply_outcomes(t.ledger, outcomes, cfg.as_of, cfg.zone)


def order_worklist(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The backlog run's rows in delivery order, for one run over all ids or two over odd and even."""
    return L.backlog_worklists(Tables(spark, tables_dir).ledger)
