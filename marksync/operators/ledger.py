"""The grade-posting ledger: work queues, per-course/section worklists and updates.

Plain Parquet tables cannot be updated in place, so every update here is a join that returns
the whole next ledger (same ids, same row count); the caller writes it as a new version.
Update inputs (outcomes, resolved sections) are first reduced to one row per ledger id /
section / course, so the join never multiplies ledger rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksync.config import REASON_SECTION_FETCHED
from marksync.functions.dates import local_wallclock
from marksync.functions.numbering import number_within
from marksync.functions.text import contains_ci
from marksync.sources.schemas import LEDGER_COLUMNS


def unposted(ledger: DataFrame) -> Column:
    return F.col("poststatus") == 0


def backlog_ok(reason: Column) -> Column:
    """The backlog run retries rows whose last reason mentions 'active' (any case, so
    'Inactive' too); a NULL reason never qualifies."""
    return F.coalesce(contains_ci(reason, "active"), F.lit(False))


def legacy_ok(reason: Column) -> Column:
    """The legacy run retries rows with a reason that does not mention 'not enrolled'."""
    return reason.isNotNull() & ~F.coalesce(contains_ci(reason, "not enrolled"), F.lit(False))


def shard_of(id_col: Column) -> Column:
    return F.when(F.pmod(id_col, F.lit(2)) == 1, "odd").otherwise("even")


def shard_queue(ledger: DataFrame, pattern: str) -> DataFrame:
    """'odd' or 'even' ids for two parallel runs; any other pattern keeps every row."""
    if pattern in ("odd", "even"):
        return ledger.filter(shard_of(F.col("id")) == pattern)
    return ledger


def pending_queue(ledger: DataFrame) -> DataFrame:
    """Rows waiting to be posted (unposted, with a section id) and the run that may take them."""
    return ledger.filter(unposted(ledger) & F.col("csobjectid").isNotNull()).select(
        "id", "reasonmodified",
        backlog_ok(F.col("reasonmodified")).alias("backlog_ok"),
        legacy_ok(F.col("reasonmodified")).alias("legacy_ok"),
        shard_of(F.col("id")).alias("shard"),
    )


def backlog_rows(ledger: DataFrame, shard: str = "all") -> DataFrame:
    return shard_queue(ledger, shard).filter(
        unposted(ledger) & F.col("csobjectid").isNotNull() & backlog_ok(F.col("reasonmodified"))
    )


def legacy_rows(ledger: DataFrame) -> DataFrame:
    return ledger.filter(
        unposted(ledger) & F.col("csobjectid").isNotNull() & legacy_ok(F.col("reasonmodified"))
    )


def _first_by_id(rows: DataFrame, key: Sequence[str], carry: Sequence[str],
                 count_name: str) -> DataFrame:
    first = F.min_by(F.struct(F.col("id"), *[F.col(c) for c in carry]), F.col("id"))
    return rows.groupBy(*key).agg(first.alias("_f"), F.count(F.lit(1)).alias(count_name)).select(
        *key, F.col("_f.id").alias("first_id"), *[F.col(f"_f.{c}").alias(c) for c in carry],
        count_name,
    )


def unresolved_sections(ledger: DataFrame, shard: str = "all") -> DataFrame:
    """Sections whose unposted rows still lack a registrar section id (no reason filter)."""
    rows = shard_queue(ledger, shard).filter(unposted(ledger) & F.col("csobjectid").isNull())
    return _first_by_id(rows, ["coursenumber", "sectionnumber"],
                        ["x_number", "customsectionnumber"], "pending_rows")


def courses_to_snapshot(ledger: DataFrame) -> DataFrame:
    """Courses blocked by a missing section id whose registrar state is not fully saved."""
    rows = ledger.filter(
        unposted(ledger) & F.col("csobjectid").isNull()
        & (F.col("course_status").isNull() | F.col("course_applicability").isNull())
    )
    return _first_by_id(rows, ["coursenumber"], ["course_status", "course_applicability"],
                        "n_rows")


def courses_to_restore(ledger: DataFrame) -> DataFrame:
    """Courses opened earlier, since resolved, whose saved state still has to go back."""
    rows = ledger.filter(
        F.col("csobjectid").isNotNull() & (F.col("undostatus") == 0)
        & F.col("course_status").isNotNull() & F.col("course_applicability").isNotNull()
    )
    return _first_by_id(rows, ["coursenumber"], ["course_status", "course_applicability"],
                        "n_rows")


# Worklist orders, all ascending, with the ledger id as the final tiebreak.
WORKLIST_ORDERS: dict[str, tuple[str, ...]] = {
    "backlog": ("coursenumber", "sectionnumber", "x_number"),
    "legacy": ("lastname", "firstname", "email", "department", "legacy_coursenumber"),
    "snapshot": ("coursenumber", "customsectionnumber"),
    "restore": ("coursenumber",),
}


def order_worklist(df: DataFrame, kind: str, id_column: str = "id",
                   name: str = "pos") -> DataFrame:
    """``df`` plus ``name``: its position (from 1) in the worklist order of ``kind``.

    The order is numbered with a range-partitioned two-pass numbering rather than a global
    sort collected in one place, so a long worklist stays spread over the cluster.
    """
    order = [F.col(c).asc_nulls_first() for c in WORKLIST_ORDERS[kind]]
    order.append(F.col(id_column).asc_nulls_first())
    return number_within(df, [], order, name=name)


ROWS_AT_ONCE = 50_000


def backlog_worklists(ledger: DataFrame) -> DataFrame:
    """The backlog run's rows in delivery order: once in the worklist ``all`` and once in the ``odd`` or
    ``even`` one, each numbered from 1.

    The rows are sorted once, for their place in the whole list. A row's place in its shard is
    counted over stretches of that list, so no shard is gathered in one task."""
    listed = order_worklist(backlog_rows(ledger), "backlog").select(
        "id", "coursenumber", "sectionnumber", "x_number", F.col("pos").alias("_all"),
        shard_of(F.col("id")).alias("_shard"), F.floor(F.col("pos") / ROWS_AT_ONCE).alias("_part"))
    earlier = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = listed.groupBy("_shard", "_part").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    place = F.row_number().over(Window.partitionBy("_shard", "_part").orderBy("_all")) + F.col("_before")
    both = F.array(F.struct(F.lit("all").alias("worklist"), F.col("_all").alias("pos")),
                   F.struct(F.col("_shard").alias("worklist"), place.cast("bigint").alias("pos")))
    return listed.join(before, ["_shard", "_part"]).withColumn("_lists", both).select(
        F.inline("_lists"), "id", "coursenumber", "sectionnumber", "x_number")


def apply_outcomes(ledger: DataFrame, outcomes: DataFrame, as_of: int, zone: str,
                   keep_before: bool = False) -> DataFrame:
    """Writes classified outcomes (``sid``, ``seq``, ``poststatus``, ``reason``) onto the ledger.

    The latest outcome (greatest seq) per ledger id wins. A success stamps ``timeposted`` with
    ``as_of``; a failure clears it. ``timemodified`` is ``as_of`` as local wall-clock time.
    Rows without an outcome are unchanged; applying the same outcomes twice changes nothing.
    An optional boolean ``reason_is_grade`` makes the row's own grade the reason (accepted
    drops record the withdrawal text). ``keep_before`` adds the four changed columns' old
    values with a ``_before`` suffix, for previews.
    """
    by_grade = (F.col("reason_is_grade") if "reason_is_grade" in outcomes.columns
                else F.lit(False))
    last = outcomes.select("sid", "seq", "poststatus", "reason", by_grade.alias("_bg")).groupBy(
        "sid").agg(
        F.max_by(F.struct("poststatus", "reason", "_bg"), F.struct("seq")).alias("_o")
    ).select(F.col("sid").alias("_sid"), F.col("_o.poststatus").alias("_ps"),
             F.col("_o.reason").alias("_reason"), F.col("_o._bg").alias("_bg"))
    j = ledger.join(last, ledger["id"] == last["_sid"], "left")
    hit = F.col("_sid").isNotNull()
    reason = F.when(F.coalesce(F.col("_bg"), F.lit(False)), F.col("grade")).otherwise(
        F.col("_reason"))
    changed = {
        "poststatus": F.when(hit, F.col("_ps")).otherwise(F.col("poststatus")).cast("int"),
        "reasonmodified": F.when(hit, reason).otherwise(F.col("reasonmodified")),
        "timeposted": F.when(hit, F.when(F.col("_ps") == 1, F.lit(as_of).cast("bigint")))
        .otherwise(F.col("timeposted")),
        "timemodified": F.when(hit, local_wallclock(as_of, zone)).otherwise(F.col("timemodified")),
    }
    out = [changed.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS]
    if keep_before:
        out += [F.col(c).alias(f"{c}_before") for c in changed]
    return j.select(*out)


def backfill_section_ids(ledger: DataFrame, resolved: DataFrame, as_of: int,
                         zone: str) -> DataFrame:
    """Writes each resolved section's registrar id to every ledger row of that section (posted
    or not), with the reason 'csobjectid fetched'. Keys match exactly (case-sensitive)."""
    r = resolved.select(
        F.col("coursenumber").alias("_cn"), F.col("sectionnumber").alias("_sn"),
        F.col("csobjectid").alias("_id"),
    )
    j = ledger.join(
        r, (ledger["coursenumber"] == r["_cn"]) & (ledger["sectionnumber"] == r["_sn"]), "left"
    )
    hit = F.col("_cn").isNotNull()
    changed = {
        "csobjectid": F.when(hit, F.col("_id")).otherwise(F.col("csobjectid")),
        "reasonmodified": F.when(hit, F.lit(REASON_SECTION_FETCHED))
        .otherwise(F.col("reasonmodified")),
        "timemodified": F.when(hit, local_wallclock(as_of, zone)).otherwise(F.col("timemodified")),
    }
    return j.select(*[changed.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def mark_restored(ledger: DataFrame, courses: DataFrame) -> DataFrame:
    """``undostatus`` 1 on every row of each listed course (restore accepted)."""
    c = courses.select(F.col("coursenumber").alias("_cn")).distinct()
    j = ledger.join(c, ledger["coursenumber"] == c["_cn"], "left")
    return j.select(*[
        (F.when(F.col("_cn").isNotNull(), F.lit(1)).otherwise(F.col("undostatus")).cast("int")
         if col == "undostatus" else F.col(col)).alias(col)
        for col in LEDGER_COLUMNS
    ])


def duplicate_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Learners with two or more ledger rows for one section, which risk double posting.
    Groups are counted first (map-side partial counts); only repeated groups are collected."""
    key = ["x_number", "coursenumber", "sectionnumber"]
    repeated = ledger.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    rows = ledger.join(repeated.select(*key), key, "left_semi")
    return rows.groupBy(*key).agg(
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.sort_array(F.collect_set("grade")).alias("grades"),
        F.count_if(F.col("poststatus") == 1).alias("posted"),
    ).withColumn("conflicting", F.size("grades") > 1)
