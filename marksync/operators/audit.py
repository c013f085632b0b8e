"""Scheduled runs checked against the platform as it stood when each of them started.

Every piece of evidence is found by the runs of one period: from when its last part was recorded
until it leaves the look-back. Postings are therefore derived once, with their periods, and joined
with the runs in time, whatever the number of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksync.config import SECONDS_PER_DAY, Config
from marksync.operators import postings as P
from marksync.operators.deliveries import HELD, POSTING, REQUEST
from marksync.operators.eligibility import LETTER, PASS


def _same(one: str, other: str, columns=POSTING) -> Column:
    test = F.lit(True)
    for c in columns:
        test = test & F.col(f"{one}.{c}").eqNullSafe(F.col(f"{other}.{c}"))
    return test


def in_spans(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``due_from`` and ``due_until``) once for each span of time in which the same rows
    of a learner and section are due: ``span`` is when it begins and ``span_end`` when it ends."""
    edges = rows.select(*POSTING, F.explode(F.array("due_from", "due_until")).alias("span")).distinct()
    following = F.lead("span").over(Window.partitionBy(*POSTING).orderBy("span"))
    spans = edges.withColumn("span_end", following).filter("span_end is not null")
    return rows.alias("r").join(spans.alias("s"), _same("r", "s") & (
        F.col("s.span") >= F.col("r.due_from")) & (F.col("s.span") < F.col("r.due_until"))).select(
        "r.*", "s.span", "s.span_end")


def due_postings(t, cfg: Config, days: int = 60) -> DataFrame:
    """``program``, learner, section, grade, and the spans of time in which a run that looks back so
    many ``days`` posts it. The spans of one posting don't overlap."""
    cfg = cfg.all_time()
    lasting = F.col("due_from") < F.col("due_until")
    letters = in_spans(P.letter_candidates(t, cfg, due_days=days).filter(lasting))
    span = ["span", "span_end"]
    letters = P.dedupe_postings(letters, ["branch", *POSTING, "finallettergrade", *span],
                                ["evidence_epoch", "uniqer", "finaldate", "courseid"])
    passes = in_spans(P.pass_candidates(t, cfg, due_days=days).filter(lasting))
    columns = [*POSTING, "finallettergrade", *span]
    return P.merge_branch_rows(letters, apart=span).select(F.lit(LETTER).alias("program"), *columns).union(
        passes.select(F.lit(PASS).alias("program"), *columns)).distinct()


def due_counts(runs: DataFrame, due: DataFrame) -> DataFrame:
    """``run_id`` and how many postings are ``due`` when it starts.

    Begins and ends of spans are added up in order of time: within days, which run side by side, and
    over the days' totals, one row each."""
    changes = due.select("program", F.explode(F.array(
        F.struct(F.col("span").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("span_end").alias("at"), F.lit(-1).alias("change")))).alias("_c")).groupBy(
        "program", "_c.at").agg(F.sum("_c.change").alias("change"))
    day = F.floor(F.col("at") / SECONDS_PER_DAY).alias("day")
    changes = changes.select("program", "at", "change", day)
    starts = runs.select("program", F.col("started_at").alias("at")).distinct().select(
        "program", "at", F.lit(0).cast("bigint").alias("change"), day)
    events = changes.union(starts)
    before = F.sum("change").over(Window.partitionBy("program").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1))
    days = events.groupBy("program", "day").agg(F.sum("change").alias("change")).select(
        "program", "day", F.coalesce(before, F.lit(0)).alias("before"))
    today = F.sum("change").over(Window.partitionBy("program", "day").orderBy("at"))
    totals = events.withColumn("today", today).join(days, ["program", "day"]).select(
        "program", F.col("at").alias("started_at"), (F.col("before") + F.col("today")).alias("due")).distinct()
    return runs.join(totals, ["program", "started_at"]).select("run_id", "due")


def audit_runs(runs: DataFrame, log: DataFrame, due: DataFrame) -> DataFrame:
    """Per scheduled run: postings that were ``due`` when it started, how many of them it planned to
    send or held, and how many it missed."""
    runs = runs.filter(F.col("program").isin(LETTER, PASS)).select("run_id", "program", "started_at")
    logged = log.filter(F.col("outcome").isin(REQUEST, HELD)).select("run_id", *POSTING).distinct()
    planned = logged.join(runs, "run_id").alias("l").join(due.alias("d"), _same("l", "d", ("program", *POSTING)) & (
        F.col("l.started_at") >= F.col("d.span")) & (F.col("l.started_at") < F.col("d.span_end"))).groupBy(
        "run_id").agg(F.count(F.lit(1)).alias("planned"))
    counts = runs.join(due_counts(runs, due), "run_id", "left").join(planned, "run_id", "left").fillna(
        0, ["due", "planned"])
    return counts.select("run_id", "program", "started_at", "due", "planned",
                         (F.col("due") - F.col("planned")).alias("missed"))
