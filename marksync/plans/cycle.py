"""Whole-ledger jobs: the full reconciliation cycle run to a fixed point, and a day-by-day
replay of the registrar's replies that shows how the backlog shrinks."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksync.config import DEFAULT, Config
from marksync.operators import course_state as C
from marksync.operators import ledger as L
from marksync.operators import replies as R
from marksync.plans.backlog import resolved_backlog, settled_backlog
from marksync.plans.courses import restored_ledger
from marksync.plans.legacy import settled_legacy
from marksync.session import new_run_dir
from marksync.sources.schemas import LEDGER_COLUMNS
from marksync.sources.sinks import write_table
from marksync.sources.tables import Tables

# ------------------------------------------------------------------------ replay by day


def replay_by_day(ledger: DataFrame, replies: DataFrame) -> DataFrame:
    """Backlog size after each UTC day of grade and drop replies, applied day by day.

    Instead of settling the ledger once per day, each ledger id's status after a day is the
    status of its last reply day so far (or its starting status). Per (id, day) the outcome
    is the day's greatest-seq reply; the change against the id's previous status is a delta
    of the pending and posted counts, and a running sum over the (few) days gives the
    counts. Every step is a grouping by id or by day, never a loop over days.
    """
    r = R.distinct_replies(replies).filter(
        F.col("kind").isin(R.GRADE, R.DROP) & F.col("sid").isNotNull()
    ).withColumn("day", F.to_date(F.col("received_at")))
    days = r.select("day").distinct()
    daily = R.with_judgement(R.latest_reply(r, ["sid", "day"])).select("sid", "day", "poststatus")
    start = ledger.select(F.col("id").alias("sid"), F.col("poststatus").alias("start_status"))
    per_id = daily.join(start, "sid")
    w = Window.partitionBy("sid").orderBy("day")
    prev = F.coalesce(F.lag("poststatus").over(w), F.col("start_status"))
    steps = per_id.select(
        "day",
        F.col("poststatus").eqNullSafe(prev).alias("_same"),
        ((F.col("poststatus") == 0).cast("int") - (prev == 0).cast("int")).alias("_dp"),
        ((F.col("poststatus") == 1).cast("int") - (prev == 1).cast("int")).alias("_dq"),
    )
    per_day = steps.groupBy("day").agg(
        F.sum("_dp").alias("_dp"), F.sum("_dq").alias("_dq"),
        F.count_if(~F.col("_same")).alias("changed"),
    )
    # The starting counts are two numbers, computed once.
    base = ledger.agg(
        F.count_if(F.col("poststatus") == 0).alias("p0"),
        F.count_if(F.col("poststatus") == 1).alias("q0"),
    ).first()
    # One row per calendar day: the running sum is over a table as long as the calendar.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = days.join(per_day, "day", "left")
    return out.select(
        "day",
        (F.lit(base["p0"]) + F.sum(F.coalesce("_dp", F.lit(0))).over(running))
        .cast("bigint").alias("pending"),
        (F.lit(base["q0"]) + F.sum(F.coalesce("_dq", F.lit(0))).over(running))
        .cast("bigint").alias("posted"),
        F.coalesce(F.col("changed"), F.lit(0)).cast("bigint").alias("changed"),
    )


def replay_ledger_history(spark: SparkSession, tables_dir: str,
                          cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return replay_by_day(t.ledger, t.registrar_replies)


# -------------------------------------------------------------------------- full cycle


def cycle_once(t: Tables, cfg: Config) -> DataFrame:
    """One pass: save blocked courses' state, resolve sections, settle backlog posts and
    drops, settle legacy re-posts, and mark accepted restores."""
    ledger = t.ledger
    observed = C.infer_course_state(L.courses_to_snapshot(ledger), t.registrar_replies)
    ledger = C.snapshot_course_state(ledger, observed)
    ledger = resolved_backlog(ledger, t.registrar_replies, cfg)
    ledger = settled_backlog(ledger, t.registrar_replies, cfg)
    ledger, _ = settled_legacy(t.replace(ledger=ledger), cfg)
    return restored_ledger(ledger, t.registrar_replies)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids whose row differs between two versions of the ledger (NULL equals NULL)."""
    a = after.select(*[F.col(c).alias(f"_a_{c}") for c in LEDGER_COLUMNS])
    same = None
    for c in LEDGER_COLUMNS:
        test = before[c].eqNullSafe(a[f"_a_{c}"])
        same = test if same is None else same & test
    return a.join(before, same, "left_anti").select(F.col("_a_id").alias("id"))


def fingerprint(ledger: DataFrame) -> tuple:
    """Row count and sum of row hashes, equal for equal ledgers."""
    row = F.xxhash64(*[F.col(c) for c in LEDGER_COLUMNS]).cast("decimal(38,0)")
    return tuple(ledger.agg(F.count(F.lit(1)), F.sum(row)).first())


def reconcile(spark: SparkSession, t: Tables, out_dir: str,
              cfg: Config = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Runs :func:`cycle_once` until no ledger row changes. Raises an error if an earlier state
    of the ledger comes back, since the cycle would then go on for ever.

    Every round's ledger is written as a version, which cuts the lineage, and the number of
    changed rows is counted from the stored versions. Returns the final ledger and a
    summary with one row per round.
    """
    ledger = t.ledger
    rounds = []
    seen = {fingerprint(ledger)}
    for i in itertools.count(1):
        nxt = write_table(cycle_once(t.replace(ledger=ledger), cfg), f"{out_dir}/ledger/{i:04d}")
        changed = changed_rows(ledger, nxt).count()
        rounds.append((i, changed))
        ledger = nxt
        if changed == 0:
            break
        state = fingerprint(nxt)
        if state in seen:
            raise RuntimeError(f"round {i} brings back an earlier state of the ledger")
        seen.add(state)
    summary = spark.createDataFrame(rounds, "round int, changed_rows bigint")
    return ledger, write_table(summary, f"{out_dir}/rounds")


def reconcile_cycle(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The settled ledger after running the cycle to a fixed point."""
    out = new_run_dir(spark, "reconcile_cycle")
    ledger, _ = reconcile(spark, Tables(spark, tables_dir), out, cfg)
    return ledger

