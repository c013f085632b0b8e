"""Structured Streaming over the registrar's replies.

* :func:`dedupe_replies` lands each reply once in a clean table (the file sink's commit log
  makes the landing exactly-once across restarts; the dedupe state holds reply ids).
* :func:`reply_outcomes_hourly` counts replies per UTC hour and kind by outcome. The result
  has one row per (hour, kind), so its state stays small, and no watermark is used: a late
  reply, however late, is added to its own hour.
* :func:`ledger_updates` folds grade and drop replies into the ledger as they arrive. The
  greatest seq per ledger id is kept as a table; a batch writes that table and the next
  ledger as versions named by batch id, so a replayed batch rewrites the same versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.config import DEFAULT, Config
from marksync.operators import ledger as L
from marksync.operators import replies as R
from marksync.plans.backlog import post_outcomes
from marksync.session import new_run_dir
from marksync.sources.schemas import SCHEMAS
from marksync.sources.sinks import write_table
from marksync.sources.tables import read_table
from marksync.streaming.sources import batch_dir, latest_batch, read_stream

REPLIES = "registrar_replies"


def _run(writer, checkpoint: str, trigger_once: bool = True):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_once else w
    q = w.start()
    if trigger_once:
        q.awaitTermination()
    return q


# ------------------------------------------------------------------------ clean landing


def dedupe_replies(spark: SparkSession, tables_dir: str, out_dir: str,
                   available_now: bool = True) -> DataFrame:
    """Lands every distinct reply once in ``<out_dir>/clean`` and returns the clean table."""
    stream = read_stream(spark, tables_dir, REPLIES).dropDuplicates(["reply_id"])
    writer = stream.writeStream.format("parquet").option("path", f"{out_dir}/clean") \
        .outputMode("append")
    _run(writer, f"{out_dir}/checkpoint", available_now)
    return spark.read.schema(SCHEMAS[REPLIES]).parquet(f"{out_dir}/clean")


# -------------------------------------------------------------------------- hourly monitor


def hour_of(ts: Column) -> Column:
    """Start of the hour of a wall-clock ``timestamp_ntz``, built from its fields so no time
    zone is involved."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def hourly_counts(replies: DataFrame) -> DataFrame:
    """Counts per (hour, kind) of replies already reduced to one per reply_id."""
    j = R.with_judgement(replies)
    return j.groupBy(hour_of(F.col("received_at")).alias("hour_start"), "kind").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.col("success")).alias("succeeded"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.max("elapsed").alias("elapsed_max"),
    )


HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, kind string, replies bigint, succeeded bigint, "
    "unreadable bigint, elapsed_max double"
)


def reply_outcomes_hourly(spark: SparkSession, tables_dir: str, out_dir: str,
                          available_now: bool = True) -> DataFrame:
    """Keeps ``<out_dir>/hourly/<batch>`` as the complete per-hour counts after each batch
    and returns the newest."""
    counts = hourly_counts(read_stream(spark, tables_dir, REPLIES).dropDuplicates(["reply_id"]))
    root = f"{out_dir}/hourly"

    def land(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, batch_dir(root, batch_id))

    writer = counts.writeStream.outputMode("complete").foreachBatch(land)
    _run(writer, f"{out_dir}/checkpoint", available_now)
    return latest_batch(spark, root, HOURLY_SCHEMA)


# ---------------------------------------------------------------------- ledger updates


def ledger_updates(spark: SparkSession, tables_dir: str, out_dir: str, cfg: Config = DEFAULT,
                   available_now: bool = True) -> DataFrame:
    """Folds grade and drop replies into the ledger as they arrive; returns the newest ledger.

    Batch N reads the versions left by the batches before it (or the starting ledger), keeps
    per ledger id the reply with the greatest seq seen so far, and applies only ids whose
    winning reply arrived in batch N. A late reply with a smaller seq therefore changes
    nothing, and the final ledger equals settling all replies at once.
    """
    start = read_table(spark, tables_dir, "ledger")
    reply_schema = SCHEMAS[REPLIES]
    ledger_schema = SCHEMAS["ledger"]
    latest_root, ledger_root = f"{out_dir}/latest", f"{out_dir}/ledger"

    def fold(batch: DataFrame, batch_id: int) -> None:
        fresh = R.latest_post_replies(batch)
        before = latest_batch(spark, latest_root, reply_schema, below=batch_id)
        winners = R.latest_reply(before.unionByName(fresh), ["sid"])
        winners = write_table(winners, batch_dir(latest_root, batch_id))
        arrived = winners.join(fresh.select("reply_id"), "reply_id", "left_semi")
        ledger = latest_batch(spark, ledger_root, ledger_schema, below=batch_id, default=start)
        nxt = L.apply_outcomes(ledger, post_outcomes(arrived), cfg.as_of, cfg.zone)
        write_table(nxt, batch_dir(ledger_root, batch_id))

    stream = read_stream(spark, tables_dir, REPLIES).filter(
        F.col("kind").isin(R.GRADE, R.DROP) & F.col("sid").isNotNull())
    writer = stream.writeStream.foreachBatch(fold)
    _run(writer, f"{out_dir}/checkpoint", available_now)
    return latest_batch(spark, ledger_root, ledger_schema, default=start)


# ------------------------------------------------------------- runs in a fresh folder


def stream_dedupe_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, once-each replies landed by a stream run in a fresh folder."""
    return dedupe_replies(spark, tables_dir, new_run_dir(spark, "stream_dedupe_replies"))


def stream_reply_outcomes_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reply_outcomes_hourly(spark, tables_dir,
                                 new_run_dir(spark, "stream_reply_outcomes_hourly"))


def stream_ledger_updates(spark: SparkSession, tables_dir: str,
                          cfg: Config = DEFAULT) -> DataFrame:
    return ledger_updates(spark, tables_dir, new_run_dir(spark, "stream_ledger_updates"), cfg)
