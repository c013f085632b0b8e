"""Mixing sources to target weights by weighted fair queueing.

The documents of a source form a shuffled queue that starts again at its end. A document's virtual
finish time is the number of words that its source has sent by then, divided by the source's target.
Sorted by that time, the documents of all sources advance side by side, each source at its own rate.
Their words are added up in this order, and the mix ends where the budget, the number of words of all
documents, is used up.

A document counts as through once half of it is, so that sources end half a document from their
targets instead of a whole one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksync.llm.components import stored
from marksync.llm.running import running_sum

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets of ``sizes`` (source, source_size, n_docs; one row for each source).

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the total by weight. No
    target exceeds ``max_repeats`` times its source's size; what is over goes to the others by
    weight. Sources reach their limits in the order of limit per weight. ``level`` is what is left per
    weight once those before a source have reached theirs; a source whose limit is under it is full,
    and the others share by the level of the first that isn't, which is the highest among them.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * max_repeats
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    ahead = filling.rowsBetween(Window.unboundedPreceding, -1)
    levels = (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("limit", limit)
              .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(ahead), F.lit(0)))
                          / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0)))))
    full = F.col("limit") <= F.col("weight") * F.col("level")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(full, F.col("limit")).otherwise(F.col("weight") * level)
                         .cast("double").alias("target"))


def word_count() -> Column:
    """``size``: the words of ``text``, 0 if it is null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")


def schedule(docs: DataFrame, seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` (doc_id, source, size, ...) plus ``source_size``, ``target`` and ``finish``, the virtual
    times at which the mix takes the document, up to ``max_repeats`` of them. Reads ``docs`` several
    times, so it should be a stored table.

    Documents of size 0 finish with the one before them and cost nothing; a source that has no others
    is taken once. Equal rows are documents of their own. Null ids and sources are values like others.
    Columns of ``docs`` that have one of the new names are replaced.
    """
    docs = docs.drop("source_size", "target", "finish")
    shuffled = docs.withColumn("_turn", F.xxhash64("doc_id", F.lit(seed)))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    n_docs, budget = sizes.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    targets = source_targets(sizes, max_repeats).withColumnRenamed("source", "_source")
    queued = running_sum(shuffled, ["source"], "_turn", "size", "_sent", n_docs, ["doc_id", "size"])
    laps = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                       lambda lap: (F.col("_sent") - F.col("size") / 2 + lap * F.col("source_size")) / F.col("target"))
    timed = stored(queued.join(targets, queued["source"].eqNullSafe(targets["_source"])).select(
        *docs.columns, "source_size", "target", F.when(F.col("source_size") > 0, laps).otherwise(F.array(F.lit(0.0))).alias("finish")), "queues")
    end = budget_end(timed.filter("size > 0").select(F.explode("finish").alias("time"), "size"), budget, n_docs * max_repeats)
    return timed.withColumn("finish", F.filter("finish", lambda time: time <= end))


def budget_end(laps: DataFrame, budget: int, n_rows: int) -> float:
    """The time up to which ``laps`` (time, size), sorted by time, use up ``budget``.

    Ranges of ``time / (1 + time)`` keep the order, and no time is so late that it stretches them: the
    mix ends at about 1, until when words pass at an even rate."""
    share = F.col("time") / (F.col("time") + 1)
    spread = laps.withColumn("order", ((share - 0.5) * float(2**64 - 2**12)).cast("long"))
    through = running_sum(spread, [], "order", "size", "through", n_rows, ["time", "size"])
    return through.filter(F.col("through") - F.col("size") / 2 <= budget).agg(F.max("time")).first()[0] or 0.0


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs`` (doc_id, source, text, ...), one row for each time a
    document is taken, sorted by virtual finish time. Null and empty texts have no words and cost
    nothing."""
    whole = docs.select("doc_id", "source", word_count(), F.struct(*docs.columns).alias("_row"))
    taken = schedule(whole, seed).withColumn("_time", F.explode("finish"))
    return taken.orderBy("_time", "doc_id").select("_row.*")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and what its source should come to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", word_count())
    return schedule(stored(docs, "sizes")).select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("finish")).alias("taken"), "source")
