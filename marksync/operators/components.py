"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksync.session import new_run_dir
from marksync.sources.sinks import write_table


def star(links: DataFrame, large: bool) -> DataFrame:
    """Ties neighbours to the least node around: the larger neighbours of each node, or the node
    itself and its smaller neighbours. Both keep components as they are and flatten them."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if large else both.filter("b < a")
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = around.filter("b > a") if large else around.union(around.select("a", F.col("a").alias("b")))
    return near.join(least, "a").filter("b != least").select(F.col("least").alias("a"), "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for each node of ``links``
    (a, b: numbers or strings) but the least ones themselves. Links with a null end or from a node
    to itself count for nothing.

    Large and small stars alternate until no link changes, which takes a number of rounds that grows
    with the logarithm of the largest component. Each round is an aggregation and a join, so a node
    with very many neighbours is spread over tasks like any other key. Rounds are stored, so a lost
    executor costs one round at most.
    """
    def stored(rows: DataFrame) -> DataFrame:
        return write_table(rows, new_run_dir(rows.sparkSession, "links"))

    links = stored(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = state
        links = stored(star(star(links, large=True), large=False))
