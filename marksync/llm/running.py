"""Running sums within groups of any size.

A window over a group sorts all of it in one task. Here rows carry a hash that orders them; ranges
of the hash are summed first, a small table says what comes before each range, and windows only
reach over one range of one group. A row's range follows from its hash alone, so retried tasks and
repeated scans agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 50_000


def running_sum(rows: DataFrame, by: Sequence[str], order: str, value: str, name: str, n_rows: int,
                ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` plus ``name``: the sum of ``value`` up to and including each row of its ``by`` group.

    ``order`` is a long column that holds a hash; ``ties`` order rows with equal hashes. ``n_rows``,
    roughly the number of rows, sets how many ranges there are.
    """
    bits = max(0, math.ceil(math.log2(max(1, n_rows / ROWS_PER_RANGE))))
    ranged = rows.withColumn("_range", F.shiftright(F.shiftright(order, 1), 63 - bits) if bits else F.lit(0).cast("long"))
    before = Window.partitionBy(*[f"_by{i}" for i in range(len(by))]).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], F.col("_range").alias("_at"))
              .agg(F.sum(value).alias("_total"))
              .withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0))))
    same = [ranged["_range"] == totals["_at"]] + [ranged[c].eqNullSafe(totals[f"_by{i}"]) for i, c in enumerate(by)]
    within = Window.partitionBy(*by, "_range").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(totals, same).withColumn(name, F.col("_before") + F.sum(value).over(within))
            .select(*rows.columns, name))
