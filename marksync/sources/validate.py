"""Loading every input table with its declared schema, and quarantining rows that break the
table's rules (a promised column is NULL, or a value is out of its domain).

Each table is read once and split by one column expression, ``_reject``: the reason for the
first broken rule, or NULL. Kept rows and quarantined rows (with their reason, as a JSON copy
of the row) are written per table; the returned summary is counted from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.session import new_run_dir
from marksync.sources.schemas import REQUIRED, TABLE_NAMES
from marksync.sources.sinks import write_table
from marksync.sources.tables import read_table

# Domain rules beyond the NULL promises: (table, reason, test that must hold).
# Tests are (column, kind, argument) so they are built into expressions only when used.
DOMAIN_RULES: dict[str, tuple[tuple[str, str, str, tuple], ...]] = {
    "grade_grades": (("rawgrademax < 0", "rawgrademax", "between", (0, None)),),
    "grade_letters": (("lowerboundary outside 0..100", "lowerboundary", "between", (0, 100)),),
    "ledger": (
        ("poststatus not 0 or 1", "poststatus", "isin", (0, 1)),
        ("undostatus not 0 or 1", "undostatus", "isin", (0, 1)),
    ),
    "completions": (("kind not course or module", "kind", "isin", ("course", "module")),),
}


def _holds(column: str, kind: str, arg: tuple) -> Column:
    c = F.col(column)
    if kind == "isin":
        return c.isin(*arg)
    low, high = arg
    test = c >= F.lit(low)
    return test if high is None else test & (c <= F.lit(high))


def reject_reason(table: str) -> Column:
    """The first rule a row breaks, or NULL when it is valid."""
    reason = None
    for c in REQUIRED.get(table, ()):
        test = F.col(c).isNull()
        reason = (F.when(test, F.lit(f"{c} is NULL")) if reason is None
                  else reason.when(test, F.lit(f"{c} is NULL")))
    for text, column, kind, arg in DOMAIN_RULES.get(table, ()):
        test = ~F.coalesce(_holds(column, kind, arg), F.lit(False))
        reason = F.when(test, F.lit(text)) if reason is None else reason.when(test, F.lit(text))
    return reason if reason is not None else F.lit(None).cast("string")


def split_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows as ``table_name, reason, row_json``)."""
    marked = df.withColumn("_reject", reject_reason(table))
    kept = marked.filter(F.col("_reject").isNull()).drop("_reject")
    quarantined = marked.filter(F.col("_reject").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("_reject").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
    )
    return kept, quarantined


def load_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Validates each table, writes ``<out_dir>/kept/<table>`` and ``<out_dir>/quarantine``
    (a fresh run folder by default), and returns one summary row per table."""
    out_dir = out_dir or new_run_dir(spark, "load_tables")
    summaries = []
    quarantine_parts = []
    for name in tables:
        kept, quarantined = split_table(read_table(spark, tables_dir, name), name)
        stored = write_table(kept, f"{out_dir}/kept/{name}")
        quarantine_parts.append(quarantined)
        summaries.append(stored.agg(F.count(F.lit(1)).alias("rows_kept")).select(
            F.lit(name).alias("table_name"), "rows_kept"))
    q = quarantine_parts[0]
    for part in quarantine_parts[1:]:
        q = q.unionByName(part)
    q = write_table(q, f"{out_dir}/quarantine")
    q_counts = q.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    kept_counts = summaries[0]
    for s in summaries[1:]:
        kept_counts = kept_counts.unionByName(s)
    return kept_counts.join(q_counts, "table_name", "left").select(
        "table_name",
        (F.col("rows_kept") + F.coalesce(F.col("rows_quarantined"), F.lit(0))).alias("rows_read"),
        "rows_kept",
        F.coalesce(F.col("rows_quarantined"), F.lit(0)).cast("bigint").alias("rows_quarantined"),
    )
