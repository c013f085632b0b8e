"""Writing job outputs: ledger versions, outboxes, held postings, audit CSVs.

Outputs are written before anything is sent or built on, and read back, so the next step
starts from the stored table rather than recomputing (and re-deciding) the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Writes ``df`` to ``path`` (replacing a previous attempt of the same step) and returns
    the stored table with the columns in the order of ``df``. ``partition_by`` stores one
    folder per value (``<column>=<value>``), so readers of one part skip the others."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line, columns in the order of ``df``."""
    df.write.mode("overwrite").option("header", True).csv(path)
