"""Reading the input tables from a relational database instead of Parquet files.

Each table is read with ``spark.read.jdbc`` split on a numeric column into ranges, so the
read runs as many parallel queries, and then cast to its declared schema (database column
types vary by vendor; the jobs rely on the declared ones). Column names are lower-cased.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.sources.schemas import SCHEMAS
from marksync.sources.tables import Tables


@dataclass(frozen=True)
class JdbcSource:
    """Where and how to read: connection URL, driver properties, per-table database names
    (defaults to the table name) and the column each table is split on (defaults to ``id``;
    tables without a numeric key are read in one query)."""

    url: str
    properties: dict = field(default_factory=dict)
    table_names: dict = field(default_factory=dict)
    split_columns: dict = field(default_factory=dict)
    partitions: int = 64


UNSPLIT = ("legacy_grades", "legacy_enrolments")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Columns of ``df`` (any case) cast to the declared schema of ``name``; a declared
    column the source lacks is NULL."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in SCHEMAS[name].fields:
        src = present.get(f.name.lower())
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_jdbc_table(spark: SparkSession, source: JdbcSource, name: str) -> DataFrame:
    db_table = source.table_names.get(name, name)
    split = source.split_columns.get(name, None if name in UNSPLIT else "id")
    if split is None:
        df = spark.read.jdbc(source.url, db_table, properties=source.properties)
    else:
        bounds = spark.read.jdbc(
            source.url, f"(SELECT MIN({split}) AS lo, MAX({split}) AS hi FROM {db_table}) b",
            properties=source.properties).first()
        lo, hi = (bounds[0], bounds[1]) if bounds else (None, None)
        if lo is None:
            df = spark.read.jdbc(source.url, db_table, properties=source.properties)
        else:
            df = spark.read.jdbc(source.url, db_table, column=split, lowerBound=int(lo),
                                 upperBound=int(hi) + 1, numPartitions=source.partitions,
                                 properties=source.properties)
    return conform(df, name)


class JdbcTables(Tables):
    """The table bundle read from a database; the operators and plan builders that take a
    table bundle accept it in place of :class:`Tables`."""

    def __init__(self, spark: SparkSession, source: JdbcSource):
        super().__init__(spark, source.url, "jdbc")
        self.source = source

    def _read(self, name: str) -> DataFrame:
        return read_jdbc_table(self.spark, self.source, name)
