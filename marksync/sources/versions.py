"""Which stored result of a job is in force, so that its next run goes on from there.

Each run writes to a folder of its own and is entered in the record once all its tables are complete.
A run that broke off has no entry, which leaves the version before it in force. The record belongs to
one extract of a table: when the table is delivered anew, a new record begins.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.session import checkpoint_root

RECORD = "number long, folder string"


def record_of(spark: SparkSession, job: str, table: DataFrame) -> str:
    """The record's folder for ``job`` on ``table``, by its files' names, sizes and times."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = table.select(file.alias("file")).distinct().agg(F.expr("bit_xor(file)"), F.count("*")).first()
    return f"{checkpoint_root(spark)}/marksync/{job}/record/{files[0] or 0:x}_{files[1]}"


def in_force(spark: SparkSession, record: str) -> tuple[int, str | None]:
    """Number and folder of the last complete version; 0 and None before the first."""
    try:
        last = spark.read.schema(RECORD).parquet(record).orderBy(F.desc("number"), "folder").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return tuple(last) if last else (0, None)


def put_in_force(spark: SparkSession, record: str, number: int, folder: str) -> None:
    """Enters a version whose tables are all written."""
    spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder")).coalesce(
        1).write.mode("append").parquet(record)
