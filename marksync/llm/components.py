"""Tables written between steps, and connected components, for operators on whole corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marksync.operators.components import components
from marksync.session import new_run_dir

__all__ = ["components", "stored"]


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a table in the shared folder and read back, which cuts their lineage."""
    path = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
