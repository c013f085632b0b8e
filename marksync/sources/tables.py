"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marksync.sources.schemas import RUN_SCHEMAS, SCHEMAS


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Tables are stored one per ``<location>/<name>.<fmt>`` (a file or a folder of parts)."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One input table read with its declared schema (no inference)."""
    return spark.read.schema((SCHEMAS | RUN_SCHEMAS)[name]).format(fmt).load(table_path(location, name, fmt))


class Tables:
    """Lazily read bundle of the input tables in one folder.

    Each attribute is a DataFrame with the declared schema; nothing is read until a job runs.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name, self.fmt)

    @cached_property
    def courses(self) -> DataFrame:
        return self._read("courses")

    @cached_property
    def grade_items(self) -> DataFrame:
        return self._read("grade_items")

    @cached_property
    def learners(self) -> DataFrame:
        return self._read("learners")

    @cached_property
    def enrolments(self) -> DataFrame:
        return self._read("enrolments")

    @cached_property
    def attempts(self) -> DataFrame:
        return self._read("attempts")

    @cached_property
    def grade_grades(self) -> DataFrame:
        return self._read("grade_grades")

    @cached_property
    def completions(self) -> DataFrame:
        return self._read("completions")

    @cached_property
    def grade_letters(self) -> DataFrame:
        return self._read("grade_letters")

    @cached_property
    def ledger(self) -> DataFrame:
        return self._read("ledger")

    @cached_property
    def legacy_grades(self) -> DataFrame:
        return self._read("legacy_grades")

    @cached_property
    def legacy_enrolments(self) -> DataFrame:
        return self._read("legacy_enrolments")

    @cached_property
    def registrar_replies(self) -> DataFrame:
        return self._read("registrar_replies")

    @cached_property
    def sync_runs(self) -> DataFrame:
        return self._read("sync_runs")

    @cached_property
    def sync_log(self) -> DataFrame:
        return self._read("sync_log")

    @cached_property
    def sync_replies(self) -> DataFrame:
        return self._read("sync_replies")

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some tables swapped for other DataFrames (e.g. a new ledger version)."""
        other = copy.copy(self)
        for k, v in frames.items():
            if k not in SCHEMAS | RUN_SCHEMAS:
                raise KeyError(k)
            other.__dict__[k] = v
        return other
