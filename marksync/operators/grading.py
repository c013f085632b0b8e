"""Letter scales, letter grades and the pass test, all compared exactly in decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SITE_CONTEXT = 1


def reaches(grade: Column, maximum: Column, percent) -> Column:
    """grade / maximum >= percent / 100 without dividing: maximum > 0 and
    grade * 100 >= percent * maximum. NULL grade or maximum gives NULL."""
    return (maximum > 0) & (grade * F.lit(100) >= F.lit(Decimal(percent)) * maximum)


def _bands(letters: DataFrame) -> Column:
    """A context's bands sorted by boundary, then letter (byte order). A scale is a short list
    of letter bands, so one array per context stays small."""
    return F.sort_array(F.collect_list(F.struct("lowerboundary", "letter")))


def site_scale_exists(letters: DataFrame) -> bool:
    """Whether the site scale (context 1) has any letter: one number, read once."""
    return letters.filter(F.col("contextid") == SITE_CONTEXT).limit(1).count() > 0


def effective_scale(courses: DataFrame, letters: DataFrame,
                    has_site: bool | None = None) -> DataFrame:
    """Per course: its own letters if it has any, else the site scale (context 1).

    Bands are grouped once per context (a scale is a short list), then each course is joined
    to its own context's bands and, when it has none, to the site context's bands: both are
    equi-joins on a context id. Whether the site scale exists is one number, read once (or
    passed in by a caller that already knows it).
    """
    bands = letters.groupBy("contextid").agg(_bands(letters).alias("bands"))
    if has_site is None:
        has_site = site_scale_exists(letters)
    own = courses.select(F.col("id").alias("courseid"), "contextid").join(
        bands.select("contextid", F.col("bands").alias("own_bands")), "contextid", "left")
    chosen = own.withColumn(
        "scale_context",
        F.when(F.col("own_bands").isNotNull(), F.col("contextid"))
        .otherwise(F.lit(SITE_CONTEXT).cast("bigint")),
    )
    site = bands.filter(F.col("contextid") == SITE_CONTEXT).select(
        F.col("contextid").alias("scale_context"), F.col("bands").alias("site_bands"))
    out = chosen.join(site, "scale_context", "left")
    empty = F.array().cast("array<struct<lowerboundary:decimal(10,5),letter:string>>")
    return out.select(
        "courseid",
        F.when(F.col("own_bands").isNotNull(), "course").otherwise("site").alias("source"),
        F.coalesce("own_bands", "site_bands", empty).alias("bands"),
        F.lit(has_site).alias("has_site_scale"),
    )


def letter_of(total: Column, total_max: Column, bands: Column) -> Column:
    """Letter of the greatest boundary b with total * 100 >= b * total_max (total_max > 0).
    Bands are sorted ascending, so the last qualifying band wins, and on a shared boundary the
    greater letter. NULL when no band qualifies."""
    qualifying = F.filter(
        bands,
        lambda b: (total_max > 0) & (total * F.lit(100) >= b["lowerboundary"] * total_max),
    )
    return F.try_element_at(qualifying, F.lit(-1))["letter"]


def letter_grade(totals: DataFrame, scales: DataFrame) -> DataFrame:
    """Letter of every course total against its course's effective scale."""
    return totals.join(scales.select("courseid", "bands"), "courseid", "left").select(
        "gradeid", "courseid", "userid", "total", "total_max",
        letter_of(F.col("total"), F.col("total_max"), F.col("bands")).alias("letter"),
    )


def pass_fail(final_grades: DataFrame, totals: DataFrame, percent) -> DataFrame:
    """Pairs each final-item grade with the learner's course total in that course.
    'Pass' when both reach ``percent`` of their maximum, else 'Fail'."""
    ok = reaches(F.col("item_grade"), F.col("item_max"), percent) & \
        reaches(F.col("total"), F.col("total_max"), percent)
    return final_grades.join(
        totals.select(F.col("gradeid").alias("totalgradeid"), "courseid", "userid", "total",
                      "total_max"),
        ["courseid", "userid"],
    ).select(
        F.col("gradeid").alias("itemgradeid"), "totalgradeid", "courseid", "userid",
        "item_grade", "item_max", "total", "total_max",
        F.when(F.coalesce(ok, F.lit(False)), "Pass").otherwise("Fail").alias("result"),
    )
