"""Which courses, activities and learners take part in each posting program."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksync.config import Config
from marksync.functions.text import folded_name_matches, starts_with_any_ci

LETTER = "letter"
PASS = "pass"
OTHER = "other"


def program_of(category, letter_categories: Sequence[int], pass_categories: Sequence[int]):
    """'letter' wins when a category is in both lists; an empty list matches nothing."""
    is_letter = category.isin(list(letter_categories)) if letter_categories else F.lit(False)
    is_pass = category.isin(list(pass_categories)) if pass_categories else F.lit(False)
    return F.when(is_letter, LETTER).when(is_pass, PASS).otherwise(OTHER)


def classify_program(courses: DataFrame, letter_categories: Sequence[int],
                     pass_categories: Sequence[int]) -> DataFrame:
    """Each course labelled by its own category (sub-categories are not followed)."""
    return courses.select(
        "id", "category",
        program_of(F.col("category"), letter_categories, pass_categories).alias("program"),
    )


def scope_courses(courses: DataFrame, categories: Sequence[int], course_ids=None,
                  course_key: str | None = None) -> DataFrame:
    """Courses in the listed categories, optionally limited to chosen courses (a DataFrame
    with an ``id`` column, or a predicate on ``courses``) or to one course key."""
    if not categories:
        return courses.filter(F.lit(False))
    out = courses.filter(F.col("category").isin(list(categories)))
    if isinstance(course_ids, DataFrame):
        out = out.join(course_ids.select("id").distinct(), "id", "left_semi")
    elif course_ids is not None:
        out = out.filter(course_ids)
    if course_key is not None:
        out = out.filter(F.col("idnumber") == F.lit(course_key))
    return out


def letter_courses(courses: DataFrame, cfg: Config, course_ids=None) -> DataFrame:
    """Letter-program courses that have a named category row."""
    return scope_courses(courses, cfg.letter_categories, course_ids).filter(
        F.col("category_name").isNotNull()
    )


def pass_courses(courses: DataFrame, cfg: Config, course_ids=None) -> DataFrame:
    """Pass-program courses, without 'Master ...' full names or the online shells' short
    names (case-insensitive; a NULL name also excludes the course)."""
    excluded = starts_with_any_ci(F.col("fullname"), cfg.excluded_fullname_prefixes) | \
        starts_with_any_ci(F.col("shortname"), cfg.excluded_shortname_prefixes)
    return scope_courses(courses, cfg.pass_categories, course_ids).filter(
        F.col("fullname").isNotNull() & F.col("shortname").isNotNull() & ~excluded
    )


def letter_final(name, cfg: Config):
    return folded_name_matches(
        name,
        cfg.final_names_both + cfg.final_names_letter_only,
        cfg.final_prefixes_both + cfg.final_prefixes_letter_only,
    )


def pass_final(name, cfg: Config):
    return folded_name_matches(name, cfg.final_names_both, cfg.final_prefixes_both)


def final_assessments(items: DataFrame, cfg: Config) -> DataFrame:
    """Activity grade items flagged as the letter program's (by activity name) and the pass
    program's (by item name) final assessment."""
    return items.filter(F.col("itemtype") == "mod").select(
        "id", "courseid", "itemmodule", "activityname", "itemname",
        letter_final(F.col("activityname"), cfg).alias("letter_final"),
        pass_final(F.col("itemname"), cfg).alias("pass_final"),
    )


def eligible_learners(learners: DataFrame) -> DataFrame:
    """Per learner: known to the registrar, and allowed in each branch. The quiz branch also
    needs a platform id number (spaces count as present); the pass branch ignores deletion."""
    not_deleted = F.coalesce(F.col("deleted") == 0, F.lit(False))
    has_student = F.col("x_number").isNotNull()
    has_idnumber = F.col("idnumber").isNotNull() & (F.col("idnumber") != "")
    return learners.select(
        "id", "x_number",
        has_student.alias("has_student"),
        not_deleted.alias("assignment_ok"),
        (not_deleted & has_idnumber).alias("quiz_ok"),
        has_student.alias("pass_ok"),
    )


def enrolled_roster(enrolments: DataFrame, learners: DataFrame, method: str = "sis") -> DataFrame:
    """(course, learner) pairs with a registrar enrolment and a registrar student number.

    ``has_sis`` tells whether the pair also has a platform enrolment by the registrar method.
    Enrolment status is not tested. The pair grouping is partially aggregated map-side, so a
    course holding most learners does not gather in one task.
    """
    pairs = enrolments.groupBy("courseid", "userid").agg(
        F.max(F.col("source") == "registrar").alias("_reg"),
        F.max(F.coalesce((F.col("source") == "platform") & (F.col("method") == method),
                         F.lit(False))).alias("has_sis"),
    ).filter(F.col("_reg"))
    students = learners.filter(F.col("x_number").isNotNull()).select(
        F.col("id").alias("userid"), "x_number"
    )
    return pairs.join(students, "userid").select("courseid", "userid", "x_number", "has_sis")
