"""Gradebook facts a posting rests on: course totals and dated evidence of a final activity.

The grade table is the largest input. Every join here is an equi-join from it to a grade-item
dimension (one row per item), so Spark may broadcast the item side when its measured size is
small and otherwise uses a sort-merge join whose skewed partitions (the hot course's total
item) AQE splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def course_totals(items: DataFrame, grades: DataFrame) -> DataFrame:
    """Each learner's grade on the course-total item, with the grade row's own maximum."""
    total_items = items.filter(F.col("itemtype") == "course").select(
        F.col("id").alias("itemid"), "courseid"
    )
    return grades.join(total_items, "itemid").select(
        F.col("id").alias("gradeid"), "courseid", "userid",
        F.col("finalgrade").alias("total"),
        F.col("rawgrademax").alias("total_max"),
        F.col("timemodified").alias("total_time"),
    )


def assignment_evidence(attempts: DataFrame, items: DataFrame) -> DataFrame:
    """Latest submitted assignment attempts, placed in the course of their assignment item.
    Instances of other modules never match (instance ids are numbered per module)."""
    subs = attempts.filter(
        (F.col("modname") == "assign") & (F.col("status") == "submitted") & (F.col("latest") == 1)
    )
    assign_items = items.filter(
        (F.col("itemtype") == "mod") & (F.col("itemmodule") == "assign")
    ).select(F.col("iteminstance").alias("instance"), "courseid", "activityname")
    return subs.join(assign_items, "instance").select(
        F.col("id").alias("attemptid"), "courseid", "userid", "activityname",
        F.col("timemodified").alias("evidence_epoch"),
    )


def quiz_evidence(items: DataFrame, grades: DataFrame, attempts: DataFrame) -> DataFrame:
    """Quiz grades, one row per finished attempt of that learner on that quiz (or one row
    with no attempt), dated by the attempt, else by the grade."""
    quiz_items = items.filter(
        (F.col("itemtype") == "mod") & (F.col("itemmodule") == "quiz")
    ).select(F.col("id").alias("itemid"), "courseid", "iteminstance", "activityname")
    qg = grades.join(quiz_items, "itemid").select(
        F.col("id").alias("gradeid"), "courseid", "userid", "iteminstance", "activityname",
        F.col("finalgrade").alias("item_grade"), F.col("timemodified").alias("item_time"),
    )
    finished = attempts.filter(
        (F.col("modname") == "quiz") & (F.col("status") == "finished")
    ).select(
        F.col("id").alias("attemptid"), F.col("instance").alias("iteminstance"), "userid",
        F.col("timemodified").alias("timefinish"),
    )
    return qg.join(finished, ["iteminstance", "userid"], "left").select(
        "gradeid", "attemptid", "courseid", "userid", "activityname", "item_grade", "item_time",
        "timefinish", F.coalesce("timefinish", "item_time").alias("evidence_epoch"),
    )


def module_evidence(items: DataFrame, grades: DataFrame, completions: DataFrame,
                    require_module: bool = True) -> DataFrame:
    """Activity grades with the learner's completion (state exactly 1) of that activity,
    dated by the completion time when it is set (> 0), else by the grade's time."""
    mod_items = items.filter(F.col("itemtype") == "mod")
    if require_module:
        mod_items = mod_items.filter(F.col("coursemoduleid").isNotNull())
    mod_items = mod_items.select(
        F.col("id").alias("itemid"), "courseid", "coursemoduleid", "itemname"
    )
    ig = grades.join(mod_items, "itemid").select(
        F.col("id").alias("gradeid"), "itemid", "courseid", "coursemoduleid", "userid",
        "itemname", F.col("finalgrade").alias("item_grade"),
        F.col("rawgrademax").alias("item_max"), F.col("timemodified").alias("item_time"),
    )
    done = completions.filter(
        (F.col("kind") == "module") & (F.col("completionstate") == 1)
    ).select(
        F.col("id").alias("completionid"), "coursemoduleid", "userid",
        F.col("timecompleted").alias("completion_time"),
    )
    out = ig.join(done, ["coursemoduleid", "userid"], "left")
    return out.select(
        "gradeid", "completionid", "courseid", "userid", "itemname", "item_grade", "item_max",
        "item_time", "completion_time",
        F.when(F.col("completion_time") > 0, F.col("completion_time"))
        .otherwise(F.col("item_time")).alias("evidence_epoch"),
        "itemid",
    )


def completed_pairs(completions: DataFrame, settled_only: bool) -> DataFrame:
    """(courseid, userid) with a completed course; ``settled_only`` also needs no pending
    re-aggregation. Distinct pairs, for semi-joins."""
    c = completions.filter((F.col("kind") == "course") & F.col("timecompleted").isNotNull())
    if settled_only:
        c = c.filter(F.col("reaggregate") == 0)
    return c.select("courseid", "userid")
