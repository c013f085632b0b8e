"""Registrar course state: inferring it from course-search probes, saving it in the ledger,
planning the changes that open a course, and planning its restore."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksync.functions.replies import (
    COURSE_PROFILES, as_array, course_profile_text, parse_reply, readable,
)
from marksync.functions.requests import course_update_request
from marksync.operators.replies import COURSE_SEARCH, distinct_replies, latest_reply
from marksync.sources.schemas import LEDGER_COLUMNS


def infer_course_state(blocked: DataFrame, replies: DataFrame) -> DataFrame:
    """Status and applicability of blocked courses from course-search replies.

    Public if the unfiltered round-1 search shows a Public profile, else Internal. An
    Internal course is invisible to searches, so its Active/Inactive status comes from the
    round-2 Active-only re-probe sent after it was made Public (NULL until that exists).
    A list of profiles counts by its first element.
    """
    r = latest_reply(
        distinct_replies(replies).filter(F.col("kind") == COURSE_SEARCH),
        ["coursenumber", "active_only", "round"],
    )
    profile = F.when(
        readable(F.col("response")),
        F.try_element_at(
            as_array(course_profile_text(parse_reply(F.col("response"))), COURSE_PROFILES),
            F.lit(1),
        ),
    )
    active = F.coalesce(F.col("active_only"), F.lit(False))
    probes = r.select("coursenumber", active.alias("active"), "round", profile.alias("p"))
    per_course = probes.groupBy("coursenumber").agg(
        F.max(F.when(~F.col("active") & (F.col("round") == 1),
                     F.coalesce(F.col("p.applicability") == "Public", F.lit(False))))
        .alias("_public"),
        F.max(F.when(F.col("active") & (F.col("round") == 1), F.col("p").isNotNull()))
        .alias("_r1_active"),
        F.max(F.when(F.col("active") & (F.col("round") == 2), F.col("p").isNotNull()))
        .alias("_r2_active"),
    )
    state = per_course.join(blocked.select("coursenumber").distinct(), "coursenumber",
                            "left_semi")
    is_public = F.coalesce(F.col("_public"), F.lit(False))
    probe = F.when(is_public, F.coalesce(F.col("_r1_active"), F.lit(False))) \
        .otherwise(F.col("_r2_active"))
    return state.select(
        "coursenumber",
        F.when(probe, "Active").when(~probe, "Inactive").alias("course_status"),
        F.when(is_public, "Public").otherwise("Internal").alias("course_applicability"),
    )


def snapshot_course_state(ledger: DataFrame, observed: DataFrame) -> DataFrame:
    """Saves each observed course's state on all its ledger rows without overwriting a value
    already saved: the lowest-id row's saved status (and, independently, applicability) beats
    the observation."""
    saved = ledger.groupBy("coursenumber").agg(
        F.min_by("course_status", F.when(F.col("course_status").isNotNull(), F.col("id")))
        .alias("_s"),
        F.min_by("course_applicability",
                 F.when(F.col("course_applicability").isNotNull(), F.col("id"))).alias("_a"),
    )
    target = observed.join(saved, "coursenumber", "left").select(
        F.col("coursenumber").alias("_cn"),
        F.coalesce("_s", "course_status").alias("_status"),
        F.coalesce("_a", "course_applicability").alias("_appl"),
    )
    j = ledger.join(target, ledger["coursenumber"] == target["_cn"], "left")
    hit = F.col("_cn").isNotNull()
    changed = {
        "course_status": F.when(hit, F.col("_status")).otherwise(F.col("course_status")),
        "course_applicability": F.when(hit, F.col("_appl"))
        .otherwise(F.col("course_applicability")),
    }
    return j.select(*[changed.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def plan_course_changes(observed: DataFrame) -> DataFrame:
    """Step 1 makes an Internal course Public; step 2 makes an Inactive course Active."""
    steps = F.array_compact(F.array(
        F.when(F.col("course_applicability") == "Internal",
               F.struct(F.lit(1).alias("step"), F.lit(None).cast("string").alias("status"),
                        F.lit("Public").alias("applicability"))),
        F.when(F.col("course_status") == "Inactive",
               F.struct(F.lit(2).alias("step"), F.lit("Active").alias("status"),
                        F.lit(None).cast("string").alias("applicability"))),
    ))
    return observed.select("coursenumber", F.inline(steps))


def course_change_requests(changes: DataFrame) -> DataFrame:
    """Course update bodies holding only the changed field."""
    return changes.select(
        "coursenumber", "step", F.col("status").alias("objectstatuscode"), "applicability",
        course_update_request(F.col("coursenumber"), F.col("status"),
                              F.col("applicability")).alias("body"),
    )


def restore_requests(to_restore: DataFrame) -> DataFrame:
    """Send each opened course's saved status and applicability back."""
    return to_restore.select(
        "coursenumber", "course_status", "course_applicability",
        course_update_request(F.col("coursenumber"), F.col("course_status"),
                              F.col("course_applicability")).alias("body"),
    )
