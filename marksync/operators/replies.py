"""Registrar replies: redelivery removal, latest reply per request, success rules, section
search results, and delivery reports.

Replies arrive at least once (a redelivered row repeats its ``reply_id``) and a request may be
answered more than once; the reply with the greatest ``seq`` (send order) is the one that
counts. Both reductions are ``groupBy`` aggregations, partially aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marksync.config import (
    MESSAGE_ALREADY_GRADED, REASON_POSTED, REASON_POSTED_AGAIN, REASON_UNREADABLE,
)
from marksync.functions.replies import (
    SECTION_PROFILES, as_array, course_profile_text, integer_text,
    parse_reply, readable, section_profiles_text, strip_brackets,
)

GRADE, DROP = "grade", "drop"
SECTION_SEARCH, COURSE_SEARCH, COURSE_UPDATE = "section_search", "course_search", "course_update"

RESOLVED, NO_EXACT_MATCH, UNLISTED = "resolved", "no_exact_match", "unlisted"


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id (redelivered copies are equal rows)."""
    return replies.dropDuplicates(["reply_id"])


def latest_reply(replies: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per ``key``, the reply with the greatest seq (ties broken by reply_id)."""
    cols = replies.columns
    return replies.groupBy(*key).agg(
        F.max_by(F.struct(*cols), F.struct("seq", "reply_id")).alias("_r")
    ).select("_r.*")


def latest_post_replies(replies: DataFrame, kinds: Sequence[str] = (GRADE, DROP)) -> DataFrame:
    """Grade and drop replies to ledger rows: one per reply_id, then the latest per sid."""
    r = distinct_replies(replies).filter(F.col("kind").isin(list(kinds)) & F.col("sid").isNotNull())
    return latest_reply(r, ["sid"])


def with_judgement(replies: DataFrame) -> DataFrame:
    """Adds ``readable``, ``success``, ``poststatus`` and ``reason`` by the rule for each kind.

    * grade (ledger rule): status exactly OK -> (1, posted); an error code with the
      already-graded message -> (1, posted again); else 0 with the registrar's message, or
      'unreadable response' when there is none.
    * drop: readable with no exception -> (1, NULL reason); else as a failed grade.
    * section and course searches (presence rule): a profile object or array is present.
    * course update: responseCode exactly 'Success'.
    """
    p = parse_reply(F.col("response"))
    ok_read = readable(F.col("response"))
    exc = p["SRSException"]
    has_exc = ok_read & exc.isNotNull()
    message = F.when(ok_read, exc["message"])
    status = F.when(ok_read, p["createOrUpdateStudentFinalGradeResult"]["status"])
    already = has_exc & exc["errorCode"].isNotNull() & \
        (F.coalesce(exc["message"], F.lit("")) == MESSAGE_ALREADY_GRADED)
    failure_reason = F.coalesce(message, F.lit(REASON_UNREADABLE))
    kind = F.col("kind")

    grade_status = F.when(F.coalesce(status == "OK", F.lit(False)) | already, 1).otherwise(0)
    grade_reason = (
        F.when(F.coalesce(status == "OK", F.lit(False)), F.lit(REASON_POSTED))
        .when(already, F.lit(REASON_POSTED_AGAIN))
        .otherwise(failure_reason)
    )
    drop_ok = ok_read & ~has_exc
    section_present = ok_read & section_profiles_text(p).isNotNull()
    course_present = ok_read & course_profile_text(p).isNotNull()
    update_ok = ok_read & F.coalesce(
        p["updateCourseResult"]["responseCode"] == "Success", F.lit(False)
    )

    poststatus = (
        F.when(kind == GRADE, grade_status)
        .when(kind == DROP, F.when(drop_ok, 1).otherwise(0))
    )
    reason = (
        F.when(kind == GRADE, grade_reason)
        .when(kind == DROP, F.when(drop_ok, F.lit(None).cast("string")).otherwise(failure_reason))
    )
    success = (
        F.when(kind.isin(GRADE, DROP), poststatus == 1)
        .when(kind == SECTION_SEARCH, section_present)
        .when(kind == COURSE_SEARCH, course_present)
        .when(kind == COURSE_UPDATE, update_ok)
        .otherwise(F.lit(False))
    )
    return replies.select(
        "*",
        ok_read.alias("readable"),
        success.alias("success"),
        poststatus.cast("int").alias("poststatus"),
        reason.alias("reason"),
    )


def classify_responses(replies: DataFrame) -> DataFrame:
    """Each distinct reply judged under the rule for its kind."""
    return with_judgement(distinct_replies(replies)).select(
        "reply_id", "kind", "success", "poststatus", "reason"
    )


def _candidates(replies: DataFrame, *carry: str) -> DataFrame:
    """Section-search replies as one row per candidate section with its position (from 0),
    registrar id and course number; an unreadable reply or one without profiles gives no
    rows. ``carry`` names reply columns kept on each row."""
    profiles = as_array(section_profiles_text(parse_reply(F.col("response"))), SECTION_PROFILES)
    exploded = replies.select(
        "coursenumber", "sectionnumber", *carry,
        F.posexplode(F.when(readable(F.col("response")), profiles)).alias("pos", "profile"),
    )
    return exploded.filter(F.col("profile").isNotNull()).select(
        "coursenumber", "sectionnumber", *carry, F.col("pos").cast("int").alias("pos"),
        integer_text(F.col("profile")["objectId"]).alias("object_id"),
        F.col("profile")["associatedCourse"]["courseNumber"].alias("candidate_course"),
    )


def flatten_section_results(replies: DataFrame) -> DataFrame:
    """Candidates of the latest section-search reply of each searched section."""
    r = latest_reply(
        distinct_replies(replies).filter(F.col("kind") == SECTION_SEARCH),
        ["coursenumber", "sectionnumber"],
    )
    return _candidates(r)


def resolution_drift(replies: DataFrame, page_size: int = 250) -> DataFrame:
    """Sections whose section-search replies, taken one by one, resolve to more than one
    registrar id: grades sent after different searches would go to different sections.
    Each reply is resolved like the latest one (first exact course match within the first
    page); groups are per section and hold one row per reply."""
    r = distinct_replies(replies).filter(F.col("kind") == SECTION_SEARCH)
    matched = _candidates(r, "reply_id").filter(
        (F.col("pos") < page_size) & (F.col("candidate_course") == F.col("coursenumber")))
    per_reply = matched.groupBy("coursenumber", "sectionnumber", "reply_id").agg(
        F.min_by("object_id", "pos").alias("csobjectid"))
    return per_reply.groupBy("coursenumber", "sectionnumber").agg(
        F.count(F.lit(1)).alias("resolved_replies"),
        F.sort_array(F.collect_set("csobjectid")).alias("csobjectids"),
    ).filter(F.size("csobjectids") > 1)


def searched_sections(replies: DataFrame) -> DataFrame:
    """Course sections that have at least one section-search reply."""
    return replies.filter(F.col("kind") == SECTION_SEARCH).select(
        "coursenumber", "sectionnumber"
    ).distinct()


def resolve_section_ids(candidates: DataFrame, sections: DataFrame,
                        page_size: int = 250) -> DataFrame:
    """Per searched section: the id of the first candidate (lowest position within the first
    page) whose course number equals the section's exactly -> 'resolved'; candidates but no
    match -> 'no_exact_match'; no candidates -> 'unlisted'."""
    page = candidates.filter(F.col("pos") < page_size)
    matched = F.col("candidate_course") == F.col("coursenumber")
    per_section = page.groupBy("coursenumber", "sectionnumber").agg(
        F.min_by("object_id", F.when(matched, F.col("pos"))).alias("csobjectid"),
        F.max(F.coalesce(matched, F.lit(False))).alias("_any_match"),
    )
    # NULL-safe: a search for a section with no code is still one searched section.
    ps = per_section.select(F.col("coursenumber").alias("_cn"),
                            F.col("sectionnumber").alias("_sn"), "csobjectid", "_any_match")
    on = sections["coursenumber"].eqNullSafe(ps["_cn"]) & \
        sections["sectionnumber"].eqNullSafe(ps["_sn"])
    return sections.join(ps, on, "left").select(
        "coursenumber", "sectionnumber",
        F.when(F.col("_any_match"), F.col("csobjectid")).alias("csobjectid"),
        F.when(F.col("_any_match"), F.lit(RESOLVED))
        .when(F.col("_any_match").isNotNull(), F.lit(NO_EXACT_MATCH))
        .otherwise(F.lit(UNLISTED)).alias("resolution"),
    )


def section_resolutions(replies: DataFrame, page_size: int = 250) -> DataFrame:
    """:func:`resolve_section_ids` over every section that has a search reply."""
    return resolve_section_ids(flatten_section_results(replies), searched_sections(replies),
                               page_size)


def unlisted_courses(resolutions: DataFrame) -> DataFrame:
    """Course numbers with a section the registrar does not list; each must be made Public."""
    return resolutions.filter(F.col("resolution") == UNLISTED).groupBy("coursenumber").agg(
        F.count(F.lit(1)).alias("unlisted_sections")
    ).select("coursenumber", "unlisted_sections", F.lit("Public").alias("applicability"))


def posting_report(replies: DataFrame) -> DataFrame:
    """Each grade request's latest answer: result status and code, or the error code and the
    message without its brackets. All NULL for unreadable replies."""
    no_sid = F.col("sid").isNull()
    r = distinct_replies(replies).filter(F.col("kind") == GRADE).select(
        "*",
        F.when(no_sid, F.col("x_number")).alias("_rx"),
        F.when(no_sid, F.col("coursenumber")).alias("_rc"),
        F.when(no_sid, F.col("sectionnumber")).alias("_rs"),
    )
    last = latest_reply(r, ["sid", "_rx", "_rc", "_rs"])
    p = parse_reply(F.col("response"))
    ok = readable(F.col("response"))
    res = p["createOrUpdateStudentFinalGradeResult"]
    exc = p["SRSException"]
    return last.select(
        "sid", "x_number", "coursenumber", "sectionnumber", "seq",
        F.when(ok, res["status"]).alias("status"),
        F.when(ok, res["responseCode"]).alias("responsecode"),
        F.when(ok, exc["errorCode"]).alias("errorcode"),
        F.when(ok, strip_brackets(exc["message"])).alias("message"),
        "elapsed",
    )


def run_summary(replies: DataFrame) -> DataFrame:
    """Per kind of request: replies, courses, successes, failures and total elapsed seconds."""
    j = with_judgement(distinct_replies(replies))
    return j.groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("coursenumber").alias("courses"),
        F.count_if(F.col("success")).alias("succeeded"),
        F.round(F.sum("elapsed"), 3).alias("elapsed_total"),
    ).select(
        "kind", "requests", "courses", "succeeded",
        (F.col("requests") - F.col("succeeded")).alias("failed"), "elapsed_total",
    )


def failure_reasons(replies: DataFrame) -> DataFrame:
    """Why grade and drop posts were refused, counting each ledger row's latest reply once.
    ``share`` is over all classified replies of the kind; ``rank`` 1 is the most common."""
    j = with_judgement(latest_post_replies(replies))
    per_kind = j.groupBy("kind").agg(F.count(F.lit(1)).alias("_all"))
    failed = j.filter(F.col("poststatus") == 0).groupBy("kind", "reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.partitionBy("kind").orderBy(F.col("n_rows").desc(), F.col("reason").asc_nulls_first())
    return failed.join(per_kind, "kind").select(
        "kind", "reason", "n_rows",
        (F.col("n_rows") / F.col("_all")).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )
