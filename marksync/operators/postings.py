"""Final-grade postings: who finished a course, with which grade, on which local date.

Three branches derive postings, each with its own eligibility rules:

* letter program, evidenced by a submitted final assignment;
* letter program, evidenced by a final quiz grade (attempts optional);
* pass program, a Pass when the final item and the course total both reach the threshold.

The two letter branches share one join plan: their evidence is unioned first and each row is
then held to its own branch's rules, so totals, roster, completions and scales are read and
joined once. Rows are reduced to one per posting key with ``max_by`` (partially aggregated
map-side, so a hot course never gathers in one task).
Rows carry a few working columns (``courseid``, ``idnumber``, ``evidence_epoch``, ``branch``)
that the sync jobs need; :data:`POSTING_COLUMNS` is the public shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksync.config import SECONDS_PER_DAY, Config
from marksync.functions.dates import registrar_date
from marksync.functions.keys import course_number, section_number
from marksync.operators.eligibility import (
    enrolled_roster, letter_courses, letter_final, pass_courses, pass_final,
)
from marksync.operators.evidence import (
    assignment_evidence, course_totals, module_evidence, quiz_evidence,
)
from marksync.operators.grading import effective_scale, letter_of, reaches, site_scale_exists
from marksync.sources.schemas import POSTING_COLUMNS

BRANCH_ASSIGNMENT = 0
BRANCH_QUIZ = 1
BRANCH_PASS = 2

WORK_COLUMNS = ("courseid", "idnumber", "evidence_epoch", "branch")
WIDE_COLUMNS = POSTING_COLUMNS + WORK_COLUMNS


def record_key(idnumber: Column, x_number: Column, grade: Column) -> Column:
    """Course key, student number and grade joined by spaces; NULL if any part is NULL."""
    return F.concat(idnumber, F.lit(" "), x_number, F.lit(" "), grade.cast("string"))


def changed_since(cutoff: int, *epochs: Column) -> Column:
    """Any of the times is strictly after the cutoff (NULL times never qualify)."""
    test = F.lit(False)
    for e in epochs:
        test = test | F.coalesce(e > F.lit(cutoff), F.lit(False))
    return test


def dedupe_postings(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values, all columns taken
    from that one row."""
    cols = [c for c in rows.columns]
    best = F.max_by(F.struct(*cols), F.struct(*order))
    return rows.groupBy(*key).agg(best.alias("_p")).select("_p.*")


def with_earlier_states(rows: DataFrame, found: str, time: str) -> DataFrame:
    """Grades joined with dated rows, as seen over time: each row as it is, and each grade once
    more without ``time``, valid ``until`` the first of its dated rows appeared."""
    first = F.min(F.coalesce(time, F.lit(0))).over(Window.partitionBy("gradeid"))
    none = F.lit(None).cast("bigint")
    now = F.struct(F.col(time).alias("time"), none.alias("until"))
    before = F.struct(none.alias("time"), F.col("_first").alias("until"))
    had_none = F.col(found).isNotNull() & (F.col(time) == F.col("_first"))
    states = F.when(had_none, F.array(now, before)).otherwise(F.array(now))
    return rows.withColumn("_first", first).withColumn("_state", F.explode(states)).withColumns(
        {time: F.col("_state.time"), "until": F.col("_state.until")}).drop("_first", "_state")


def due_period(seen: Sequence[str], recent: Column, days: int | None) -> list[Column]:
    """``due_from``, when the last of the ``seen`` times has passed, and ``due_until``, when a state
    ends or its most ``recent`` time leaves the look-back (NULL: never)."""
    leaves = recent + F.lit(None if days is None else days * SECONDS_PER_DAY).cast("bigint")
    return [F.greatest(F.lit(0).cast("bigint"), *seen).alias("due_from"),
            F.least("until", leaves).alias("due_until")]


def _shape(rows: DataFrame, name: Column, grade_in_key: Column, letter: Column,
           evidence: Column, branch: int, zone: str, more: Sequence[Column] = ()) -> DataFrame:
    return rows.select(
        record_key(F.col("idnumber"), F.col("x_number"), grade_in_key).alias("uniqer"),
        name.alias("name"),
        course_number(F.col("idnumber")).alias("coursenumber"),
        section_number(F.col("idnumber")).alias("sectionnumber"),
        "x_number",
        letter.alias("finallettergrade"),
        registrar_date(evidence, zone).alias("finaldate"),
        "courseid", "idnumber",
        evidence.alias("evidence_epoch"),
        F.lit(branch).alias("branch"), "userid", *more,
    )


def program_items(items: DataFrame, courses: DataFrame) -> DataFrame:
    """Grade items of the program's courses only, so the gradebook joins below carry no
    grade of another program's course. The item table is a dimension; this is a semi-join
    of it with the (already filtered) course list."""
    return items.join(courses.select(F.col("id").alias("courseid")), "courseid", "left_semi")


def letter_evidence(t, cfg: Config, items: DataFrame | None = None,
                    timed: bool = False) -> DataFrame:
    """Evidence of both letter branches as one table, one row per piece of evidence:

    * branch 0: a latest submitted final assignment, dated by the submission;
    * branch 1: a non-negative final-quiz grade with each finished attempt (or none), dated
      by the attempt, else by the grade; its grade goes into the record key.

    ``recent_a``/``recent_b`` are the times the look-back tests for the branch (the course
    total's time is added for branch 0 once totals are joined). ``timed`` adds the quiz grades as
    they were before their first attempt, and ``until`` when.
    """
    items = items if items is not None else t.grade_items
    assign = assignment_evidence(t.attempts, items).filter(
        letter_final(F.col("activityname"), cfg)
    ).select(
        "courseid", "userid", F.lit(BRANCH_ASSIGNMENT).alias("branch"),
        F.col("evidence_epoch"), F.col("evidence_epoch").alias("recent_a"),
        F.lit(None).cast("bigint").alias("recent_b"),
        F.lit(None).cast("decimal(10,5)").alias("key_grade"),
    )
    quiz = quiz_evidence(items, t.grade_grades, t.attempts).filter(
        letter_final(F.col("activityname"), cfg)
        & F.col("item_grade").isNotNull() & (F.col("item_grade") >= 0)
    )
    until = []
    if timed:
        quiz = with_earlier_states(quiz, "attemptid", "timefinish").withColumn(
            "evidence_epoch", F.coalesce("timefinish", "item_time"))
        assign = assign.withColumn("until", F.lit(None).cast("bigint"))
        until = ["until"]
    quiz = quiz.select(
        "courseid", "userid", F.lit(BRANCH_QUIZ).alias("branch"), "evidence_epoch",
        F.col("timefinish").alias("recent_a"), F.col("item_time").alias("recent_b"),
        F.col("item_grade").alias("key_grade"), *until,
    )
    return assign.unionByName(quiz)


def letter_candidates(t, cfg: Config, course_ids=None, branches=(BRANCH_ASSIGNMENT, BRANCH_QUIZ),
                      due_days: int | None = None) -> DataFrame:
    """Both letter branches through one join plan, each row kept under its branch's rules; one
    row per piece of evidence, with the learner's ``userid``.

    The evidence of the two branches is unioned first, so the course totals, the roster,
    the learners, the completions and the scales are each read and joined once, and every
    join is keyed by (course, learner) or by course. Rules per branch:

    * assignment: a platform enrolment by the registrar method, a settled course completion
      (no pending re-aggregation), a site scale, evidence or total newer than the cutoff;
    * quiz: a non-empty platform id number, a course completion, attempt or quiz grade
      newer than the cutoff.

    Both need a registrar enrolment, a student number, an undeleted account and a
    non-negative course total.

    With ``due_days``, rows also tell from when until when (``due_from``, ``due_until``) a run that
    looks back so many days finds them, and include what only earlier runs found.
    """
    courses = letter_courses(t.courses, cfg, course_ids)
    has_site = site_scale_exists(t.grade_letters)
    scales = effective_scale(courses, t.grade_letters, has_site)
    dims = courses.select(F.col("id").alias("courseid"), "idnumber",
                          F.col("category_name").alias("cat_name"))
    items = program_items(t.grade_items, courses)
    cutoff = cfg.letter_cutoff
    is_assignment = F.col("branch") == BRANCH_ASSIGNMENT
    timed = due_days is not None
    evidence = letter_evidence(t, cfg, items, timed).filter(F.col("branch").isin(list(branches))).filter(
        is_assignment | changed_since(cutoff, F.col("recent_a"), F.col("recent_b")))
    totals = course_totals(items, t.grade_grades).filter(
        F.col("total").isNotNull() & (F.col("total") >= 0)
    ).select("courseid", "userid", "total", "total_max", "total_time")
    recent = evidence.join(totals, ["courseid", "userid"]).filter(
        ~is_assignment | changed_since(cutoff, F.col("recent_a"), F.col("total_time")))
    in_program = dims.select("courseid")
    roster = enrolled_roster(t.enrolments.join(in_program, "courseid", "left_semi"), t.learners,
                             cfg.registrar_method).select(
        "courseid", "userid", "x_number", "has_sis")
    accounts = t.learners.filter(F.col("deleted") == 0).select(
        F.col("id").alias("userid"),
        (F.col("idnumber").isNotNull() & (F.col("idnumber") != "")).alias("has_idnumber"))
    completed = t.completions.filter(
        (F.col("kind") == "course") & F.col("timecompleted").isNotNull()
    ).join(in_program, "courseid", "left_semi").groupBy("courseid", "userid").agg(
        F.max(F.coalesce(F.col("reaggregate") == 0, F.lit(False))).alias("settled"),
        F.min(F.when(F.col("reaggregate") == 0, F.col("timecompleted"))).alias("settled_at"),
        F.min("timecompleted").alias("completed_at"))
    rules = F.when(
        is_assignment, F.col("has_sis") & F.col("settled") & F.lit(has_site)
    ).otherwise(F.col("has_idnumber"))
    rows = (
        recent.join(dims, "courseid")
        .join(roster, ["courseid", "userid"])
        .join(accounts, "userid")
        .join(completed, ["courseid", "userid"])
        .filter(rules)
        .join(scales.select("courseid", "bands"), "courseid")
    )
    grade_in_key = F.when(is_assignment, F.col("total")).otherwise(F.col("key_grade"))
    period = []
    if timed:
        rows = rows.withColumn("done_at", F.when(is_assignment, F.col("settled_at")).otherwise(
            F.col("completed_at")))
        newest = F.greatest("recent_a", F.when(is_assignment, F.col("total_time")).otherwise(
            F.col("recent_b")))
        period = due_period(["recent_a", "recent_b", "total_time", "done_at"], newest, due_days)
    return rows.select(
        record_key(F.col("idnumber"), F.col("x_number"), grade_in_key).alias("uniqer"),
        F.col("cat_name").alias("name"),
        course_number(F.col("idnumber")).alias("coursenumber"),
        section_number(F.col("idnumber")).alias("sectionnumber"),
        "x_number",
        letter_of(F.col("total"), F.col("total_max"), F.col("bands")).alias("finallettergrade"),
        registrar_date(F.col("evidence_epoch"), cfg.zone).alias("finaldate"),
        "courseid", "idnumber", "evidence_epoch", "branch", "userid", *period,
    )


def letter_rows(t, cfg: Config, course_ids=None, branches=(BRANCH_ASSIGNMENT, BRANCH_QUIZ),
                each_course: bool = False) -> DataFrame:
    """:func:`letter_candidates` with one row per branch, section, student and letter.
    ``each_course`` keeps courses with equal keys apart."""
    return dedupe_postings(
        letter_candidates(t, cfg, course_ids, branches).drop("userid"),
        ["branch", "coursenumber", "sectionnumber", "x_number", "finallettergrade",
         *_course_key(each_course)],
        ["evidence_epoch", "uniqer", "finaldate", "courseid"],
    )


def _course_key(each_course: bool) -> list[str]:
    return ["courseid"] if each_course else []


def assignment_postings(t, cfg: Config, course_ids: Column | None = None) -> DataFrame:
    """Letter postings evidenced by a latest submitted final assignment."""
    return letter_rows(t, cfg, course_ids, branches=(BRANCH_ASSIGNMENT,))


def quiz_postings(t, cfg: Config, course_ids: Column | None = None) -> DataFrame:
    """Letter postings evidenced by a non-negative final quiz grade."""
    return letter_rows(t, cfg, course_ids, branches=(BRANCH_QUIZ,))


def merge_letter_branches(assignment: DataFrame, quiz: DataFrame) -> DataFrame:
    """:func:`merge_branch_rows` over the rows of the two branches given apart."""
    return merge_branch_rows(
        assignment.select(*WIDE_COLUMNS).unionByName(quiz.select(*WIDE_COLUMNS)))


def merge_branch_rows(both: DataFrame, each_course: bool = False,
                      apart: Sequence[str] = ()) -> DataFrame:
    """Distinct union of the two letter branches, then one row per non-NULL record key: the
    quiz row beats the assignment row, then the latest evidence. Rows with a NULL record key
    are kept once each.

    One aggregation does both: the grouping key is the record key, plus every posting column
    when the record key is NULL (so those rows only merge with exact repeats). Rows that differ in a
    column of ``apart`` never merge; those columns follow the others.
    """
    no_key = F.col("uniqer").isNull()
    key = [F.col("uniqer")] + [F.when(no_key, F.col(c)).alias(f"_k_{c}")
                               for c in POSTING_COLUMNS if c != "uniqer"]
    key += [F.col(c).alias("_k_course") for c in _course_key(each_course)]
    return both.groupBy(*key, *apart).agg(
        F.max_by(
            F.struct(*WIDE_COLUMNS),
            F.struct("branch", "evidence_epoch", "finallettergrade", "finaldate", "courseid"),
        ).alias("_p")
    ).select("_p.*", *apart)


def letter_postings(t, cfg: Config, course_ids: Column | None = None,
                    each_course: bool = False) -> DataFrame:
    """The letter program's postings (wide shape): both branches from one join plan, then
    merged by record key. ``each_course`` derives every course on its own, so courses that
    share a key, or have none, don't merge."""
    return merge_branch_rows(letter_rows(t, cfg, course_ids, each_course=each_course), each_course)


def pass_candidates(t, cfg: Config, course_ids: Column | None = None,
                    due_days: int | None = None) -> DataFrame:
    """Pass evidence, one row per piece: the final item grade and the course total both reach the threshold.
    Deletion and course completion are not tested; a registrar enrolment and a platform
    enrolment by the registrar method are. ``due_days`` as in :func:`letter_candidates`."""
    program = pass_courses(t.courses, cfg, course_ids)
    courses = program.select(F.col("id").alias("courseid"), "idnumber")
    items = program_items(t.grade_items, program)
    pct = cfg.pass_threshold_percent
    finals = module_evidence(
        items, t.grade_grades, t.completions, require_module=False
    ).filter(
        pass_final(F.col("itemname"), cfg)
        & F.coalesce(reaches(F.col("item_grade"), F.col("item_max"), pct), F.lit(False))
    )
    period = []
    if due_days is not None:
        finals = with_earlier_states(finals, "completionid", "completion_time")
        times = ["completion_time", "item_time", "total_time"]
        period = due_period(times, F.greatest(*times), due_days)
    totals = course_totals(items, t.grade_grades).filter(
        F.coalesce(reaches(F.col("total"), F.col("total_max"), pct), F.lit(False))
    )
    in_program = t.enrolments.join(courses.select("courseid"), "courseid", "left_semi")
    roster = enrolled_roster(in_program, t.learners, cfg.registrar_method).filter(
        F.col("has_sis")
    ).select("courseid", "userid", "x_number")
    rows = (
        finals.join(courses, "courseid")
        .join(totals, ["courseid", "userid"])
        .filter(changed_since(cfg.pass_cutoff, F.col("completion_time"), F.col("item_time"),
                              F.col("total_time")))
        .join(roster, ["courseid", "userid"])
    )
    return _shape(
        rows, F.lit(None).cast("string"), F.col("total"), F.lit("Pass"),
        F.col("evidence_epoch"), BRANCH_PASS, cfg.zone, period,
    )


def pass_postings(t, cfg: Config, course_ids: Column | None = None,
                  each_course: bool = False) -> DataFrame:
    """:func:`pass_candidates` with one row per section and student; ``each_course`` as in
    :func:`letter_postings`."""
    return dedupe_postings(
        pass_candidates(t, cfg, course_ids).drop("userid"),
        ["coursenumber", "sectionnumber", "x_number", *_course_key(each_course)],
        ["evidence_epoch", "uniqer", "finaldate", "courseid"],
    )


def public(postings: DataFrame) -> DataFrame:
    """The seven posting columns."""
    return postings.select(*POSTING_COLUMNS)
