"""Review and monitoring reports over postings, the ledger, courses and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marksync.config import Config
from marksync.functions.dates import (
    local_wallclock, normalize_grade_date, registrar_date, registrar_date_to_date,
)
from marksync.functions.keys import course_number, delimiter_count, key_roundtrips, section_number
from marksync.functions.numbering import number_within
from marksync.operators.replies import distinct_replies

SECONDS_PER_DAY = 86400


def split_course_keys(courses: DataFrame) -> DataFrame:
    """Course number and section of every course key, and whether they rebuild the key."""
    k = F.col("idnumber")
    return courses.select(
        "id", "idnumber", course_number(k).alias("coursenumber"),
        section_number(k).alias("sectionnumber"), key_roundtrips(k).alias("key_roundtrips"),
    )


def course_key_audit(courses: DataFrame) -> DataFrame:
    """Courses whose key cannot post on schedule, with the first problem found."""
    k = F.col("idnumber")
    problem = (
        F.when(k.isNull(), "null").when(k == "", "empty")
        .when(delimiter_count(k) == 0, "no_delimiter")
        .when(delimiter_count(k) > 1, "several_delimiters")
        .when(k.rlike(r"^\s|\s$"), "untrimmed")
    )
    return courses.select(
        "id", "idnumber", problem.alias("problem"), course_number(k).alias("coursenumber"),
        section_number(k).alias("sectionnumber"),
    ).filter(F.col("problem").isNotNull())


def completion_dates(completions: DataFrame, zone: str) -> DataFrame:
    """Course completion times as the registrar's local date text."""
    return completions.filter(
        (F.col("kind") == "course") & F.col("timecompleted").isNotNull()
    ).select("id", "timecompleted", registrar_date(F.col("timecompleted"), zone).alias("finaldate"))


def normalize_grade_dates(ledger: DataFrame, cfg: Config) -> DataFrame:
    return ledger.select(
        "id", "gradedate",
        normalize_grade_date(F.col("gradedate"), cfg.grade_date_formats).alias("finaldate"),
    )


def category_catalog(courses: DataFrame) -> DataFrame:
    """Named course categories with their course counts, numbered in name order."""
    cats = courses.filter(F.col("category_name").isNotNull()).groupBy(
        F.col("category").alias("id")
    ).agg(F.min("category_name").alias("name"), F.count(F.lit(1)).alias("courses"))
    numbered = number_within(cats, [], [F.col("name").asc(), F.col("id").asc()], name="pos")
    return numbered.select(F.col("pos").cast("int").alias("pos"), "id", "name", "courses")


def sections_to_post(letter: DataFrame, passed: DataFrame) -> DataFrame:
    """Sections with at least one posting per program, listed once, with counts."""
    both = letter.select(F.lit("letter").alias("program"), "coursenumber", "sectionnumber",
                         "x_number").unionByName(
        passed.select(F.lit("pass").alias("program"), "coursenumber", "sectionnumber",
                      "x_number"))
    return both.groupBy("program", "coursenumber", "sectionnumber").agg(
        F.count(F.lit(1)).alias("postings"), F.count_distinct("x_number").alias("learners")
    )


def number_postings(postings: DataFrame) -> DataFrame:
    """Send order within each section: student number, then record key, then letter."""
    order = [F.col("x_number").asc_nulls_first(), F.col("uniqer").asc_nulls_last(),
             F.col("finallettergrade").asc_nulls_last(), F.col("finaldate").asc_nulls_last()]
    n = number_within(postings, ["coursenumber", "sectionnumber"], order, name="seq")
    return n.select("coursenumber", "sectionnumber", "seq", "x_number", "uniqer",
                    "finallettergrade", "finaldate")


def conflicting_postings(postings: DataFrame) -> DataFrame:
    """Learners with more than one posting in one section, which would send the registrar two
    grades: typically the assignment and quiz branches keyed on different grades. Groups are
    per learner and section, so each is a handful of rows."""
    return postings.groupBy("coursenumber", "sectionnumber", "x_number").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sort_array(F.collect_set("finallettergrade")).alias("letters"),
        F.sort_array(F.collect_set("uniqer")).alias("record_keys"),
    ).filter(F.col("postings") > 1).withColumn("letters_differ", F.size("letters") > 1)


def letter_distribution(postings: DataFrame) -> DataFrame:
    """Letters per section and their share of the section's postings."""
    counts = postings.groupBy("coursenumber", "sectionnumber", "finallettergrade").agg(
        F.count(F.lit(1)).alias("postings")
    )
    # One row per (section, letter): a section has a handful of letters, so this window is small.
    w = Window.partitionBy("coursenumber", "sectionnumber")
    return counts.withColumn("share", F.col("postings") / F.sum("postings").over(w))


def backlog_aging(ledger: DataFrame, cfg: Config) -> DataFrame:
    """Unposted rows by last reason and age since last change."""
    now = local_wallclock(cfg.as_of, cfg.zone)
    # Both sides are wall-clock timestamp_ntz values, so the difference is zone-free.
    age = F.floor(F.timestamp_diff("SECOND", F.col("timemodified"), now) / SECONDS_PER_DAY)
    bucket = (
        F.when(F.col("timemodified").isNull(), "unknown").when(age <= 7, "0-7")
        .when(age <= 30, "8-30").when(age <= 90, "31-90").otherwise("91+")
    )
    rows = ledger.filter(F.col("poststatus") == 0).select(
        F.col("reasonmodified").alias("reason"), bucket.alias("bucket"), "csobjectid", "grade"
    )
    return rows.groupBy("reason", "bucket").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("csobjectid").isNotNull()).alias("with_section"),
        F.count_if(F.coalesce(F.col("grade").isin(list(cfg.drop_grades)), F.lit(False)))
        .alias("drops"),
    )


def ledger_reconciliation(derived: DataFrame, ledger: DataFrame) -> DataFrame:
    """What the platform would post now against what the ledger holds, per learner and
    section. Both sides are tagged and grouped together (a null-safe full comparison)."""
    key = ["x_number", "coursenumber", "sectionnumber"]
    d = derived.filter(F.col("finallettergrade").isNotNull()).select(
        *key, F.col("finallettergrade").alias("_d"), F.lit(None).cast("string").alias("_h"),
        F.lit(0).alias("_l"))
    h = ledger.select(*key, F.lit(None).cast("string").alias("_d"), F.col("grade").alias("_h"),
                      F.lit(1).alias("_l"))
    g = d.unionByName(h).groupBy(*key).agg(
        F.sort_array(F.collect_set("_d")).alias("derived"),
        F.sort_array(F.collect_set("_h")).alias("held"),
        F.sum("_l").cast("bigint").alias("ledger_rows"),
    )
    state = (
        F.when(F.size("derived") == 0, "ledger_only").when(F.col("ledger_rows") == 0, "missing")
        .when(F.arrays_overlap("derived", "held"), "match").otherwise("differs")
    )
    return g.select(*key, "derived", "held", "ledger_rows", state.alias("state"))


def pass_rate_by_course(pass_fail: DataFrame) -> DataFrame:
    return pass_fail.groupBy("courseid").agg(
        F.count_distinct("userid").alias("learners"),
        F.count_distinct(F.when(F.col("result") == "Pass", F.col("userid"))).alias("passed"),
    ).withColumn("pass_rate", F.col("passed") / F.col("learners"))


# Rank error of percentile_approx is at most n / accuracy; 1000 keeps it at a tenth of 1% of
# n while each per-group sketch stays a few hundred entries, so a course or kind holding a
# third of all rows still aggregates in bounded memory (sketches merge map-side).
QUANTILE_ACCURACY = 1000


def approx_total_quantiles(totals: DataFrame) -> DataFrame:
    """Quartiles of course-total percentages per course (values taken from the data)."""
    pct = (F.col("total") * F.lit(100) / F.col("total_max")).cast("double")
    rows = totals.filter(F.col("total").isNotNull() & (F.col("total_max") > 0)).select(
        "courseid", pct.alias("pct"))
    return rows.groupBy("courseid").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pct", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
    ).select("courseid", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))


def approx_elapsed_quantiles(replies: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of reply time per kind of request."""
    r = distinct_replies(replies)
    return r.groupBy("kind").agg(
        F.count(F.lit(1)).alias("replies"),
        F.percentile_approx("elapsed", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    ).select("kind", "replies", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def distinct_completers(letter: DataFrame, passed: DataFrame) -> DataFrame:
    """Distinct learners and postings per program and month of completion.

    Learners are counted in two aggregation stages, (program, month, student) then
    (program, month), both partially aggregated map-side, so the count is exact and no group
    is gathered in one task.
    """
    both = letter.select(F.lit("letter").alias("program"), "x_number", "finaldate").unionByName(
        passed.select(F.lit("pass").alias("program"), "x_number", "finaldate"))
    monthly = both.select(
        "program", F.trunc(registrar_date_to_date(F.col("finaldate")), "month").alias("month"),
        "x_number",
    )
    per_student = monthly.groupBy("program", "month", "x_number").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_student.groupBy("program", "month").agg(
        F.count("x_number").alias("learners"), F.sum("_n").cast("bigint").alias("postings")
    )
