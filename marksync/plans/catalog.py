"""Row-level building blocks exposed as jobs over a table folder: course classification and
keys, learner eligibility, rosters, gradebook evidence, letter scales and grades, the pass
test, date rendering and request bodies for pending ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.config import DEFAULT, Config
from marksync.functions.dates import normalize_grade_date
from marksync.functions.requests import drop_request, grade_request
from marksync.operators import eligibility as E
from marksync.operators import evidence as V
from marksync.operators import grading as G
from marksync.operators import ledger as L
from marksync.operators import reports as P
from marksync.sources.tables import Tables


def classify_program(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return E.classify_program(Tables(spark, tables_dir).courses, cfg.letter_categories,
                              cfg.pass_categories)


def category_catalog(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return P.category_catalog(Tables(spark, tables_dir).courses)


def split_course_keys(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return P.split_course_keys(Tables(spark, tables_dir).courses)


def course_key_audit(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return P.course_key_audit(Tables(spark, tables_dir).courses)


def final_assessments(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return E.final_assessments(Tables(spark, tables_dir).grade_items, cfg)


def eligible_learners(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return E.eligible_learners(Tables(spark, tables_dir).learners)


def enrolled_roster(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.enrolled_roster(t.enrolments, t.learners, cfg.registrar_method)


def course_totals(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.course_totals(t.grade_items, t.grade_grades)


def assignment_evidence(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.assignment_evidence(t.attempts, t.grade_items)


def quiz_evidence(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.quiz_evidence(t.grade_items, t.grade_grades, t.attempts)


def module_evidence(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return V.module_evidence(t.grade_items, t.grade_grades, t.completions).drop("itemid")


def effective_scale(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.effective_scale(t.courses, t.grade_letters)


def letter_grade(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.letter_grade(V.course_totals(t.grade_items, t.grade_grades),
                          G.effective_scale(t.courses, t.grade_letters))


def pass_fail_pairs(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Final-item grades of pass-program courses paired with the same learner's total."""
    pass_course_ids = t.courses.filter(
        F.col("category").isin(list(cfg.pass_categories)) if cfg.pass_categories else F.lit(False)
    ).select(F.col("id").alias("courseid"))
    finals = t.grade_items.filter(
        (F.col("itemtype") == "mod") & E.pass_final(F.col("itemname"), cfg)
    ).select(F.col("id").alias("itemid"), "courseid").join(pass_course_ids, "courseid",
                                                           "left_semi")
    final_grades = t.grade_grades.join(finals, "itemid").select(
        "id", "courseid", "userid", F.col("finalgrade").alias("item_grade"),
        F.col("rawgrademax").alias("item_max"),
    ).withColumnRenamed("id", "gradeid")
    totals = V.course_totals(t.grade_items, t.grade_grades).join(
        pass_course_ids, "courseid", "left_semi")
    return G.pass_fail(final_grades, totals, cfg.pass_threshold_percent)


def pass_fail(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return pass_fail_pairs(Tables(spark, tables_dir), cfg)


def pass_rate_by_course(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return P.pass_rate_by_course(pass_fail_pairs(Tables(spark, tables_dir), cfg))


def approx_total_quantiles(spark: SparkSession, tables_dir: str,
                           cfg: Config = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.approx_total_quantiles(V.course_totals(t.grade_items, t.grade_grades))


def completion_dates(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return P.completion_dates(Tables(spark, tables_dir).completions, cfg.zone)


def normalize_grade_dates(spark: SparkSession, tables_dir: str,
                          cfg: Config = DEFAULT) -> DataFrame:
    return P.normalize_grade_dates(Tables(spark, tables_dir).ledger, cfg)


def _pending_with_section(ledger: DataFrame) -> DataFrame:
    return ledger.filter((F.col("poststatus") == 0) & F.col("csobjectid").isNotNull())


def grade_requests(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The final-grade upsert body of every pending ledger row with a section id."""
    rows = _pending_with_section(Tables(spark, tables_dir).ledger)
    finaldate = normalize_grade_date(F.col("gradedate"), cfg.grade_date_formats)
    return rows.select(
        "id", grade_request(finaldate, F.col("csobjectid"), F.col("x_number"),
                            F.col("grade")).alias("body"))


def drop_requests(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The XML drop body of every pending withdrawal or no-show with a section id."""
    rows = _pending_with_section(Tables(spark, tables_dir).ledger).filter(
        F.col("grade").isin(list(cfg.drop_grades)))
    finaldate = normalize_grade_date(F.col("gradedate"), cfg.grade_date_formats)
    return rows.select(
        "id", drop_request(F.col("x_number"), F.col("coursenumber"), F.col("grade"), finaldate,
                           F.col("sectionnumber")).alias("body"))


def backlog_aging(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return P.backlog_aging(Tables(spark, tables_dir).ledger, cfg)


def duplicate_ledger_rows(spark: SparkSession, tables_dir: str,
                          cfg: Config = DEFAULT) -> DataFrame:
    return L.duplicate_ledger_rows(Tables(spark, tables_dir).ledger)


def approx_elapsed_quantiles(spark: SparkSession, tables_dir: str,
                             cfg: Config = DEFAULT) -> DataFrame:
    return P.approx_elapsed_quantiles(Tables(spark, tables_dir).registrar_replies)
