"""Linking legacy grade records to the ledger, and begin-with student search by email.

The legacy link is legacy grade -> legacy enrolment (email) -> pending ledger row (student,
course, custom section). Every condition that is an equality is a join key (email, course
number, grade), so no pair is formed that the final test would throw away; only the
custom-section prefix test is left as a residual condition on the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksync.functions.numbering import number_within
from marksync.functions.text import email_key
from marksync.operators.components import components
from marksync.operators.ledger import legacy_rows

LEGACY_COLUMNS = (
    "email", "department", "coursenumber", "version", "grade", "gradedate", "legacy_id",
    "firstname", "lastname", "enrollstart", "enrollend",
)


def _legacy_keyed(legacy: DataFrame) -> DataFrame:
    return legacy.select(
        "*",
        email_key(F.col("email")).alias("_email"),
        F.concat(F.col("department"), F.lit(" "), F.col("coursenumber")).alias("_course"),
    )


def _enrolled_pending(ledger: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Pending ledger rows (legacy reason filter) with the legacy enrolments that name them."""
    pending = legacy_rows(ledger).select(
        F.col("id").alias("sid"), "x_number", F.col("coursenumber").alias("l_course"),
        "sectionnumber", "customsectionnumber", F.col("grade").alias("l_grade"),
    )
    enr = enrolments.select(
        email_key(F.col("email")).alias("_email"), "x_number",
        F.col("coursename").alias("l_course"), "customsectionnumber",
    )
    return pending.join(enr, ["x_number", "l_course", "customsectionnumber"])


def _prefix_ok(legacy_version, l_course, custom_section):
    return custom_section.startswith(F.concat(l_course, F.lit(" "), legacy_version))


def match_legacy_grades(ledger: DataFrame, legacy: DataFrame,
                        enrolments: DataFrame) -> DataFrame:
    """One row per (legacy row, enrolment row, ledger row) that confirm each other: same
    email (case and trailing spaces ignored), same course, same grade, and a custom section
    that starts with '<course> <version>' (a prefix test: V1 matches 'V10-WEB')."""
    lg = _legacy_keyed(legacy)
    linked = _enrolled_pending(ledger, enrolments)
    j = lg.join(
        linked,
        (lg["_email"] == linked["_email"]) & (lg["_course"] == linked["l_course"])
        & (lg["grade"] == linked["l_grade"])
        & _prefix_ok(lg["version"], linked["l_course"], linked["customsectionnumber"]),
    )
    return j.select(
        "sid", lg["_email"].alias("email"), "lastname", "firstname", "department",
        lg["coursenumber"].alias("legacy_coursenumber"), linked["x_number"],
        linked["l_course"].alias("coursenumber"), "sectionnumber", "customsectionnumber",
        lg["grade"], lg["gradedate"],
    )


def dedupe_legacy_matches(matches: DataFrame) -> DataFrame:
    """One row per (email, custom section, grade, grade date), keeping the lowest ledger id
    (then least last and first name), with a record key."""
    key = ["email", "customsectionnumber", "grade", "gradedate"]
    carry = ["sid", "lastname", "firstname", "department", "legacy_coursenumber", "x_number"]
    best = F.min_by(F.struct(*carry), F.struct("sid", "lastname", "firstname",
                                                "department", "legacy_coursenumber"))
    d = matches.groupBy(*key).agg(best.alias("_b")).select(*key, "_b.*")
    return d.withColumn(
        "uniqer",
        F.concat(F.col("email"), F.lit("_"), F.col("customsectionnumber"), F.lit("_"),
                 F.col("grade"), F.lit("_"), F.col("gradedate")),
    )


def number_legacy_matches(kept: DataFrame) -> DataFrame:
    """Deduplicated matches with their position in report order."""
    order = [F.col(c).asc_nulls_first() for c in (
        "lastname", "firstname", "email", "department", "legacy_coursenumber", "sid",
        "customsectionnumber", "grade", "gradedate")]
    numbered = number_within(kept, [], order, name="pos")
    return numbered.select(
        "uniqer", "sid", "email", "lastname", "firstname", "department", "legacy_coursenumber",
        "x_number", "customsectionnumber", "grade", "gradedate", "pos",
    )


def legacy_mismatches(ledger: DataFrame, legacy: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Each distinct legacy record as 'confirmed' (it links with an equal grade),
    'grade_differs' (it links, but only with other grades) or 'unlinked', with the grades of
    the ledger rows it links to."""
    distinct_legacy = legacy.groupBy(*LEGACY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    lg = _legacy_keyed(distinct_legacy)
    linked = _enrolled_pending(ledger, enrolments)
    j = lg.join(
        linked,
        (lg["_email"] == linked["_email"]) & (lg["_course"] == linked["l_course"])
        & _prefix_ok(lg["version"], linked["l_course"], linked["customsectionnumber"]),
        "left",
    )
    per = j.groupBy(*[lg[c] for c in LEGACY_COLUMNS], lg["copies"]).agg(
        F.sort_array(F.collect_set(linked["l_grade"])).alias("ledger_grades"),
        F.count(linked["sid"]).alias("_links"),
        F.max(F.coalesce(linked["l_grade"] == lg["grade"], F.lit(False))).alias("_confirmed"),
    )
    return per.select(
        *LEGACY_COLUMNS, "copies",
        F.when(F.col("_confirmed"), "confirmed").when(F.col("_links") > 0, "grade_differs")
        .otherwise("unlinked").alias("status"),
        "ledger_grades",
    )


def match_students_by_email(legacy: DataFrame, learners: DataFrame) -> DataFrame:
    """Registrar students whose email begins with a legacy email (equality included).

    Each directory email is expanded into its prefixes of the lengths that probes have, which
    turns the begin-with search into an equi-join on the prefix: every output pair is made
    exactly once and no pair is formed that the test would reject. The distinct probe
    lengths are a handful of small numbers (bounded by the longest email).
    """
    probes = legacy.select(email_key(F.col("email")).alias("probe_email")).filter(
        F.col("probe_email") != ""
    ).distinct()
    lengths = sorted(r[0] for r in probes.select(F.length("probe_email")).distinct().collect())
    directory = learners.filter(
        F.col("x_number").isNotNull() & F.col("email").isNotNull() & (F.col("email") != "")
    ).select(F.col("id").alias("userid"), "x_number", F.lower(F.col("email")).alias("email"))
    if not lengths:
        return directory.select(F.col("email").alias("probe_email"), "userid", "x_number",
                                "email").filter(F.lit(False))
    wanted = F.array(*[F.lit(n) for n in lengths])
    prefixes = directory.select(
        "*", F.explode(F.filter(wanted, lambda n: n <= F.length("email"))).alias("_len")
    ).select("userid", "x_number", "email",
             F.substring(F.col("email"), F.lit(1), F.col("_len")).alias("probe_email"))
    return prefixes.join(probes, "probe_email").select(
        "probe_email", "userid", "x_number", "email"
    )


def student_search_emails(legacy: DataFrame, learners: DataFrame) -> DataFrame:
    """Emails of legacy grade holders that no known student's email begins with, and the number of
    distinct legacy records behind each."""
    known = match_students_by_email(legacy, learners).select(F.col("probe_email").alias("email"))
    return legacy.distinct().groupBy(email_key(F.col("email")).alias("email")).agg(
        F.count(F.lit(1)).alias("records")
    ).filter(F.col("email") != "").join(known, "email", "left_anti")


EMAIL, STUDENT_NUMBER, LEGACY_ID = "email", "student_number", "legacy_id"


def student_identities(learners: DataFrame, legacy: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Every identifier with the person it belongs to, named by the person's least identifier.

    A record ties its identifiers together, and people are what hangs together through any number
    of records. An email that very many records share is one node with many links.
    """
    def identifier(kind: str, column: str, fold=F.lower):
        value = F.trim(fold(F.col(column)))
        return F.when(value != "", F.concat(F.lit(f"{kind}:"), value))

    records = learners.select(F.array(
        identifier(EMAIL, "email"), identifier(STUDENT_NUMBER, "x_number", F.upper),
        identifier(STUDENT_NUMBER, "idnumber", F.upper)).alias("ids"))
    records = records.union(enrolments.select(F.array(
        identifier(EMAIL, "email"), identifier(STUDENT_NUMBER, "x_number", F.upper))))
    records = records.union(legacy.select(F.array(
        identifier(EMAIL, "email"), identifier(LEGACY_ID, "legacy_id", lambda c: c))))
    links = records.select(F.array_compact("ids").alias("ids")).filter(F.size("ids") > 0).select(
        F.col("ids")[0].alias("a"), F.explode("ids").alias("b")).distinct()
    nodes = links.select(F.col("b").alias("node")).distinct()
    people = nodes.join(components(links), "node", "left").select(
        F.substring_index("node", ":", 1).alias("kind"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("value"),
        F.coalesce("component", "node").alias("person"))
    numbers = people.groupBy("person").agg(
        F.count_if(F.col("kind") == STUDENT_NUMBER).alias("student_numbers"))
    return people.join(numbers, "person").select("kind", "value", "person", "student_numbers")
