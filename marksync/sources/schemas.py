"""Declared schemas of the input tables and the never-NULL columns each one promises.

Types are declared, never inferred. Grades, maxima and letter boundaries are decimal(10,5) so
boundary tests are exact; times are epoch seconds unless typed ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(10, 5)


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
    "decimal(10,5)": DEC,
}


def _schema(columns: str) -> T.StructType:
    """A flat schema from ``name type, ...`` (the column types used by the input tables)."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()]))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "courses": _schema(
        "id bigint, idnumber string, category bigint, category_name string, fullname string, "
        "shortname string, contextid bigint, timemodified bigint"
    ),
    "grade_items": _schema(
        "id bigint, courseid bigint, itemtype string, itemmodule string, iteminstance bigint, "
        "itemname string, grademax decimal(10,5), coursemoduleid bigint, activityname string"
    ),
    "learners": _schema(
        "id bigint, idnumber string, deleted int, email string, firstname string, "
        "lastname string, x_number string, timecreated bigint"
    ),
    "enrolments": _schema(
        "id bigint, courseid bigint, userid bigint, source string, method string, status int, "
        "timecreated bigint"
    ),
    "attempts": _schema(
        "id bigint, modname string, instance bigint, userid bigint, status string, latest int, "
        "timemodified bigint"
    ),
    "grade_grades": _schema(
        "id bigint, itemid bigint, userid bigint, finalgrade decimal(10,5), "
        "rawgrademax decimal(10,5), timemodified bigint"
    ),
    "completions": _schema(
        "id bigint, kind string, courseid bigint, coursemoduleid bigint, userid bigint, "
        "completionstate int, timecompleted bigint, reaggregate bigint"
    ),
    "grade_letters": _schema(
        "id bigint, contextid bigint, lowerboundary decimal(10,5), letter string"
    ),
    "ledger": _schema(
        "id bigint, x_number string, coursenumber string, sectionnumber string, "
        "customsectionnumber string, csobjectid bigint, grade string, gradedate string, "
        "poststatus int, timeposted bigint, reasonmodified string, timemodified timestamp_ntz, "
        "course_status string, course_applicability string, undostatus int"
    ),
    "legacy_grades": _schema(
        "email string, firstname string, lastname string, legacy_id string, department string, "
        "coursenumber string, version string, grade string, enrollstart string, "
        "enrollend string, gradedate string"
    ),
    "legacy_enrolments": _schema(
        "email string, x_number string, coursename string, customsectionnumber string"
    ),
    "registrar_replies": _schema(
        "reply_id bigint, kind string, sid bigint, x_number string, coursenumber string, "
        "sectionnumber string, active_only boolean, round int, seq bigint, response string, "
        "elapsed double, received_at timestamp_ntz"
    ),
}

# What scheduled runs planned and what the registrar answered: written by the runs, not extracted.
RUN_SCHEMAS: dict[str, T.StructType] = {
    "sync_runs": _schema("run_id bigint, program string, started_at bigint, finished_at bigint"),
    "sync_log": _schema(
        "entry_id bigint, run_id bigint, outcome string, coursenumber string, "
        "sectionnumber string, x_number string, csobjectid bigint, finallettergrade string, "
        "finaldate string, held_reason string"
    ),
    "sync_replies": _schema(
        "reply_id bigint, entry_id bigint, response string, elapsed double, "
        "received_at timestamp_ntz"
    ),
}

# Columns each table guarantees to be non-NULL; rows breaking this are quarantined on load.
REQUIRED: dict[str, tuple[str, ...]] = {
    "courses": ("id", "category", "fullname", "shortname", "contextid", "timemodified"),
    "grade_items": ("id", "courseid", "itemtype", "grademax"),
    "learners": ("id", "deleted", "email", "firstname", "lastname", "timecreated"),
    "enrolments": ("id", "courseid", "userid", "source", "status", "timecreated"),
    "attempts": ("id", "modname", "instance", "userid", "status", "timemodified"),
    "grade_grades": ("id", "itemid", "userid", "rawgrademax"),
    "completions": ("id", "kind", "courseid", "userid"),
    "grade_letters": ("id", "contextid", "lowerboundary", "letter"),
    "ledger": (
        "id", "x_number", "coursenumber", "sectionnumber", "customsectionnumber",
        "poststatus", "undostatus",
    ),
    "legacy_grades": (
        "email", "firstname", "lastname", "legacy_id", "department", "coursenumber", "version",
    ),
    "legacy_enrolments": ("email", "x_number", "coursename", "customsectionnumber"),
    "registrar_replies": (
        "reply_id", "kind", "coursenumber", "received_at", "round", "seq", "elapsed",
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

LEDGER_COLUMNS: tuple[str, ...] = tuple(SCHEMAS["ledger"].fieldNames())
POSTING_COLUMNS: tuple[str, ...] = (
    "uniqer", "name", "coursenumber", "sectionnumber", "x_number", "finallettergrade",
    "finaldate",
)
