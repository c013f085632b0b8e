"""Parsing the registrar's raw reply text.

Replies are parsed once with ``from_json`` against one struct that covers every reply shape.
Fields that may hold an object or an array are read as raw JSON text and parsed again as a
top-level array, which Spark fills with a single element when it meets one object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


_S = T.StringType()

# Every reply shape read by the jobs; fields that may be an object or an array stay raw text.
REPLY_SCHEMA = _struct(
    createOrUpdateStudentFinalGradeResult=_struct(status=_S, responseCode=_S),
    SRSException=_struct(errorCode=_S, message=_S),
    dropStudentFromSectionResult=_S,
    updateCourseResult=_struct(responseCode=_S),
    searchCourseResult=_struct(courseProfiles=_struct(courseProfile=_S)),
    courseSectionProfiles=_struct(courseSectionProfile=_S),
    SearchCourseSectionProfileResult=_struct(
        courseSectionProfiles=_struct(courseSectionProfile=_S)),
)

SECTION_PROFILES = T.ArrayType(
    _struct(objectId=_S, associatedCourse=_struct(courseNumber=_S)))
COURSE_PROFILES = T.ArrayType(
    _struct(courseNumber=_S, applicability=_S, objectStatusCode=_S))


def readable(response: Column) -> Column:
    """The reply is a JSON object (not NULL, empty, HTML or a bare value)."""
    return F.coalesce(F.json_object_keys(response).isNotNull(), F.lit(False))


def parse_reply(response: Column) -> Column:
    return F.from_json(response, REPLY_SCHEMA)


def section_profiles_text(parsed: Column) -> Column:
    """Section profiles as raw JSON, under the optional result envelope or without it."""
    return F.coalesce(
        parsed["SearchCourseSectionProfileResult"]["courseSectionProfiles"]["courseSectionProfile"],
        parsed["courseSectionProfiles"]["courseSectionProfile"],
    )


def course_profile_text(parsed: Column) -> Column:
    return parsed["searchCourseResult"]["courseProfiles"]["courseProfile"]


def as_array(text: Column, array_type: T.ArrayType) -> Column:
    """One object reads as a list of one; an array as itself."""
    return F.from_json(text, array_type)


def integer_text(c: Column) -> Column:
    """A number written bare or quoted, as bigint; NULL unless it is an integer that fits."""
    t = F.trim(c)
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))


def strip_brackets(message: Column) -> Column:
    """Registrar messages come as ``[text]``; '[' is trimmed from both ends, then ']'."""
    return F.btrim(F.btrim(message, F.lit("[")), F.lit("]"))
