"""Registrar request bodies built with Spark's JSON and XML serializers, so every value is
escaped and every body parses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YES = "Yes"


def _s(c: Column) -> Column:
    return c.cast("string")


def grade_request(completion_date: Column, object_id: Column, person_number: Column,
                  grade: Column) -> Column:
    """Final-grade upsert: all values strings, NULL written as JSON null."""
    grade_detail = F.struct(
        _s(completion_date).alias("completionDate"),
        F.lit(YES).alias("isInstructorApproved"),
        F.lit(YES).alias("isProgramApproved"),
        F.lit(YES).alias("isRegistrarApproved"),
        F.lit(YES).alias("isCertificateRequirementsMet"),
        F.struct(F.struct(_s(object_id).alias("objectId")).alias("courseSectionProfile"))
        .alias("gradingSheet"),
        F.struct(_s(person_number).alias("personNumber")).alias("student"),
        F.struct(F.struct(_s(grade).alias("grade")).alias("studentGradeItem"))
        .alias("studentGradeItems"),
    )
    body = F.struct(
        F.struct(grade_detail.alias("studentGrade"))
        .alias("createOrUpdateStudentFinalGradeRequestDetail")
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def drop_request(student_number: Column, course_number: Column, reason: Column,
                 drop_date: Column, section_number: Column) -> Column:
    """XML drop of a student from a section; children in the order the registrar reads them."""
    e = F.lit("")
    detail = F.struct(
        F.coalesce(_s(student_number), e).alias("attributeValue"),
        F.coalesce(_s(course_number), e).alias("courseNumber"),
        F.coalesce(_s(reason), e).alias("dropReason"),
        F.lit("None").alias("refundMode"),
        F.coalesce(_s(drop_date), e).alias("dropDate"),
        F.lit("studentNumber").alias("matchOn"),
        F.coalesce(_s(section_number), e).alias("sectionNumber"),
    )
    xml = F.to_xml(detail, {"rowTag": "dropStudentFromSectionRequestDetail", "indent": ""})
    return F.regexp_replace(xml, r"\s+$", "")


def course_update_request(course_number: Column, status: Column, applicability: Column) -> Column:
    """Course update; a NULL status or applicability is left out of the body entirely."""
    course = F.struct(
        F.lit("update").alias("associationMode"),
        _s(course_number).alias("courseNumber"),
        _s(status).alias("objectStatusCode"),
        _s(applicability).alias("applicability"),
    )
    return F.to_json(F.struct(F.struct(course.alias("course")).alias("updateCourseRequestDetail")))


def section_search_request(course_number: Column, section_number: Column,
                           page_size: int = 250) -> Column:
    """First page of the section search for one course section."""
    detail = F.struct(
        F.struct(F.lit("1").alias("pageNumber"), F.lit(str(page_size)).alias("pageSize"))
        .alias("paginationConstruct"),
        F.struct(
            _s(course_number).alias("courseCode"),
            F.struct(_s(section_number).alias("sectionCode")).alias("advancedCriteria"),
        ).alias("courseSectionSearchCriteria"),
    )
    return F.to_json(F.struct(detail.alias("searchCourseSectionProfileRequestDetail")))


def course_search_request(course_number: Column, active_only: Column) -> Column:
    """Course search, optionally limited to Active courses (status omitted otherwise)."""
    criteria = F.struct(
        _s(course_number).alias("courseCode"),
        F.when(active_only, F.lit("Active")).alias("courseStatus"),
    )
    return F.to_json(
        F.struct(
            F.struct(criteria.alias("courseSectionSearchCriteria"))
            .alias("searchCourseProfileRequestDetail")
        )
    )


def student_search_request(email: Column) -> Column:
    """Begin-with search of students by preferred email."""
    crit = F.struct(
        _s(email).alias("email"),
        F.lit("Y").alias("emailIsPreferred"),
        F.lit("begin_with").alias("searchType"),
    )
    return F.to_json(F.struct(crit.alias("studentSearchCriteria")))


def request_key(kind: Column, sid: Column, body: Column) -> Column:
    """Stable id of a request: SHA-256 of kind, sid (empty if NULL) and body joined by ':'."""
    return F.sha2(
        F.concat_ws(":", F.coalesce(kind, F.lit("")), F.coalesce(sid.cast("string"), F.lit("")),
                    F.coalesce(body, F.lit(""))),
        256,
    )
