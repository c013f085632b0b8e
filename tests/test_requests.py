"""Request bodies: every body parses, values are escaped, unset fields are left out."""

import json
from xml.etree import ElementTree

from pyspark.sql import functions as F

from marksync.functions import requests as Q


def test_grade_request_escapes_and_nulls(spark):
    # Made-up values with quotes and backslashes that must be escaped.
    df = spark.createDataFrame([("05 Oct 2022", 7, 'X1"2', "A\\")],
                               "d string, o bigint, x string, g string")
    body = df.select(Q.grade_request(F.col("d"), F.col("o"), F.col("x"), F.lit(None)
                                     .cast("string")).alias("b")).first().b
    doc = json.loads(body)["createOrUpdateStudentFinalGradeRequestDetail"]["studentGrade"]
    assert doc["completionDate"] == "05 Oct 2022"
    assert doc["gradingSheet"]["courseSectionProfile"]["objectId"] == "7"
    assert doc["student"]["personNumber"] == 'X1"2'
    assert doc["studentGradeItems"]["studentGradeItem"]["grade"] is None
    assert doc["isInstructorApproved"] == doc["isCertificateRequirementsMet"] == "Yes"


def test_drop_request_order_and_escaping(spark):
    df = spark.createDataFrame([("X1", "A&B 1", "No Show", None, "<01>")],
                               "x string, c string, r string, d string, s string")
    body = df.select(Q.drop_request(*[F.col(c) for c in "xcrds"]).alias("b")).first().b
    assert not body.endswith("\n")
    root = ElementTree.fromstring(body)
    assert root.tag == "dropStudentFromSectionRequestDetail"
    assert [e.tag for e in root] == ["attributeValue", "courseNumber", "dropReason",
                                     "refundMode", "dropDate", "matchOn", "sectionNumber"]
    assert root.find("courseNumber").text == "A&B 1"
    assert root.find("sectionNumber").text == "<01>"
    assert (root.find("dropDate").text or "") == ""
    assert root.find("refundMode").text == "None"


def test_course_update_leaves_out_unset_fields(spark):
    df = spark.createDataFrame([("C 1", None, "Public"), ("C 2", "Active", None)],
                               "c string, s string, a string")
    bodies = [json.loads(r.b)["updateCourseRequestDetail"]["course"] for r in df.select(
        Q.course_update_request(F.col("c"), F.col("s"), F.col("a")).alias("b")).collect()]
    assert bodies[0] == {"associationMode": "update", "courseNumber": "C 1",
                         "applicability": "Public"}
    assert bodies[1] == {"associationMode": "update", "courseNumber": "C 2",
                         "objectStatusCode": "Active"}


def test_section_search_body(spark):
    df = spark.createDataFrame([("ACCT 1", "001")], "c string, s string")
    body = json.loads(df.select(Q.section_search_request(F.col("c"), F.col("s")).alias("b"))
                      .first().b)["searchCourseSectionProfileRequestDetail"]
    assert body["paginationConstruct"] == {"pageNumber": "1", "pageSize": "250"}
    assert body["courseSectionSearchCriteria"] == {"courseCode": "ACCT 1",
                                                   "advancedCriteria": {"sectionCode": "001"}}
