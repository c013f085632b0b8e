"""Reading the registrar's replies: object-or-array lists, envelopes, quoted ids, unreadable
text, latest reply per request, and the success rule of each kind. All reply texts here are
made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from marksync.functions.replies import integer_text
from marksync.operators import replies as R
from marksync.sources.schemas import SCHEMAS

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def replies(spark, rows):
    schema = SCHEMAS["registrar_replies"]
    full = []
    for i, r in enumerate(rows):
        base = dict(reply_id=i + 1, round=1, seq=i + 1, elapsed=0.5, received_at=T0,
                    coursenumber="C 1")
        base.update(r)
        full.append(tuple(base.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def profile(oid, course=None):
    inner = f', "associatedCourse": {{"courseNumber": "{course}"}}' if course else ""
    return f'{{"objectId": {oid}{inner}}}'


def search(sn, body):
    return dict(kind="section_search", sectionnumber=sn, response=body)


def test_flatten_object_array_envelope(spark):
    rows = [
        search("001", '{"courseSectionProfiles": {"courseSectionProfile": %s}}'
               % profile(5, "C 1")),
        search("002", '{"SearchCourseSectionProfileResult": {"courseSectionProfiles": '
                      '{"courseSectionProfile": [%s, %s]}}}'
               % (profile(6, "C 1X"), profile('"7"', "C 1"))),
        search("003", "<html>Service Unavailable</html>"),
        search("004", ""),
        search("005", None),
        search("006", '{"courseSectionProfiles": {"courseSectionProfile": null}}'),
        search("007", '{"courseSectionProfiles": {"courseSectionProfile": %s}}' % profile(8)),
    ]
    got = sorted((r.sectionnumber, r.pos, r.object_id, r.candidate_course)
                 for r in R.flatten_section_results(replies(spark, rows)).collect())
    assert got == [("001", 0, 5, "C 1"), ("002", 0, 6, "C 1X"), ("002", 1, 7, "C 1"),
                   ("007", 0, 8, None)]


def test_resolution_takes_first_exact_match(spark):
    array = "[%s, %s, %s]" % (profile(6, "C 1X"), profile(7, "C 1"), profile(8, "C 1"))
    rows = [
        search("001", '{"courseSectionProfiles": {"courseSectionProfile": %s}}' % array),
        search("002", '{"courseSectionProfiles": {"courseSectionProfile": %s}}'
               % profile(9, "c 1")),
        search("003", "not json"),
    ]
    got = {r.sectionnumber: (r.csobjectid, r.resolution)
           for r in R.section_resolutions(replies(spark, rows)).collect()}
    assert got == {"001": (7, "resolved"), "002": (None, "no_exact_match"),
                   "003": (None, "unlisted")}


def test_latest_reply_wins_and_copies_count_once(spark):
    ok = '{"createOrUpdateStudentFinalGradeResult": {"status": "OK"}}'
    bad = '{"SRSException": {"errorCode": "E1", "message": "[Section is Inactive]"}}'
    rows = [dict(kind="grade", sid=1, seq=2, response=bad),
            dict(kind="grade", sid=1, seq=1, response=ok)]
    df = replies(spark, rows)
    df = df.unionByName(df.limit(1))
    (row,) = R.latest_post_replies(df).collect()
    assert row.seq == 2


def test_judgement_rules(spark):
    rows = [
        dict(kind="grade", sid=1, response='{"createOrUpdateStudentFinalGradeResult": '
                                           '{"status": "OK", "responseCode": "Success"}}'),
        dict(kind="grade", sid=2, response='{"SRSException": {"errorCode": "E9", "message": '
                                           '"[Student already has a final grade]"}}'),
        dict(kind="grade", sid=3, response='{"SRSException": {"errorCode": "E1", "message": '
                                           '"[Section is Inactive]"}}'),
        dict(kind="grade", sid=4, response='{"createOrUpdateStudentFinalGradeResult": '
                                           '{"status": "PENDING"}}'),
        dict(kind="grade", sid=5, response="<html></html>"),
        dict(kind="drop", sid=6, response='{"dropStudentFromSectionResult": "done"}'),
        dict(kind="drop", sid=7, response='{"SRSException": {"message": "[Not enrolled]"}}'),
        dict(kind="drop", sid=8, response=None),
        dict(kind="course_update", response='{"updateCourseResult": {"responseCode": "Success"}}'),
        dict(kind="course_update", response='{"updateCourseResult": {"responseCode": "success"}}'),
        dict(kind="course_search", response='{"searchCourseResult": {"courseProfiles": '
                                            '{"courseProfile": [{"applicability": "Public"}]}}}'),
        dict(kind="course_search", response='{"searchCourseResult": {}}'),
    ]
    got = [(r.success, r.poststatus, r.reason) for r in
           R.classify_responses(replies(spark, rows)).orderBy("reply_id").collect()]
    assert got == [
        (True, 1, "posted to registrar"),
        (True, 1, "posted to registrar again"),
        (False, 0, "[Section is Inactive]"),
        (False, 0, "unreadable response"),
        (False, 0, "unreadable response"),
        (True, 1, None),
        (False, 0, "[Not enrolled]"),
        (False, 0, "unreadable response"),
        (True, None, None),
        (False, None, None),
        (True, None, None),
        (False, None, None),
    ]


def test_posting_report_strips_brackets(spark):
    rows = [dict(kind="grade", sid=1, response='{"SRSException": {"errorCode": "E1", '
                                               '"message": "[[Section is Inactive]]"}}'),
            dict(kind="grade", sid=2, response="")]
    got = {r.sid: (r.errorcode, r.message) for r in
           R.posting_report(replies(spark, rows)).collect()}
    assert got == {1: ("E1", "Section is Inactive"), 2: (None, None)}


def test_resolution_drift(spark):
    one = '{"courseSectionProfiles": {"courseSectionProfile": %s}}'
    rows = [
        search("001", one % profile(7, "C 1")),
        search("001", one % ("[%s, %s]" % (profile(6, "C 1X"), profile(9, "C 1")))),
        search("002", one % profile(5, "C 1")),
        search("002", one % profile('"5"', "C 1")),
        search("003", one % profile(4, "C 1")),
        search("003", "<html></html>"),
    ]
    got = [(r.sectionnumber, r.resolved_replies, r.csobjectids)
           for r in R.resolution_drift(replies(spark, rows)).collect()]
    assert got == [("001", 2, [7, 9])]


def test_ids_may_fill_a_bigint(spark):
    texts = ["1234567890123456789", " 42 ", "9223372036854775807", "9223372036854775808", "1.5", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(integer_text(F.col("t"))).collect()
    assert [r[0] for r in rows] == [1234567890123456789, 42, 2**63 - 1, None, None, None, None]
