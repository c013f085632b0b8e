"""Course keys, final-assessment names and date rendering."""

from decimal import Decimal as D

import pytest

from marksync.config import DEFAULT
from marksync.operators import eligibility as E
from marksync.operators import reports as R
from marksync.sources.schemas import SCHEMAS


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def test_split_course_keys_examples(spark):
    keys = ["A 1__001", "A", "A__B__002", "", None, "A___001", "ACCT 10231__W01 "]
    courses = frame(spark, "courses", [dict(id=i, idnumber=k) for i, k in enumerate(keys)])
    got = {r.idnumber: (r.coursenumber, r.sectionnumber, r.key_roundtrips)
           for r in R.split_course_keys(courses).collect()}
    assert got["A 1__001"] == ("A 1", "001", True)
    assert got["A"] == ("A", "A", False)
    assert got["A__B__002"] == ("A", "002", False)
    assert got[""] == ("", "", False)
    assert got[None] == (None, None, None)
    assert got["A___001"] == ("A", "001", False)
    assert got["ACCT 10231__W01 "] == ("ACCT 10231", "W01 ", True)


def test_course_key_audit_first_problem(spark):
    keys = {1: None, 2: "", 3: "ABC", 4: "A__B__001", 5: " A__001", 6: "A__001"}
    courses = frame(spark, "courses", [dict(id=i, idnumber=k) for i, k in keys.items()])
    got = {r.id: r.problem for r in R.course_key_audit(courses).collect()}
    assert got == {1: "null", 2: "empty", 3: "no_delimiter", 4: "several_delimiters",
                   5: "untrimmed"}


def test_final_assessment_names(spark):
    names = ["Final Exam V2", "final exam ", "Final Exam Part", "Final Exams", None,
             "Final Exam Part 2", " Final Exam", "CAPSTONE", "Final Examination Verification"]
    items = frame(spark, "grade_items", [
        dict(id=i, courseid=1, itemtype="mod", itemname=n, activityname=n, grademax=D(1))
        for i, n in enumerate(names)])
    got = {names[r.id]: (r.letter_final, r.pass_final)
           for r in E.final_assessments(items, DEFAULT).collect()}
    assert got["Final Exam V2"] == (True, False)
    assert got["final exam "] == (True, True)
    assert got["Final Exam Part"] == (False, False)
    assert got["Final Exams"] == (False, False)
    assert got[None] == (False, False)
    assert got["Final Exam Part 2"] == (True, True)
    assert got[" Final Exam"] == (False, False)
    assert got["CAPSTONE"] == (True, True)
    assert got["Final Examination Verification"] == (True, False)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_completion_dates_ignore_session_zone(spark, zone):
    rows = [dict(id=1, kind="course", courseid=1, userid=1, timecompleted=1667710799),
            dict(id=2, kind="course", courseid=1, userid=1, timecompleted=1667710800),
            dict(id=3, kind="course", courseid=1, userid=1, timecompleted=0),
            dict(id=4, kind="course", courseid=1, userid=1, timecompleted=None),
            dict(id=5, kind="module", courseid=1, userid=1, timecompleted=5)]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.id: r.finaldate for r in
               R.completion_dates(frame(spark, "completions", rows), DEFAULT.zone).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {1: "05 Nov 2022", 2: "06 Nov 2022", 3: "31 Dec 1969"}


def test_normalize_grade_dates(spark):
    texts = ["2022-10-05", "10/5/2022", "2022-10-05 13:45:00", "5 Oct 2022", "05 Oct 2022",
             "2024-13-01", "2024-02-30", "31/12/2024", "", None, "junk", "0/5/2022"]
    ledger = frame(spark, "ledger", [dict(id=i, gradedate=t) for i, t in enumerate(texts)])
    got = {texts[r.id]: r.finaldate for r in R.normalize_grade_dates(ledger, DEFAULT).collect()}
    for t in texts[:5]:
        assert got[t] == "05 Oct 2022", t
    for t in texts[5:]:
        assert got[t] is None, t


