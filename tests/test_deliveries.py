"""Following up scheduled runs, and the identities of people. Log rows and names are made up."""

import json
import os
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from marksync.config import DEFAULT
from marksync.operators import linkage
from marksync.plans import catalog, courses, postings
from marksync.sources.schemas import RUN_SCHEMAS, SCHEMAS
from marksync.sources.tables import Tables
from tables import write_tables

NOW = datetime(2025, 1, 1)
OK = '{"createOrUpdateStudentFinalGradeResult": {"status": "OK"}}'
REFUSED = '{"SRSException": {"errorCode": "1", "message": "[Student not enrolled]"}}'


def run_tables(spark, folder, runs, log, replies):
    t = Tables(spark, write_tables(spark, folder))
    entry = ("entry_id", "run_id", "outcome", "x_number", "coursenumber", "sectionnumber", "finallettergrade")
    log = [tuple({"csobjectid": 7, **dict(zip(entry, row, strict=True))}.get(c) for c in RUN_SCHEMAS["sync_log"].fieldNames()) for row in log]
    return t.replace(
        sync_runs=spark.createDataFrame(runs, RUN_SCHEMAS["sync_runs"]),
        sync_log=spark.createDataFrame(log, RUN_SCHEMAS["sync_log"]),
        sync_replies=spark.createDataFrame([(i, e, r, 0.1, NOW) for i, e, r in replies], RUN_SCHEMAS["sync_replies"]))


def people_of(spark, learners=(), legacy=(), enrolments=()):
    def table(name, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].fieldNames()) for r in rows], SCHEMAS[name])
    return linkage.student_identities(table("learners", learners), table("legacy_grades", legacy), table("legacy_enrolments", enrolments)).collect()


def test_identities_hang_together_through_any_chain(spark):
    chain = [{"email": f"m{i // 2:04}@x", "x_number": f" x{(i + 1) // 2:04}"} for i in range(1000)]
    shared = [{"email": "Office@x ", "x_number": f"Y{i}", "idnumber": ""} for i in range(3000)]
    rows = people_of(spark, shared + [{"email": None, "idnumber": "Z1"}, {"email": "", "x_number": None}], [{"email": "OFFICE@X", "legacy_id": "l:1"}], chain + chain)
    people = defaultdict(set)
    for r in rows:
        people[r.person, r.student_numbers].add((r.kind, r.value))
    assert len(rows) == 500 + 501 + 1 + 3000 + 1 + 1
    assert {key: len(found) for key, found in people.items()} == {("email:m0000@x", 501): 1001, ("email:office@x", 3000): 3002, ("student_number:Z1", 1): 1}
    assert ("legacy_id", "l:1") in people["email:office@x", 3000]
    assert people_of(spark) == []


def test_chosen_courses_are_derived_one_by_one(spark, tmp_tables):
    """Two courses with one key, and two without a key, each give the learner a Pass."""
    ids = range(1, 5)
    grade = {"userid": 1, "finalgrade": Decimal(90), "rawgrademax": Decimal(100), "timemodified": 1700000000}
    folder = write_tables(
        spark, tmp_tables,
        courses=[{"id": i, "idnumber": "A 1__001" if i < 3 else None, "category": 3, "fullname": "f", "shortname": "s", "contextid": i} for i in ids],
        learners=[{"id": 1, "deleted": 0, "x_number": "X1"}],
        enrolments=[{"id": 2 * i + k, "courseid": i, "userid": 1, "source": s, "method": m} for i in ids for k, (s, m) in enumerate((("registrar", None), ("platform", "sis")))],
        grade_items=[{"id": 2 * i + k, "courseid": i, "itemtype": kind, "itemname": name} for i in ids for k, (kind, name) in enumerate((("course", None), ("mod", "Final Exam")))],
        grade_grades=[{"id": 2 * i + k, "itemid": 2 * i + k, **grade} for i in ids for k in (0, 1)])
    chosen = spark.createDataFrame([(i,) for i in ids], "id bigint")
    assert sorted(r.courseid for r in postings.post_course_grades(spark, folder, chosen).collect()) == [1, 2, 3, 4]
    assert postings.pass_postings(spark, folder, DEFAULT.all_time()).count() == 2
