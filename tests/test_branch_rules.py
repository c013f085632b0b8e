"""Each eligibility rule of the three posting branches, on one small made-up gradebook in
which every learner breaks exactly one rule."""

from decimal import Decimal as D

import pytest

from marksync.plans import postings
from tables import write_tables

AS_OF = 1754006400
T = AS_OF - 10 * 86400          # 2025-07-22 00:00 UTC, 21 Jul in Chicago
DAY = 86400

# learner id -> (label, deleted, idnumber, has x_number)
LEARNERS = {
    1: ("ok", 0, "X1", True),
    2: ("deleted", 1, "X2", True),
    3: ("empty idnumber", 0, "", True),
    4: ("no sis enrolment", 0, "X4", True),
    5: ("completion pending", 0, "X5", True),
    6: ("no registrar enrolment", 0, "X6", True),
    7: ("no student number", 0, "X7", False),
    8: ("pass item below 70", 0, "X8", True),
}


def xn(u):
    return f"X{u:08d}"


def gradebook(site_scale=True):
    courses = [
        dict(id=1, idnumber="ACCT 100__001", category=1, category_name="Letters",
             fullname="Accounting", shortname="ACCT", contextid=501, timemodified=0),
        dict(id=2, idnumber="ACCT 200__001", category=2, category_name=None,
             fullname="Accounting 2", shortname="ACCT2", contextid=502, timemodified=0),
        dict(id=3, idnumber="NURS 300__001", category=3, category_name="Pass",
             fullname="Nursing", shortname="NURS", contextid=503, timemodified=0),
        dict(id=4, idnumber="NURS 400__001", category=4, category_name="Pass",
             fullname="Master of Nursing", shortname="NURS4", contextid=504, timemodified=0),
    ]
    items = [
        dict(id=11, courseid=1, itemtype="course", iteminstance=1, grademax=D(100)),
        dict(id=12, courseid=1, itemtype="mod", itemmodule="assign", iteminstance=100,
             itemname="Final Exam", activityname="Final Exam", grademax=D(100)),
        dict(id=13, courseid=1, itemtype="mod", itemmodule="quiz", iteminstance=100,
             itemname="Final Quiz", activityname="Final Quiz", grademax=D(100)),
        dict(id=21, courseid=2, itemtype="course", iteminstance=2, grademax=D(100)),
        dict(id=22, courseid=2, itemtype="mod", itemmodule="assign", iteminstance=200,
             itemname="Final Exam", activityname="Final Exam", grademax=D(100)),
    ]
    for c in (3, 4):
        items += [
            dict(id=c * 10 + 1, courseid=c, itemtype="course", iteminstance=c, grademax=D(100)),
            dict(id=c * 10 + 2, courseid=c, itemtype="mod", itemmodule="lesson",
                 iteminstance=c * 100, itemname="Final Project", activityname="Final Project",
                 coursemoduleid=c * 1100, grademax=D(100)),
        ]
    learners, enrolments, grades, attempts, completions = [], [], [], [], []
    ids = iter(range(1, 10000))
    for u, (_, deleted, idnumber, has_x) in LEARNERS.items():
        learners.append(dict(id=u, idnumber=idnumber, deleted=deleted, email=f"u{u}@x.test",
                             firstname="F", lastname="L", x_number=xn(u) if has_x else None,
                             timecreated=0))
        for c in (1, 2, 3, 4):
            if u != 6:
                enrolments.append(dict(id=next(ids), courseid=c, userid=u, source="registrar",
                                       status=0, timecreated=0))
            if u != 4:
                enrolments.append(dict(id=next(ids), courseid=c, userid=u, source="platform",
                                       method="sis", status=0, timecreated=0))
        for c in (1, 2):
            completions.append(dict(id=next(ids), kind="course", courseid=c, userid=u,
                                    timecompleted=T, reaggregate=123 if u == 5 else 0))
            grades.append(dict(id=next(ids), itemid=c * 10 + 1, userid=u, finalgrade=D(85),
                               rawgrademax=D(100), timemodified=T))
            attempts.append(dict(id=next(ids), modname="assign", instance=c * 100, userid=u,
                                 status="submitted", latest=1, timemodified=T))
        grades.append(dict(id=next(ids), itemid=13, userid=u, finalgrade=D(92),
                           rawgrademax=D(100), timemodified=T))
        attempts.append(dict(id=next(ids), modname="quiz", instance=100, userid=u,
                             status="finished", timemodified=T + DAY))
        for c in (3, 4):
            item = D("69.99999") if u == 8 else D(80)
            grades.append(dict(id=next(ids), itemid=c * 10 + 2, userid=u, finalgrade=item,
                               rawgrademax=D(100), timemodified=T))
            grades.append(dict(id=next(ids), itemid=c * 10 + 1, userid=u, finalgrade=D(75),
                               rawgrademax=D(100), timemodified=T))
            completions.append(dict(id=next(ids), kind="module", courseid=c,
                                    coursemoduleid=c * 1100, userid=u, completionstate=1,
                                    timecompleted=T + 2 * DAY))
    letters = [dict(id=i, contextid=1, lowerboundary=D(b), letter=l) for i, (b, l) in
               enumerate([(90, "A"), (80, "B"), (70, "C"), (0, "F")])] if site_scale else []
    return dict(courses=courses, grade_items=items, learners=learners, enrolments=enrolments,
                grade_grades=grades, attempts=attempts, completions=completions,
                grade_letters=letters)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("rules")), **gradebook())


def students(df):
    return sorted((r.x_number, r.finallettergrade, r.finaldate, r.uniqer) for r in df.collect())


def test_assignment_branch(spark, folder):
    got = students(postings.letter_assignment_postings(spark, folder))
    assert got == [(xn(u), "B", "21 Jul 2025", f"ACCT 100__001 {xn(u)} 85.00000")
                   for u in (1, 3, 8)]


def test_quiz_branch(spark, folder):
    got = students(postings.letter_quiz_postings(spark, folder))
    assert got == [(xn(u), "B", "22 Jul 2025", f"ACCT 100__001 {xn(u)} 92.00000")
                   for u in (1, 4, 5, 8)]


def test_merged_letter_postings(spark, folder):
    got = [(x, k.split(" ")[-1]) for x, _, _, k in
           students(postings.letter_postings(spark, folder))]
    assert got == [(xn(1), "85.00000"), (xn(1), "92.00000"), (xn(3), "85.00000"),
                   (xn(4), "92.00000"), (xn(5), "92.00000"), (xn(8), "85.00000"),
                   (xn(8), "92.00000")]


def test_pass_branch(spark, folder):
    rows = postings.pass_postings(spark, folder).collect()
    assert sorted(r.x_number for r in rows) == [xn(u) for u in (1, 2, 3, 5)]
    assert {(r.coursenumber, r.finallettergrade, r.finaldate, r.name) for r in rows} == {
        ("NURS 300", "Pass", "23 Jul 2025", None)}


def test_assignment_branch_needs_site_scale(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), **gradebook(site_scale=False))
    assert postings.letter_assignment_postings(spark, folder).count() == 0
    quiz = postings.letter_quiz_postings(spark, folder).collect()
    assert quiz and all(r.finallettergrade is None for r in quiz)


def test_conflicting_postings(spark, folder):
    rows = postings.conflicting_postings(spark, folder).collect()
    assert sorted((r.x_number, r.postings, r.letters, r.letters_differ) for r in rows) == [
        (xn(1), 2, ["B"], False), (xn(8), 2, ["B"], False)]
