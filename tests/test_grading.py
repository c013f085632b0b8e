"""Letter scales, letter grades and the pass test, on hand-built rows."""

from decimal import Decimal as D

from marksync.plans import catalog
from tables import write_tables


def courses(*rows):
    return [dict(id=i, idnumber=f"C {i}__001", category=1, category_name="Cat", fullname="F",
                 shortname="S", contextid=ctx, timemodified=0) for i, ctx in rows]


def totals(*rows):
    items = [dict(id=100 + c, courseid=c, itemtype="course", grademax=D(100)) for c in
             sorted({r[1] for r in rows})]
    grades = [dict(id=g, itemid=100 + c, userid=g, finalgrade=None if v is None else D(v),
                   rawgrademax=D(m), timemodified=0) for g, c, v, m in rows]
    return items, grades


SITE = [dict(id=i, contextid=1, lowerboundary=D(b), letter=l)
        for i, (b, l) in enumerate([(90, "A"), (80, "B"), (70, "C"), (60, "D"), (0, "F")])]


def letters_of(spark, folder, course_rows, grade_rows, letters):
    items, grades = totals(*grade_rows)
    write_tables(spark, folder, courses=courses(*course_rows), grade_items=items,
                 grade_grades=grades, grade_letters=letters)
    return {r.gradeid: r.letter for r in catalog.letter_grade(spark, folder).collect()}


def test_site_scale_boundaries(spark, tmp_tables):
    got = letters_of(spark, tmp_tables, [(1, 501)], [
        (1, 1, "90", "100"), (2, 1, "89.99999", "100"), (3, 1, "0", "100"),
        (4, 1, "120", "100"), (5, 1, None, "100"), (6, 1, "50", "0"), (7, 1, "45", "50"),
    ], SITE)
    assert got == {1: "A", 2: "B", 3: "F", 4: "A", 5: None, 6: None, 7: "A"}


def test_course_scale_replaces_site_scale(spark, tmp_tables):
    own = [dict(id=10 + i, contextid=501, lowerboundary=D(b), letter=l)
           for i, (b, l) in enumerate([(85, "High"), (70, "Mid"), (57, "Low")])]
    got = letters_of(spark, tmp_tables, [(1, 501), (2, 502)], [
        (1, 1, "56", "100"), (2, 1, "57", "100"), (3, 1, "85", "100"), (4, 2, "56", "100"),
    ], SITE + own)
    assert got == {1: None, 2: "Low", 3: "High", 4: "F"}


def test_shared_boundary_takes_greater_letter(spark, tmp_tables):
    own = [dict(id=20, contextid=501, lowerboundary=D(80), letter="B+"),
           dict(id=21, contextid=501, lowerboundary=D(80), letter="B"),
           dict(id=22, contextid=501, lowerboundary=D("0.5"), letter="f ")]
    got = letters_of(spark, tmp_tables, [(1, 501)], [
        (1, 1, "80", "100"), (2, 1, "0.5", "100"), (3, 1, "0.49999", "100")], own)
    assert got == {1: "B+", 2: "f ", 3: None}


def test_effective_scale_sources(spark, tmp_tables):
    own = [dict(id=30, contextid=502, lowerboundary=D(50), letter="P")]
    items, grades = totals((1, 1, "1", "1"))
    write_tables(spark, tmp_tables, courses=courses((1, 501), (2, 502)), grade_items=items,
                 grade_grades=grades, grade_letters=SITE + own)
    rows = {r.courseid: r for r in catalog.effective_scale(spark, tmp_tables).collect()}
    assert rows[1].source == "site" and rows[1].has_site_scale
    assert [b.letter for b in rows[1].bands] == ["F", "D", "C", "B", "A"]
    assert rows[2].source == "course" and [b.letter for b in rows[2].bands] == ["P"]


def test_no_site_scale_gives_empty_bands(spark, tmp_tables):
    items, grades = totals((1, 1, "95", "100"))
    write_tables(spark, tmp_tables, courses=courses((1, 501)), grade_items=items,
                 grade_grades=grades)
    (row,) = catalog.effective_scale(spark, tmp_tables).collect()
    assert row.bands == [] and not row.has_site_scale
    assert letters_of(spark, tmp_tables, [(1, 501)], [(1, 1, "95", "100")], []) == {1: None}


def test_pass_fail_examples(spark, tmp_tables):
    course = courses((1, 501))
    course[0]["category"] = 3
    items = [dict(id=101, courseid=1, itemtype="course", grademax=D(100)),
             dict(id=102, courseid=1, itemtype="mod", itemmodule="quiz", iteminstance=7,
                  itemname="Final Exam ", grademax=D(100))]
    pairs = [(70, 70), (D("69.99999"), 100), (100, 69), (None, 100), (80, 80)]
    grades = []
    for u, (item, total) in enumerate(pairs, start=1):
        grades.append(dict(id=u * 10, itemid=102, userid=u,
                           finalgrade=None if item is None else D(item), rawgrademax=D(100)))
        grades.append(dict(id=u * 10 + 1, itemid=101, userid=u, finalgrade=D(total),
                           rawgrademax=D(0) if u == 5 else D(100)))
    write_tables(spark, tmp_tables, courses=course, grade_items=items, grade_grades=grades)
    got = {r.userid: r.result for r in catalog.pass_fail(spark, tmp_tables).collect()}
    assert got == {1: "Pass", 2: "Fail", 3: "Fail", 4: "Fail", 5: "Fail"}
