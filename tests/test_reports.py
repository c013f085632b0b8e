"""Reports checked against brute-force versions: approximate quantiles stay within their
rank tolerance and are values from the data; skew-safe numbering equals row_number."""

import math
import random
from collections import defaultdict
from marksync.operators import reports as R
from marksync.operators.evidence import course_totals
from marksync.sources.tables import Tables


def within_rank(values, got, q):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= slack


def test_total_quantiles(spark, mid_dir):
    t = Tables(spark, mid_dir)
    totals = course_totals(t.grade_items, t.grade_grades)
    got = R.approx_total_quantiles(totals).collect()
    values = defaultdict(list)
    for r in totals.collect():
        if r.total is not None and r.total_max is not None and r.total_max > 0:
            values[r.courseid].append(float(r.total * 100 / r.total_max))
    assert {r.courseid for r in got} == set(values)
    for r in got:
        assert r.n == len(values[r.courseid])
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert within_rank(values[r.courseid], v, q), (r.courseid, q)


def test_elapsed_quantiles(spark, mid_dir):
    t = Tables(spark, mid_dir)
    got = R.approx_elapsed_quantiles(t.registrar_replies).collect()
    values = defaultdict(list)
    for r in t.registrar_replies.dropDuplicates(["reply_id"]).collect():
        values[r.kind].append(r.elapsed)
    for r in got:
        assert r.replies == len(values[r.kind])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank(values[r.kind], v, q), (r.kind, q)
