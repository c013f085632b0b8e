"""Legacy linkage checked against brute-force versions over the tables."""

from marksync.operators import linkage as K
from marksync.sources.tables import Tables


def test_begin_with_search_matches_brute_force(spark, mid_dir):
    t = Tables(spark, mid_dir)
    got = {(r.probe_email, r.userid) for r in
           K.match_students_by_email(t.legacy_grades, t.learners).collect()}
    probes = {(r.email or "").rstrip(" ").lower() for r in t.legacy_grades.collect()} - {""}
    want = set()
    for u in t.learners.collect():
        if u.x_number is None or not u.email:
            continue
        email = u.email.lower()
        for p in probes:
            if email.startswith(p):
                want.add((p, u.id))
    assert got == want


def test_dedupe_positions_follow_report_order(spark, mid_dir):
    t = Tables(spark, mid_dir)
    rows = K.number_legacy_matches(K.dedupe_legacy_matches(
        K.match_legacy_grades(t.ledger, t.legacy_grades, t.legacy_enrolments))).collect()
    assert rows
    ordered = sorted(rows, key=lambda r: r.pos)
    assert [r.pos for r in ordered] == list(range(1, len(rows) + 1))

    def key(r):
        return tuple((v is not None, v) for v in (r.lastname, r.firstname, r.email,
                                                  r.department, r.legacy_coursenumber, r.sid))
    assert [key(r) for r in ordered] == sorted(key(r) for r in ordered)
