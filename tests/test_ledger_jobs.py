"""Ledger updates keep every row, are idempotent, and match their definitions; the
day-by-day replay matches settling one day at a time; the full cycle reaches a fixed point."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of
from marksync.config import DEFAULT
from marksync.operators import course_state as C
from marksync.operators import ledger as L
from marksync.operators import replies as R
from marksync.plans import backlog, courses, cycle
from marksync.sources.schemas import LEDGER_COLUMNS
from marksync.session import new_run_dir
from marksync.sources.tables import Tables


def same(a, b):
    ra, rb = rows_of(a, list(LEDGER_COLUMNS)), rows_of(b, list(LEDGER_COLUMNS))
    assert ra == rb, diff(ra, rb)


def test_settle_keeps_rows_and_is_idempotent(spark, mid_dir):
    t = Tables(spark, mid_dir)
    once = backlog.settled_backlog(t.ledger, t.registrar_replies)
    twice = backlog.settled_backlog(once, t.registrar_replies)
    assert once.count() == t.ledger.count()
    assert once.select("id").distinct().count() == t.ledger.count()
    same(once, twice)


def test_settle_drop_reason_is_grade(spark, mid_dir):
    t = Tables(spark, mid_dir)
    settled = backlog.settled_backlog(t.ledger, t.registrar_replies)
    drops = R.with_judgement(R.latest_post_replies(t.registrar_replies)).filter(
        (F.col("kind") == "drop") & (F.col("poststatus") == 1)).select(F.col("sid").alias("id"))
    rows = settled.join(drops, "id").collect()
    assert rows, "the tables hold accepted drops"
    for r in rows:
        assert r.poststatus == 1 and r.reasonmodified == r.grade and r.timeposted == DEFAULT.as_of


def test_resolve_backlog_twice_changes_nothing(spark, mid_dir):
    t = Tables(spark, mid_dir)
    once = backlog.resolved_backlog(t.ledger, t.registrar_replies)
    same(once, backlog.resolved_backlog(once, t.registrar_replies))
    was_missing = t.ledger.filter(F.col("csobjectid").isNull()).select("id")
    fetched = once.join(was_missing, "id").filter(F.col("csobjectid").isNotNull()).collect()
    assert fetched
    for r in fetched:
        assert r.reasonmodified == "csobjectid fetched"
        assert str(r.timemodified) == "2025-07-31 19:00:00"


def test_snapshot_never_overwrites_saved_state(spark, mid_dir):
    t = Tables(spark, mid_dir)
    observed = courses.observed_state(t)
    snap = C.snapshot_course_state(t.ledger, observed)
    same(snap, C.snapshot_course_state(snap, observed))
    before = {r.id: r for r in t.ledger.collect()}
    for r in snap.collect():
        old = before[r.id]
        if old.course_status is not None:
            lowest = min((o for o in before.values() if o.coursenumber == r.coursenumber
                          and o.course_status is not None), key=lambda o: o.id)
            assert r.course_status in (old.course_status, lowest.course_status)


def test_snapshot_example(spark):
    ledger = spark.createDataFrame(
        [(1, "C 1", None, "Internal"), (2, "C 1", None, None)],
        "id bigint, coursenumber string, course_status string, course_applicability string")
    for c in LEDGER_COLUMNS:
        if c not in ledger.columns:
            ledger = ledger.withColumn(c, F.lit(None))
    ledger = ledger.select(*LEDGER_COLUMNS)
    observed = spark.createDataFrame([("C 1", "Active", "Public")],
                                     "coursenumber string, course_status string, "
                                     "course_applicability string")
    got = {(r.id, r.course_status, r.course_applicability)
           for r in C.snapshot_course_state(ledger, observed).collect()}
    assert got == {(1, "Active", "Internal"), (2, "Active", "Internal")}


def test_plan_course_changes(spark):
    observed = spark.createDataFrame(
        [("A", "Inactive", "Internal"), ("B", None, "Internal"), ("C", "Active", "Public"),
         ("D", "Inactive", "Public")],
        "coursenumber string, course_status string, course_applicability string")
    got = sorted(tuple(r) for r in C.plan_course_changes(observed).collect())
    assert got == [("A", 1, None, "Public"), ("A", 2, "Active", None), ("B", 1, None, "Public"),
                   ("D", 2, "Active", None)]


def brute_force_replay(spark, t):
    """Settles the replies one UTC day at a time, in order, and counts after each day."""
    r = R.distinct_replies(t.registrar_replies).filter(
        F.col("kind").isin("grade", "drop") & F.col("sid").isNotNull()).withColumn(
        "day", F.to_date("received_at"))
    days = sorted(x.day for x in r.select("day").distinct().collect())
    status = {x.id: x.poststatus for x in t.ledger.select("id", "poststatus").collect()}
    out = []
    by_day = {}
    for x in R.with_judgement(R.latest_reply(r, ["sid", "day"])).select(
            "sid", "day", "poststatus").collect():
        by_day.setdefault(x.day, []).append(x)
    for d in days:
        changed = 0
        for x in by_day.get(d, []):
            if x.sid in status:
                if status[x.sid] != x.poststatus:
                    changed += 1
                status[x.sid] = x.poststatus
        values = Counter(status.values())
        out.append((d, values[0], values[1], changed))
    return out


def test_replay_matches_day_by_day_settlement(spark, small_dir):
    t = Tables(spark, small_dir)
    got = sorted(tuple(r) for r in cycle.replay_by_day(t.ledger, t.registrar_replies).collect())
    assert got == brute_force_replay(spark, t)


def test_reconcile_reaches_fixed_point(spark, small_dir):
    t = Tables(spark, small_dir)
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "test_reconcile")
    ledger, rounds = cycle.reconcile(spark, t, out)
    counts = [r.changed_rows for r in rounds.orderBy("round").collect()]
    assert counts[-1] == 0 and len(counts) >= 2
    assert ledger.count() == t.ledger.count()
    same(ledger, cycle.cycle_once(t.replace(ledger=ledger), DEFAULT))


def test_restores_only_accepted_courses(spark, mid_dir):
    t = Tables(spark, mid_dir)
    restored = courses.restored_ledger(t.ledger, t.registrar_replies)
    flipped = restored.join(t.ledger.select("id", F.col("undostatus").alias("_u")), "id").filter(
        F.col("undostatus") != F.col("_u"))
    to_restore = {r.coursenumber for r in L.courses_to_restore(t.ledger).collect()}
    assert {r.coursenumber for r in flipped.collect()} <= to_restore


def test_backlog_worklist_order(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = L.order_worklist(L.backlog_rows(t.ledger), "backlog").collect()
    ordered = sorted(rows, key=lambda r: r.pos)
    assert [r.pos for r in ordered] == list(range(1, len(rows) + 1))

    def key(r):
        return tuple((v is not None, v) for v in (r.coursenumber, r.sectionnumber, r.x_number,
                                                  r.id))
    assert [key(r) for r in ordered] == sorted(key(r) for r in rows)


def test_reconcile_stops_when_a_state_comes_back(spark, small_dir, monkeypatch):
    t = Tables(spark, small_dir)
    flip = F.when(F.col("undostatus") == 1, 0).otherwise(1).cast("int")
    monkeypatch.setattr(cycle, "cycle_once", lambda tt, cfg: tt.ledger.withColumn("undostatus", flip))
    ones = t.replace(ledger=t.ledger.withColumn("undostatus", F.lit(1).cast("int")))
    with pytest.raises(RuntimeError, match="earlier state"):
        cycle.reconcile(spark, ones, new_run_dir(spark, "test_reconcile_repeats"))


def test_settling_goes_on_from_the_last_complete_version(spark, mid_dir, tmp_tables, monkeypatch):
    t = Tables(spark, mid_dir)
    t.ledger.write.parquet(f"{tmp_tables}/ledger.parquet")
    later = t.registrar_replies.filter("sid % 2 = 0")
    t.registrar_replies.filter("sid % 2 = 1").write.parquet(f"{tmp_tables}/registrar_replies.parquet")
    first = backlog.settle_backlog(spark, tmp_tables)
    same(first, backlog.settled_backlog(t.ledger, t.registrar_replies.filter("sid % 2 = 1")))

    later.write.mode("append").parquet(f"{tmp_tables}/registrar_replies.parquet")
    tomorrow = DEFAULT.with_(as_of=DEFAULT.as_of + 86400)
    with monkeypatch.context() as broken:
        broken.setattr(backlog, "put_in_force", lambda *_: 1 / 0)  # the run ends before its version counts
        with pytest.raises(ZeroDivisionError):
            backlog.settle_backlog(spark, tmp_tables, DEFAULT.with_(as_of=1))
    second = backlog.settle_backlog(spark, tmp_tables, tomorrow)
    same(second, backlog.settled_backlog(first, later, tomorrow))
    same(second, backlog.settle_backlog(spark, tmp_tables, DEFAULT.with_(as_of=1)))

    # A new extract of the ledger begins anew.
    t.ledger.write.mode("overwrite").parquet(f"{tmp_tables}/ledger.parquet")
    same(backlog.settle_backlog(spark, tmp_tables), backlog.settled_backlog(t.ledger, t.registrar_replies))
