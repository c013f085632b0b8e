"""Streaming jobs end where the batch jobs are, survive a restart, and ignore repeats."""

import os
import shutil
import uuid

from pyspark.sql import functions as F

from compare import diff, rows_of
from marksync.operators import replies as R
from marksync.plans import backlog
from marksync.sources.schemas import LEDGER_COLUMNS
from marksync.sources.tables import Tables
from marksync.streaming import replies as SR
from tables import write_tables


def run_dir(spark, name):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), name, uuid.uuid4().hex)


def split_copy(spark, src, dst, table, parts):
    """The tables of ``src`` with ``table`` stored as ``parts`` files, so a stream reads it in
    several micro-batches (one file each)."""
    t = Tables(spark, src)
    frames = {name: getattr(t, name).collect() for name in
              ("courses", "grade_items", "learners", "enrolments", "attempts", "completions",
               "grade_letters", "ledger", "registrar_replies", "legacy_grades",
               "legacy_enrolments", "grade_grades")}
    write_tables(spark, dst, **{k: [r.asDict() for r in v] for k, v in frames.items()})
    path = f"{dst}/{table}.parquet"
    shutil.rmtree(path, ignore_errors=True)
    getattr(t, table).repartition(parts).write.parquet(path)
    return dst


def test_stream_ledger_updates_equals_settle(spark, mid_dir, tmp_path):
    folder = split_copy(spark, mid_dir, str(tmp_path / "tables"), "registrar_replies", 3)
    out = run_dir(spark, "ledger_updates")
    got = SR.ledger_updates(spark, folder, out)
    t = Tables(spark, folder)
    want = backlog.settled_backlog(t.ledger, t.registrar_replies)
    a, b = rows_of(got, list(LEDGER_COLUMNS)), rows_of(want, list(LEDGER_COLUMNS))
    assert a == b, diff(a, b)
    assert rows_of(SR.ledger_updates(spark, folder, out), list(LEDGER_COLUMNS)) == b


def test_dedupe_and_hourly(spark, mid_dir):
    t = Tables(spark, mid_dir)
    clean = SR.dedupe_replies(spark, mid_dir, run_dir(spark, "dedupe"))
    distinct = t.registrar_replies.dropDuplicates(["reply_id"])
    assert rows_of(clean) == rows_of(distinct.select(*clean.columns))
    hourly = SR.reply_outcomes_hourly(spark, mid_dir, run_dir(spark, "hourly"))
    want = SR.hourly_counts(R.distinct_replies(t.registrar_replies))
    assert rows_of(hourly) == rows_of(want.select(*hourly.columns))
    assert hourly.filter(F.minute("hour_start") != 0).count() == 0
