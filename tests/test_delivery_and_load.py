"""Delivery through a caller's sender, and loading with quarantine."""

import os

from pyspark.sql import functions as F

from marksync.plans.backlog import plan_backlog
from marksync.sources.delivery import as_outbox, deliver_requests
from marksync.sources.schemas import TABLE_NAMES
from marksync.sources.tables import Tables
from marksync.sources.validate import load_tables


def test_delivery_keeps_every_request(spark, small_dir):
    t = Tables(spark, small_dir)
    planned = plan_backlog(t.ledger).filter(F.col("outcome") == "request").join(
        t.ledger.select("id", "coursenumber", "sectionnumber"), "id")
    outbox = as_outbox(planned, "grade", sid="id")

    # A stand-in sender made up for the test: it echoes the request size.
    def opener():
        def send(kind, body):
            return '{"size": %d}' % len(body)
        return send

    got = deliver_requests(outbox, opener, partitions=3, renew_rows=2).collect()
    assert len(got) == outbox.count()
    assert {r.request_key for r in got} == {r.request_key for r in outbox.collect()}
    assert all(r.response == '{"size": %d}' % len(r.body) and r.elapsed >= 0 for r in got)


def test_load_tables_counts_and_quarantine(spark, small_dir):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "test_load")
    summary = {r.table_name: r for r in load_tables(spark, small_dir, out).collect()}
    assert set(summary) == set(TABLE_NAMES)
    for name, r in summary.items():
        assert r.rows_read == r.rows_kept + r.rows_quarantined
        assert r.rows_read == Tables(spark, small_dir)._read(name).count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == sum(r.rows_quarantined for r in summary.values())
