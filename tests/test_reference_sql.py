"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB over the
same tables."""

import glob
import os
from collections import Counter

import duckdb
import pytest

from compare import diff, norm, rows_of
from conftest import data_dir
from marksync.jobs import JOBS
from marksync.plans.reference_sql import reference_sql

SQL = reference_sql()


def folders():
    out = [os.path.join(data_dir(), "sf0.01")]
    # The small copy of the tables with NULLs, repeated rows and repeated keys, when present.
    odd = os.path.join(data_dir(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for folder in folders():
        con = duckdb.connect()
        for f in glob.glob(f"{folder}/*.parquet"):
            name = os.path.basename(f)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
        cons[folder] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, duck, name, folder):
    got = JOBS[name](spark, folder)
    rel = duck[folder].sql(SQL[name])
    assert [c.lower() for c in rel.columns] == got.columns
    expected = Counter(tuple(norm(x) for x in row) for row in rel.fetchall())
    actual = rows_of(got)
    assert actual == expected, diff(actual, expected)
