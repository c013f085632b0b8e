"""Database rows are brought to the declared schema: names in any case, vendor types cast,
missing columns NULL."""

from marksync.sources.jdbc import conform
from marksync.sources.schemas import SCHEMAS


def test_conform_casts_and_fills(spark):
    # Made-up rows shaped like a database extract: upper-case names, text ids, no email column.
    df = spark.createDataFrame(
        [("7", "X00000007", 0, "Ada", "Lovelace", "1700000000", "extra")],
        "ID string, X_NUMBER string, DELETED long, FIRSTNAME string, LASTNAME string, "
        "TIMECREATED string, NOTE string")
    out = conform(df, "learners")
    assert out.schema == SCHEMAS["learners"]
    (row,) = out.collect()
    assert row.id == 7 and row.timecreated == 1700000000 and row.deleted == 0
    assert row.email is None and row.idnumber is None
