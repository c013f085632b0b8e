"""Writing small input tables for tests: rows are dicts, missing columns are NULL, and
tables not given are written empty, all with the declared schemas."""

from marksync.sources.schemas import SCHEMAS


def write_tables(spark, folder: str, **tables) -> str:
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
