"""Sending an outbox of registrar requests and keeping each response beside its request.

Sending is the one step that must run Python on executors: every request is a remote call.
The outbox is spread over ``partitions`` tasks by course (which caps how many connections
hit the registrar at once), each task sends its rows in section order, and reopens its
connection after ``renew_rows`` requests or ``renew_seconds`` seconds. The caller supplies
``open_sender``: a function that returns ``send(kind, body) -> response text``.

Spark may retry a task, so delivery is at-least-once: write the outbox first, run exactly
one action over the delivered DataFrame (writing it, as :func:`deliver_to`), and rely on the
request key to recognise repeats.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.functions.requests import request_key
from marksync.sources.sinks import write_table

Sender = Callable[[str, str], str]

OUTBOX_COLUMNS = ("request_key", "kind", "sid", "coursenumber", "sectionnumber", "seq", "body")


def as_outbox(df: DataFrame, kind: str, sid: str | None = None, seq: str | None = None
              ) -> DataFrame:
    """Shapes planned requests (``body`` plus optional id and order columns) as an outbox."""
    sid_col = F.col(sid).cast("bigint") if sid else F.lit(None).cast("bigint")
    seq_col = F.col(seq).cast("bigint") if seq else F.lit(None).cast("bigint")
    cn = F.col("coursenumber") if "coursenumber" in df.columns else F.lit(None).cast("string")
    sn = F.col("sectionnumber") if "sectionnumber" in df.columns else F.lit(None).cast("string")
    return df.filter(F.col("body").isNotNull()).select(
        request_key(F.lit(kind), sid_col, F.col("body")).alias("request_key"),
        F.lit(kind).alias("kind"), sid_col.alias("sid"), cn.alias("coursenumber"),
        sn.alias("sectionnumber"), seq_col.alias("seq"), "body",
    )


def _response_schema(outbox: DataFrame) -> T.StructType:
    return T.StructType(
        outbox.schema.fields
        + [T.StructField("response", T.StringType()), T.StructField("elapsed", T.DoubleType())]
    )


def deliver_requests(outbox: DataFrame, open_sender: Callable[[], Sender], partitions: int = 8,
                     renew_rows: int = 100, renew_seconds: float = 300.0) -> DataFrame:
    """Every outbox row with the registrar's response text and the seconds the call took."""

    def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send, opened, used = open_sender(), time.monotonic(), 0
        for pdf in batches:
            responses, elapsed = [], []
            for kind, body in zip(pdf["kind"], pdf["body"]):
                if used >= renew_rows or time.monotonic() - opened > renew_seconds:
                    send, opened, used = open_sender(), time.monotonic(), 0
                started = time.perf_counter()
                responses.append(send(kind, body))
                elapsed.append(time.perf_counter() - started)
                used += 1
            yield pdf.assign(response=responses, elapsed=elapsed)

    ordered = outbox.repartition(partitions, "coursenumber").sortWithinPartitions(
        "coursenumber", "sectionnumber", "seq", "request_key")
    return ordered.mapInPandas(send_all, _response_schema(outbox))


def deliver_to(outbox: DataFrame, open_sender: Callable[[], Sender], path: str,
               partitions: int = 8) -> DataFrame:
    """Sends once and stores the responses at ``path``; later steps read the stored table."""
    return write_table(deliver_requests(outbox, open_sender, partitions), path)
