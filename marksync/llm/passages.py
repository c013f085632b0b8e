"""Passages that occur more than once in a corpus, found with a sparse suffix array.

Of all suffixes of the documents' word sequences, only those at minimiser positions are kept: where
the hash of the next ``PREFIX_WORDS`` words is the least within ``WINDOW`` positions. The choice
depends on the words alone, so every passage of ``MIN_WORDS`` words holds the same chosen suffixes
wherever it occurs. Each is responsible for the passages in which its hash is the least, and knows
the words around it that these reach.

The suffixes of the whole corpus are sorted by their words, and neighbours are compared: first how
far they agree to the right, then to the left. Passages that begin at the suffix stand together in
this order. One that begins before it may be parted by others that go on alike but begin otherwise;
the first of each such run is then looked up by all the passage's words. The order doesn't care how
many suffixes are alike, so a passage found in every document is spread over tasks like any other.

A suffix carries two bytes for each word around it. They can agree by chance, so one span end in
65,536 may be a word too far out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marksync.llm.components import stored
from marksync.llm.words import columns, inside, mixed, owners, release_memory, text_slices, window_hashes, word_hashes

MIN_WORDS = 50
PREFIX_WORDS = 32
WINDOW = MIN_WORDS - PREFIX_WORDS + 1
REACH = WINDOW - 1
SUFFIXES = "start long, doc_id long, content long, position int, before binary, after binary"
#: A span and the document that has it earlier; or with ``passage``, a hash of words to look up.
SPANS = "doc_id long, content long, first_word long, end_word long, first_doc_id long, passage long"
#: Odd multipliers of the words before and after a suffix in the hash of a passage.
WEIGHTS = mixed(np.arange(1, 2 * REACH + 1, dtype=np.uint64)).reshape(2, REACH) | np.uint64(1)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def chosen_positions(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser positions of the texts whose words have these hashes, and how many words before the
    suffix and after its first ``PREFIX_WORDS`` belong to passages in which its hash is the least,
    the first of equal ones."""
    top = np.uint64(2**64 - 1)
    values = np.where(inside(offsets, PREFIX_WORDS), window_hashes(hashes, PREFIX_WORDS) >> np.uint64(1), top)
    padded = np.concatenate([np.full(REACH, top), values, np.full(REACH, top)])
    least = sliding(padded, WINDOW, np.minimum)
    at = np.flatnonzero((values == sliding(np.where(least == top, 0, least), WINDOW, np.maximum)) & (values != top))
    of = owners(offsets)[at]
    left = np.minimum(at - offsets[of], REACH)
    right = np.minimum(offsets[of + 1] - PREFIX_WORDS - at, REACH)
    for step in range(1, WINDOW):
        gap = at[step:] - at[:-step]
        close = gap <= REACH
        if not close.any():
            break
        falls = values[at[step:]] < values[at[:-step]]
        left[step:] = np.where(close & ~falls, np.minimum(left[step:], gap - 1), left[step:])
        right[:-step] = np.where(close & falls, np.minimum(right[:-step], gap - 1), right[:-step])
    full = left + right >= REACH
    return at[full], left[full], right[full]


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen suffixes: a hash of the first ``PREFIX_WORDS`` words, and the words around them that
    their passages reach, nearest first, as two bytes each; 0 stands for no more words."""
    for batch in text_slices(batches):
        hashes, offsets = word_hashes(batch.column("text"))
        at, left, right = chosen_positions(hashes, offsets)
        of = owners(offsets)[at]
        marks = np.append(np.maximum(hashes.astype(np.uint16), 1), np.uint16(0))
        reach = np.arange(REACH)
        before = marks[np.where(reach < left[:, None], at[:, None] - 1 - reach, -1)]
        after = marks[np.where(reach < right[:, None], at[:, None] + PREFIX_WORDS + reach, -1)]
        yield columns(SUFFIXES, window_hashes(hashes, PREFIX_WORDS)[at].view(np.int64), *(batch.column(c).take(pa.array(of)) for c in ("doc_id", "content")),
                      (at - offsets[of]).astype(np.int32), fixed(before), fixed(after))


def fixed(rows: np.ndarray) -> pa.Array:
    """A binary value of each row of words."""
    edges = (np.arange(len(rows) + 1) * REACH * rows.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(rows))])


def common_words(rows: np.ndarray) -> np.ndarray:
    """How many words each row shares with the one before it, from the first on."""
    same = (rows[1:] == rows[:-1]) & (rows[1:] > 0)
    return np.append(0, np.logical_and.accumulate(same, axis=1).sum(axis=1)).astype(np.int64)


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes in sorted order, each with the span that its run has earlier in the corpus.

    A passage that begins ``ahead`` words before its suffix forms runs of neighbours that share all its
    words. All of a run but its first occurrence repeat that one. The first occurrence itself is given
    out to be looked up where the passage may have more runs: where neighbours that go on alike form three
    runs or more, and at both ends of a batch.
    """
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        starts, docs, contents, at = (batch.column(c).to_numpy() for c in ("start", "doc_id", "content", "position"))
        before, after = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REACH) for c in ("before", "after"))
        n_before, n_after = ((words > 0).sum(axis=1) for words in (before, after))
        alike = np.append(False, starts[1:] == starts[:-1])
        left, right = common_words(before), common_words(after)
        order = np.lexsort((at, contents, docs))
        fresh = np.append(True, (np.diff(docs[order]) != 0) | (np.diff(contents[order]) != 0) | (np.diff(at[order]) != 0))
        place = np.empty(n, np.int64)  # equal rows have the same place
        place[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]

        nearest, farthest, source = np.full(n, WINDOW), np.full(n, -1), np.full(n, n)
        unsure = []
        for ahead in range(WINDOW):
            goes_on = alike & (right >= REACH - ahead)
            runs = np.flatnonzero(~(goes_on & (left >= ahead)))
            groups = np.flatnonzero(~goes_on)
            lengths = np.diff(np.append(runs, n))
            first = np.minimum.reduceat(place, runs)
            repeats = place > np.repeat(first, lengths)
            nearest[repeats] = np.minimum(nearest[repeats], ahead)
            farthest[repeats] = ahead
            source[repeats] = np.minimum(source[repeats], np.repeat(first, lengths)[repeats])
            parted = np.diff(np.append(np.searchsorted(runs, groups), len(runs))) > 2
            parted[[0, -1]] = True
            whole = (n_before[runs] >= ahead) & (n_after[runs] >= REACH - ahead)
            of = order[first[whole & parted[np.searchsorted(groups, runs, side="right") - 1]]]
            unsure.append((of, np.full(len(of), ahead)))

        found = np.flatnonzero(farthest >= 0)
        yield columns(SPANS, docs[found], contents[found], (at - farthest)[found].astype(np.int64), (at - nearest)[found].astype(np.int64) + MIN_WORDS,
                      docs[order[source[found]]], pa.nulls(len(found), pa.int64()))
        of, ahead = map(np.concatenate, zip(*unsure, strict=True))
        sums = np.zeros((2, n, WINDOW), np.uint64)
        np.cumsum(np.stack([before, after]) * WEIGHTS[:, None], axis=2, out=sums[:, :, 1:])
        passage = mixed(starts.view(np.uint64)[of] + sums[0, of, ahead] + sums[1, of, REACH - ahead]).view(np.int64)
        first_word = at[of].astype(np.int64) - ahead
        yield columns(SPANS, docs[of], contents[of], first_word, first_word + MIN_WORDS, pa.nulls(len(of), pa.int64()), passage)
    release_memory()


def looked_up(passages: DataFrame) -> DataFrame:
    """Those of ``passages`` that occur earlier among them, with the document of the first occurrence."""
    place = F.struct("doc_id", "content", "first_word")
    first = passages.groupBy("passage").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    return passages.join(first, "passage").filter(place != F.col("first")).select(
        "doc_id", "content", "first_word", "end_word", F.col("first.doc_id").alias("first_doc_id"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Spans of ``MIN_WORDS`` words or more of ``docs`` (doc_id, text) that occur earlier: in a
    document with a smaller id, or before in the same one. The first occurrence has no row. Spans
    are counted in words from 0, do not touch, and name one document that has the passage.

    Null, empty and short texts have no spans, nor has a row with a null id. Equal rows count as one
    document, so a repeated row is not a repetition. Different texts with one id are documents of their
    own, whose spans ``content``, the text's ``xxhash64``, tells apart. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null and text is not null")
    order = ["start", "after", "before", "doc_id", "content", "position"]
    in_order = texts.withColumn("content", F.xxhash64("text")).mapInArrow(suffixes, SUFFIXES).repartitionByRange(*order).sortWithinPartitions(*order)
    spans = stored(in_order.mapInArrow(compare_neighbours, SPANS), "spans")
    return merged(spans.filter("passage is null").drop("passage").union(looked_up(spans.filter("passage is not null"))))


def merged(spans: DataFrame) -> DataFrame:
    """The union of each document's spans, as spans that do not touch."""
    before = Window.partitionBy("doc_id", "content").orderBy("first_word", "end_word")
    fresh = F.col("first_word") > F.coalesce(F.max("end_word").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return (spans.withColumn("fresh", fresh.cast("int")).withColumn("span", F.sum("fresh").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "content", "span").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), F.min("first_doc_id").alias("source_doc_id"))
            .select("doc_id", "first_word", "end_word", "source_doc_id", "content"))


@F.arrow_udf(StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words of their spans (pairs of first and end word)."""
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if text and cuts:
            starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
            edges = [0, *(starts[i] for cut in sorted((c["first_word"], c["end_word"]) for c in cuts) for i in cut), len(text)]
            text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        out.append(text)
    return pa.array(out, pa.string())


def find_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every span of the documents that repeats an earlier passage."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left only where it first occurs. A document of which no
    word is left goes; one that had none before stays, and so does one with a null id. Each of several
    equal rows is treated alike. Any other columns stay as they are, whatever their names."""
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("id"), "content").agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("content"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(without_spans("row.text", "spans"))
    cut = rows.join(spans, ["id", "content"], "left").withColumn("left", text).filter(F.col("spans").isNull() | F.col("left").rlike(WORD.pattern))
    return cut.select(*(F.col("left").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
