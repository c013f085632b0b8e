"""Ranked lexical search over an inverted index, with Block-Max MaxScore.

The index is a table. Documents are dealt into shards, and a row holds the postings of one term in
one shard, in compressed blocks that each tell their last document, their highest frequency and
their shortest document. From these follows the most that a block, or the whole list, can add to a
score.

A search goes through a shard's documents in order. Once it has enough results, lists that could not
lift a document over the worst of them even together are no longer read for new candidates; only the
other, essential lists are. Candidates are then looked up in the remaining lists, highest bound
first, and one that the bound of its block rules out is dropped before the block is decompressed.
The best of every shard are merged into the ranking of the whole corpus.

Scores are whole numbers: a term weighs more the fewer documents hold it, its frequency counts less
the more often it occurs, and long documents count less than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksync.llm.components import stored
from marksync.llm.words import columns, give_back, owners, split_words, text_slices

N_RESULTS = 50
BLOCK = 128
SHARD_BYTES = 16_000_000
QUERIES_AT_ONCE = 1000
FIRST_RANGE = 512
#: ASCII letters, digits and everything beyond ASCII belong to terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode()))
#: The term of the row that holds a shard's documents: their ids and numbers of terms.
DOCUMENTS = ""
INDEX = "shard long, term string, n_postings long, n_terms long, blocks binary, postings binary"
FOUND = "item_id long, doc_id long, score long"
#: What ``blocks`` has for each block, as 32-bit numbers.
LAST, MAX_TF, MIN_TERMS, END = range(4)


def term_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in lower case, and where each text's begin."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets or bytes(4), np.int32)[texts.offset:texts.offset + len(texts) + 1]
    mapped = data[int(offsets[0]):int(offsets[-1])].to_pybytes().translate(TERM_BYTES) if data else b""
    return split_words(pa.Array.from_buffers(texts.type, len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(mapped)]))


def as_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in as few bytes as each needs, seven bits in a byte, and where each ends."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 35, 7):
        sizes += values >= 1 << bits
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(5):
        has = np.flatnonzero(sizes > k)
        more = (sizes[has] > k + 1) * 128
        out[ends[has] - sizes[has] + k] = (values[has] >> 7 * k & 127) + more
    return out, ends


def from_numbers(data: np.ndarray) -> np.ndarray:
    """The inverse of :func:`as_numbers`."""
    last = np.flatnonzero(data < 128)
    first = np.append(0, last[:-1] + 1)
    place = np.arange(len(data)) - np.repeat(first, last - first + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, first) if len(last) else np.zeros(0, np.int64)


def sliced(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` as binary values that end at ``ends``."""
    edges = (np.append(0, ends) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(values))])


@dataclass
class Shard:
    """Postings gathered from slices of documents until they fill a shard."""

    doc_ids: list[np.ndarray]
    n_terms: list[np.ndarray]
    terms: list[pa.Array]
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def add(self, batch: pa.RecordBatch) -> None:
        words, offsets = term_words(batch.column("text"))
        coded = words.dictionary_encode()
        docs = len(offsets) - 1
        both, tf = np.unique(coded.indices.to_numpy().astype(np.int64) * docs + owners(offsets), return_counts=True)
        before = sum(map(len, self.doc_ids)), sum(map(len, self.terms))
        self.postings.append(((both // docs + before[1]).astype(np.int32), (both % docs + before[0]).astype(np.int32), tf.astype(np.int32)))
        self.doc_ids.append(batch.column("doc_id").to_numpy())
        self.n_terms.append(np.diff(offsets))
        self.terms.append(coded.dictionary)

    def rows(self, number: int) -> pa.RecordBatch:
        """The shard's part of the index; documents are numbered by ascending id."""
        doc_ids, n_terms = np.concatenate(self.doc_ids), np.concatenate(self.n_terms)
        order = np.lexsort((n_terms, doc_ids))
        at = np.empty(len(order), np.int64)
        at[order] = np.arange(len(order))
        coded = pa.concat_arrays(self.terms).dictionary_encode()
        term, doc, tf = (np.concatenate(x) for x in zip(*self.postings, strict=True))
        key = coded.indices.to_numpy()[term].astype(np.int64) * len(order) + at[doc]
        by_term = np.argsort(key)
        key, tf = key[by_term], tf[by_term]
        term, doc = np.divmod(key, len(order))

        ends = np.flatnonzero(np.append(term[1:] != term[:-1], True)) + 1 if len(term) else np.zeros(0, np.int64)
        starts = np.append(0, ends)[:-1]
        within = np.arange(len(term)) - np.repeat(starts, ends - starts)
        first = np.flatnonzero(within % BLOCK == 0)
        last = np.append(first[1:], len(term))[:len(first)] - 1
        gap = doc - np.append(0, doc)[:-1]
        gap[first] = doc[first]
        data, stops = as_numbers(np.stack([gap, tf], axis=1).ravel())
        block_ends = stops[2 * last + 1]
        list_blocks = np.cumsum(-(-(ends - starts) // BLOCK))
        list_ends = block_ends[list_blocks - 1]
        from_list = np.repeat(np.append(0, list_ends)[:-1], np.diff(np.append(0, list_blocks)))
        blocks = np.stack([doc[last], np.maximum.reduceat(tf, first), np.minimum.reduceat(n_terms[order][doc], first), block_ends - from_list],
                          axis=1).astype(np.int32) if len(first) else np.zeros((0, 4), np.int32)

        about = np.stack([doc_ids, n_terms])[:, order].astype(np.int64)
        n = len(ends)
        return columns(
            INDEX, np.full(n + 1, number), pa.concat_arrays([coded.dictionary.take(pa.array(term[starts])), pa.array([DOCUMENTS], pa.string())]),
            np.append(ends - starts, np.count_nonzero(n_terms)), np.append(np.add.reduceat(tf, starts) if n else [], n_terms.sum()).astype(np.int64),
            pa.concat_arrays([sliced(blocks.ravel(), 4 * list_blocks), pa.array([b""], pa.binary())]),
            pa.concat_arrays([sliced(data, list_ends), pa.array([about.tobytes()], pa.binary())]))


def shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.RecordBatch]:
    task, made, size, shard = TaskContext.get().partitionId(), 0, 0, Shard([], [], [], [])
    for batch in text_slices(batches):
        shard.add(batch)
        size += batch.column("text").nbytes
        if size >= shard_bytes:
            yield shard.rows((task << 32) + made)
            made, size, shard = made + 1, 0, Shard([], [], [], [])
    if shard.doc_ids:
        yield shard.rows((task << 32) + made)


def index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The inverted index of ``docs`` (doc_id, text), for :func:`search`. Write it to a table: shards
    are numbered by task, so a second evaluation could number them otherwise.

    A null text has no terms. Rows without an id are left out; rows that share one are documents of
    their own. Other columns are ignored.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(lambda batches: give_back(shards(batches, shard_bytes)), INDEX)


class Postings:
    """One term's documents in a shard, and the most that it can add to their scores."""

    def __init__(self, weight: int, blocks: bytes, data: bytes, lengths: Lengths):
        self.weight, self.lengths = weight, lengths
        self.blocks = np.frombuffer(blocks, np.int32).reshape(-1, 4)
        self.data = np.frombuffer(data, np.uint8)
        self.bounds = weight * saturated(self.blocks[:, MAX_TF].astype(np.int64), lengths.of(self.blocks[:, MIN_TERMS].astype(np.int64)))
        self.bound = int(self.bounds.max())
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what the term adds to their scores."""
        if i not in self.read:
            numbers = from_numbers(self.data[self.blocks[i - 1, END] if i else 0:self.blocks[i, END]])
            docs = np.cumsum(numbers[::2])
            self.read[i] = docs, self.weight * saturated(numbers[1::2], self.lengths.marks[docs])
        return self.read[i]

    def between(self, start: int, stop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The blocks that reach into a range of documents."""
        first = int(np.searchsorted(self.blocks[:, LAST], start))
        for i in range(first, len(self.blocks)):
            docs, scores = self.block(i)
            inside = slice(*np.searchsorted(docs, (start, stop)))
            yield docs[inside], scores[inside]
            if self.blocks[i, LAST] >= stop - 1:
                break


class Lengths:
    """How long documents are against the average: 50 stands for nothing, 100 for the average."""

    def __init__(self, n_terms: np.ndarray, n_docs: int, all_terms: int):
        self.n_docs, self.all_terms = n_docs, all_terms
        self.marks = self.of(n_terms)

    def of(self, n_terms: np.ndarray) -> np.ndarray:
        return 100 - 50 + 50 * n_terms * self.n_docs // self.all_terms


def saturated(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences count in a document of that length; a million at most."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * length)


def best_documents(lists: list[Postings], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of a shard with the highest scores above 0, and these scores. Of equal
    scores the first documents stay."""
    lists = sorted(lists, key=lambda x: x.bound)
    below = np.append(0, np.cumsum([x.bound for x in lists]))  # the most that the first lists add together
    best, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    start, width = 0, FIRST_RANGE
    while start < n_docs:
        stop = min(n_docs, start + width)
        essential = int(np.searchsorted(below, least, side="right")) - 1
        if essential == len(lists):
            break
        total = np.zeros(stop - start, np.int64)
        for one in lists[essential:]:
            for docs, adds in one.between(start, stop):
                total[docs - start] += adds
        found = np.flatnonzero(total)
        for i in range(essential - 1, -1, -1):
            one = lists[i]
            found = found[total[found] + below[i + 1] > least]
            at = np.searchsorted(one.blocks[:, LAST], found + start)
            most = np.append(one.bounds, 0)[at]
            hopeful = total[found] + most + below[i] > least
            found, at = found[hopeful], at[hopeful]
            for block in np.unique(at[at < len(one.blocks)]):
                docs, adds = one.block(int(block))
                inside = slice(*np.searchsorted(docs, (start, stop)))
                mine = np.zeros(stop - start, np.int64)
                mine[docs[inside] - start] = adds[inside]
                here = found[at == block]
                total[here] += mine[here]
        found = found[total[found] > least]
        best, scores = np.append(best, found + start), np.append(scores, total[found])
        if len(best) > k:
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
        least = int(scores.min()) if len(best) == k else 0
        start, width = stop, width * 2
    return best, scores


def search_shard(lists: pa.Table, k: int, n_docs: int, all_terms: int) -> pa.Table:
    """The best documents of one shard for each query of a block."""
    own = pc.equal(lists.column("term"), DOCUMENTS)
    doc_ids, n_terms = np.frombuffer(lists.filter(own).column("postings")[0].as_py(), np.int64).reshape(2, -1)
    lengths = Lengths(n_terms, n_docs, all_terms)
    queries: dict[int | None, list[Postings]] = {}
    for row in lists.filter(pc.invert(own)).select(["weight", "blocks", "postings", "items"]).to_pylist():
        one = Postings(row["weight"], row["blocks"], row["postings"], lengths)
        for item in row["items"]:
            queries.setdefault(item["item_id"], []).append(one)
    found = {item: best_documents(query, len(doc_ids), k) for item, query in queries.items()}
    sizes = [len(docs) for docs, _ in found.values()]
    return pa.Table.from_batches([columns(
        FOUND, pa.array(list(found), pa.int64()).take(pa.array(np.repeat(np.arange(len(found)), sizes))),
        doc_ids[np.concatenate([np.zeros(0, np.int64), *(docs for docs, _ in found.values())])],
        np.concatenate([np.zeros(0, np.int64), *(scores for _, scores in found.values())]))])


def search(lists: DataFrame, queries: DataFrame, k: int = N_RESULTS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each of ``queries`` (item_id, text), as
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Equal scores go by ascending ``doc_id``.

    ``lists`` is a stored :func:`index`. Queries are searched in blocks of about
    ``QUERIES_AT_ONCE``, so there may be any number. Every term of a query counts once. Texts that
    share an id are one query; one without known terms has no results.
    """
    n_docs, all_terms = lists.filter(F.col("term") == DOCUMENTS).agg(F.sum("n_postings"), F.sum("n_terms")).first()
    spark = lists.sparkSession
    if not all_terms:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    parts = queries.count() // QUERIES_AT_ONCE + 1
    wanted = queries.select(F.col("item_id").cast("long"), F.explode(F.expr(f"regexp_extract_all(translate(cast(text as string), '{UPPER}', '{LOWER}'), r'{TERM}', 0)")).alias("term")).distinct()
    by_term = (wanted.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)))
               .groupBy("term", "part").agg(F.collect_list(F.struct("item_id")).alias("items")))
    df = lists.groupBy("term").agg(F.sum("n_postings").alias("df"))
    weighed = by_term.join(df, "term").withColumn(
        "weight", F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1).cast("double"))).cast("long")).drop("df")
    everywhere = spark.range(parts).select(F.lit(DOCUMENTS).alias("term"), F.col("id").alias("part"), F.array().cast(weighed.schema["items"].dataType).alias("items"), F.lit(0).cast("long").alias("weight"))
    found = (lists.select("shard", "term", "blocks", "postings").join(weighed.union(everywhere), "term")
             .groupBy("shard", "part").applyInArrow(lambda table: search_shard(table, k, n_docs, all_terms), FOUND))
    ranking = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents for each benchmark item."""
    lists = stored(index(spark.read.parquet(f"{sf_dir}/documents.parquet")), "index")
    return search(lists, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
