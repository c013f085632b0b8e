"""Near-duplicate documents by MinHash, found through an inverted index of signature coordinates.

Two documents agree in about as large a share of their signatures' coordinates as their shingle sets
have in common. Every document is posted under the values of its first coordinates: documents that
agree in t of n coordinates share at least one of any n - t + 1 of them (the prefix). Within a
posting list, collisions over the whole signature are counted, and documents above the threshold
belong to one family. The documents of a family are then compared on their full shingle sets, and
links join them into components.

Neither step writes out pairs. Both keep a label for each document, skip documents that are joined
already and return one row for each document that joins another, so that a thousand copies cost a
thousand rows. Documents with the same shingles are one node from the start. Long lists and large
families are split into blocks that are compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksync.llm.components import components, stored
from marksync.llm.words import columns, inside, mixed, owners, sums, text_slices, window_hashes, word_hashes

SHINGLE_WORDS = 5
COORDINATES = 64
#: The threshold lies so many standard deviations under the expected number of collisions: about one
#: pair in 100,000 that is just similar enough stays under it.
DEVIATIONS = 4.5
LIST_BLOCK = 4096
FAMILY_BLOCK = 1024
#: Ids that may be sent to every task with their families, so that other documents' texts stay where they are.
BROADCAST_ROWS = 1_000_000
SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, prefix binary, sketch binary"
PAIRS = "a long, b long"
POSTINGS = "key long, doc_id long"
SETS = "doc_id long, key long, blocks long, shingles binary"
MATRIX_COLUMNS = 4096


def least_matches(min_percent: int) -> int:
    """How many coordinates the signatures of documents at that similarity share at the least."""
    share = min_percent / 100
    return max(1, int(COORDINATES * share - DEVIATIONS * (COORDINATES * share * (1 - share)) ** 0.5))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's begin. A
    text of fewer words than a shingle has one shingle, all of it; one without words has none."""
    words, offsets = word_hashes(texts, lower=True)
    counts = np.diff(offsets)
    runs = np.flatnonzero(inside(offsets, SHINGLE_WORDS))
    found, of = [window_hashes(words, SHINGLE_WORDS)[runs]], [owners(offsets)[runs]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == size)
        if len(short):
            found.append(mixed(window_hashes(words, size)[offsets[short]] + np.uint64(size)))
            of.append(short)
    hashes, of = np.concatenate(found), np.concatenate(of)
    order = np.argsort(hashes)
    order = order[np.argsort(of[order], kind="stable")]
    hashes, of = hashes[order], of[order]
    first = np.ones(len(of), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    hashes, of = hashes[first], of[first]
    return hashes, np.searchsorted(of, np.arange(len(counts) + 1))


def minima(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The MinHash signature of each set, a row of ``COORDINATES`` 32-bit values; sets may not be empty."""
    seeds = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
    rows = [np.minimum.reduceat(hashes * seed, offsets[:-1]) >> np.uint64(32) for seed in seeds]
    return np.stack(rows, axis=1).astype(np.uint32)


def sign(batches: Iterator[pa.RecordBatch], prefix: int) -> Iterator[pa.RecordBatch]:
    """Per text: the size of its shingle set, two sums that identify the set, the prefix of its
    signature, and the low byte of every coordinate, which is enough to count collisions."""
    for batch in text_slices(batches):
        hashes, offsets = shingles(batch.column("text"))
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        signatures = np.zeros((len(sizes), COORDINATES), np.uint32)
        if len(full):
            signatures[full] = minima(hashes, np.append(offsets[full], len(hashes)))
        keys = []
        for values in (hashes, mixed(hashes + np.uint64(1))):
            total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
            keys.append((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64))
        yield columns(SIGNATURES, batch.column("doc_id"), sizes.astype(np.int64), *keys,
                      packed(signatures[:, :prefix]), packed(signatures.astype(np.uint8)))


def packed(rows: np.ndarray) -> pa.Array:
    """A binary value of each row of a two-dimensional array."""
    width = rows.shape[1] * rows.itemsize
    edges = (np.arange(len(rows) + 1) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(rows))])


def unpacked(values: pa.Array | pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    """The inverse of :func:`packed`."""
    data = b"".join(values.to_pylist())
    return np.frombuffer(data, dtype).reshape(len(values), width)


def post(batches: Iterator[pa.RecordBatch], prefix: int) -> Iterator[pa.RecordBatch]:
    """A row for each coordinate of the prefix; ``key`` joins the coordinate and its value."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            values = unpacked(part.column("prefix"), np.uint32, prefix).astype(np.int64)
            lists = values + (np.arange(prefix) << 32)
            docs = part.column("doc_id").to_numpy()
            yield columns(POSTINGS, lists.ravel(), np.repeat(docs, prefix))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches of rows sorted by ``key`` and ``part``, cut anew so that no group is divided."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column("key").to_numpy(), batch.column("part").to_numpy()], axis=1)
        change = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
        last = int(change[-1]) + 1 if len(change) else 0
        if rest and (last or [rest[-1].column(c)[-1].as_py() for c in ("key", "part")] != keys[0].tolist()):
            yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def join_labels(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Gives rows that are linked the same label, the least row of all that hang together."""
    while len(one):
        least = np.minimum(labels[one], labels[other])
        np.minimum.at(labels, labels[one], least)
        np.minimum.at(labels, labels[other], least)
        while (labels != (up := labels[labels])).any():
            labels[:] = up
        apart = labels[one] != labels[other]
        one, other = one[apart], other[apart]


def joined_rows(docs: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """A link for each document whose label is another one's."""
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return columns(PAIRS, docs[labels[moved]], docs[moved])


def collide(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    """Joins the documents of each posting list that collide often enough. They come in the order of
    set size, so a document is through once those before it are too small."""
    for table in whole_groups(batches):
        lists, parts, docs, sizes = (table.column(c).to_numpy() for c in ("key", "part", "doc_id", "n_shingles"))
        marks = unpacked(table.column("sketch"), np.uint8, COORDINATES)
        labels = np.arange(len(docs))
        here, step = np.arange(1, len(docs)), 1
        while len(here):
            before = here - step
            here = here[(lists[here] == lists[before]) & (parts[here] == parts[before]) & (100 * sizes[before] >= min_percent * sizes[here])]
            apart = here[labels[here] != labels[here - step]]
            close = apart[(marks[apart] == marks[apart - step]).sum(axis=1) >= least_matches(min_percent)]
            join_labels(labels, close, close - step)
            step += 1
            here = here[here >= step]
        yield joined_rows(docs, labels)


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of documents that have a text, with the family of each and its number of blocks."""
    for batch in text_slices(batches):
        hashes, offsets = shingles(batch.column("text"))
        edges = (offsets * 8).astype(np.int32)
        sets = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(hashes)])
        yield columns(SETS, *map(batch.column, ("doc_id", "key", "blocks")), sets)


def with_blocks(rows: DataFrame, block_rows: int, keep: str = "true") -> DataFrame:
    """``rows`` (key, ...) of keys for which ``keep`` holds, with the number of ``blocks`` of their key."""
    sizes = rows.groupBy("key").agg(F.count("*").alias("n")).filter(keep)
    return rows.join(sizes.select("key", F.ceil(F.col("n") / block_rows).alias("blocks")), "key")


def in_parts(rows: DataFrame) -> DataFrame:
    """``rows`` (key, doc_id, blocks, ...), each in every ``part`` in which its block meets another one
    of its key; a key of one block has one part."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    part = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")).withColumn("other", other).withColumn(
        "part", part).drop("blocks", "block", "other")


def link(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    """Joins the documents of each family whose full sets are similar enough. Common shingles are
    counted for all pairs at once, as the product of a matrix of documents by shingles with itself."""
    for table in whole_groups(batches):
        keys = np.stack([table.column("key").to_numpy(), table.column("part").to_numpy()], axis=1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, stop in zip(edges, edges[1:], strict=False):
            family = table.slice(start, stop - start)
            sets = [np.frombuffer(x, np.uint64) for x in family.column("shingles").to_pylist()]
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            found, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            shared = np.flatnonzero(counts[ids] > 1)
            ids = (np.cumsum(counts > 1) - 1)[ids[shared]]
            of = np.repeat(np.arange(len(sets)), sizes)[shared]
            order = np.argsort(ids, kind="stable")
            ids, of = ids[order], of[order]
            common = np.zeros((len(sets), len(sets)), np.float32)
            for low in range(0, int(ids.max(initial=-1)) + 1, MATRIX_COLUMNS):
                a, b = np.searchsorted(ids, [low, low + MATRIX_COLUMNS])
                has = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
                has[of[a:b], ids[a:b] - low] = 1
                common += has @ has.T
            one, other = np.nonzero(100 * common >= min_percent * (sizes[:, None] + sizes - common))
            labels = np.arange(len(sets))
            join_labels(labels, one, other)
            yield joined_rows(family.column("doc_id").to_numpy(), labels)


def near_duplicates(docs: DataFrame, min_percent: int = 85) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): ``n_shingles``, the size of its shingle set, and
    ``component_id``, the least id among the documents it is linked with, directly or through others.

    Two texts are linked if their sets share at least ``min_percent`` of their union. A document
    without words is linked with nothing. Rows with one id are one document, linked with whatever
    any of their texts is linked with. A row with a null id has a null component. Other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prefix = COORDINATES - least_matches(min_percent) + 1
    signed = stored(docs.mapInArrow(lambda batches: sign(batches, prefix), SIGNATURES), "signatures")
    full = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(full.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("prefix").alias("prefix"),
        F.first("sketch").alias("sketch")), "classes")
    nodes = classes.withColumnRenamed("node", "doc_id")
    postings = nodes.select("doc_id", "prefix").mapInArrow(lambda batches: post(batches, prefix), POSTINGS)

    several = full.groupBy("doc_id").agg(F.min("set_a").alias("low"), F.max("set_a").alias("high")).filter("low != high")
    same_id = full.join(several, "doc_id").join(classes, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))

    lists = in_parts(with_blocks(postings, LIST_BLOCK, "n > 1")).join(nodes.select("doc_id", "n_shingles", "sketch"), "doc_id")
    collisions = (lists.select("key", "part", "doc_id", "n_shingles", "sketch").repartition("key", "part")
                  .sortWithinPartitions("key", "part", "n_shingles", "sketch", "doc_id"))
    families = components(collisions.mapInArrow(lambda batches: collide(batches, min_percent), PAIRS))
    families = stored(families.union(families.select("component", "component").distinct()).toDF("doc_id", "key"), "families")

    # Texts learn their family before sets are made of them, so the sets are shuffled only to be compared.
    members = with_blocks(families, FAMILY_BLOCK)
    few = families.count() <= BROADCAST_ROWS
    texts = docs.join(F.broadcast(members) if few else members, "doc_id")
    compared = in_parts(texts.mapInArrow(shingle_sets, SETS)).select("key", "part", "doc_id", "shingles")
    links = compared.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(lambda batches: link(batches, min_percent), PAIRS)
    groups = components(links.union(same_id))

    joined = classes.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    found = full.join(joined, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")
    alone = signed.filter("not (n_shingles > 0 and doc_id is not null)")
    return found.union(alone.select("doc_id", "n_shingles", "doc_id"))


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of every document at a similarity of 0.85, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component at that similarity. Of rows with the same id one
    stays; rows with a null id all do."""
    extra = near_duplicates(docs, min_percent).filter("doc_id != component_id").select(F.col("doc_id").alias("id"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), "text")
    turn = Window.partitionBy("id", F.when(F.col("id").isNull(), F.xxhash64("text"))).orderBy("text")
    left = rows.join(extra, "id", "left_anti").withColumn("turn", F.row_number().over(turn))
    return left.filter("turn = 1 or id is null").select("row.*")
