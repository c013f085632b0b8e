"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length one and cut in two halves, each quantised with centroids of its own. A
pair of centroids is a cell of the index. A query visits cells in the order of its two distances
added up, taken off a heap, until the cells hold enough vectors, and all vectors in them are
ranked by their exact cosine.

Cells are read in blocks of bounded size, as are the queries that visit them, so neither a cell that
holds much of the table nor a large query set ends up in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksync.llm.components import stored
from marksync.llm.words import columns

CENTROIDS = 16
SAMPLE_ROWS = 10_000
#: Share of all vectors that the visited cells hold. Vectors without clusters need this much for
#: nine in ten true neighbours; tables with structure do with far less.
VISITED = 0.7
BLOCK_ROWS = 4096
INDEXED = "vec_id long, vector array<double>, cell int"
FOUND = "query_id long, vec_id long, score double"


def usable(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector has a direction."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("long"), vector.alias("vector")).filter(
        finite & F.exists("vector", lambda x: x != 0))


def rows_of(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less what all centroids have in common for a point."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def quantiser(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the points by Lloyd's algorithm."""
    centroids = np.unique(points, axis=0)
    centroids = centroids[np.random.default_rng(0).permutation(len(centroids))[:count]]
    for _ in range(rounds):
        nearest = distances(points, centroids).argmin(axis=1)
        for k in np.unique(nearest):
            centroids[k] = points[nearest == k].mean(axis=0)
    return centroids


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit = directions(vectors)
    return unit[:, :unit.shape[1] // 2], unit[:, unit.shape[1] // 2:]


def visited_cells(near: np.ndarray, far: np.ndarray, counts: dict[int, int], wanted: float) -> list[int]:
    """Cells in the order of summed distance until they hold ``wanted`` vectors. ``near`` and ``far``
    are a query's distances to the centroids of the first and second halves."""
    rows, cols = near.argsort(), far.argsort()
    heap, cells, held = [(near[rows[0]] + far[cols[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i] * len(cols) + cols[j])
        if cell in counts:
            cells.append(cell)
            held += counts[cell]
        if j + 1 < len(cols):
            heapq.heappush(heap, (near[rows[i]] + far[cols[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (near[rows[i + 1]] + far[cols[0]], i + 1, 0))
    return cells


def best(found: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest of the scores; equal to 12 digits, the smaller id first."""
    return np.lexsort((ids, -found.round(12)))[:k]


def rank_block(k: int):
    def rank(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        parts = [columns(FOUND, *[np.zeros(0, t) for t in (np.int64, np.int64, np.float64)])]
        if vectors.num_rows and queries.num_rows:
            ids, points = vectors.column("vec_id").to_numpy(), directions(rows_of(vectors.column("vector")))
            asked, wanted = queries.column("query_id").to_numpy(), directions(rows_of(queries.column("vector")))
            for query, point, scores in zip(asked, wanted, wanted @ points.T, strict=True):
                scores[ids == query] = -2
                close = np.flatnonzero(scores >= max(np.partition(scores, -min(k, len(scores)))[-min(k, len(scores))] - 1e-9, -1.5))
                exact = (points[close] * point).sum(axis=1)  # the same for equal vectors, wherever they stand
                top = best(exact, ids[close], k)
                parts.append(columns(FOUND, np.full(len(top), query), ids[close][top], exact[top]))
        return pa.Table.from_batches(parts)

    return rank


def nearest(table: DataFrame, is_query: Column, k: int = 5, centroids: int = CENTROIDS, visited: float = VISITED) -> DataFrame:
    """The ``k`` nearest rows of ``table`` (vec_id, embedding) to each row for which ``is_query``, a
    condition on vec_id, holds: query_id, rank from 1, vec_id and score.

    Null vectors, those with a null, infinite or NaN component and all-zero ones take no part, nor do
    rows with a null id. All vectors need the same length. Rows with the query's id are never its
    neighbours, and repeated rows count once. The quantisers are fitted on about ``SAMPLE_ROWS``
    vectors; the index holds them all.
    """
    spark = table.sparkSession
    rows = usable(table)
    total = rows.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) / 1e6
    sample = rows.filter(chance <= SAMPLE_ROWS / total).select("vector").toArrow() if total > SAMPLE_ROWS else rows.select("vector").toArrow()
    books = [quantiser(half, centroids) for half in halves(rows_of(sample.column("vector")))]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near, far = (distances(h, b).argmin(axis=1) for h, b in zip(halves(rows_of(batch.column("vector"))), books, strict=True))
                yield columns(INDEXED, *batch.columns, (near * len(books[1]) + far).astype(np.int32))

    index = stored(rows.mapInArrow(assign, INDEXED), "vectors")
    counts = {r["cell"]: r["count"] for r in index.groupBy("cell").count().collect()}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near, far = (distances(h, b) for h, b in zip(halves(rows_of(batch.column("vector"))), books, strict=True))
                cells = [visited_cells(a, b, counts, visited * total) for a, b in zip(near, far, strict=True)]
                yield columns("query_id long, vector array<double>, cells array<int>", *batch.columns, pa.array(cells, pa.list_(pa.int32())))

    asked = index.filter(is_query).select("vec_id", "vector")
    query_blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    blocks = spark.createDataFrame([(c, -(-n // BLOCK_ROWS)) for c, n in counts.items()], "cell int, blocks int")
    queries = (asked.mapInArrow(visit, "query_id long, vector array<double>, cells array<int>")
               .withColumn("cell", F.explode("cells")).join(F.broadcast(blocks), "cell")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("cell", "block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).alias("part"), "query_id", "vector"))
    vectors = (index.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
               .select("cell", "block", "part", "vec_id", "vector"))
    key = ["cell", "block", "part"]
    found = vectors.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(rank_block(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings to each one whose id is divisible by 50."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
