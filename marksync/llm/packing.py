"""Packing tokenised documents into sequences of a fixed length, planned on a histogram.

Best fit decreasing places the longest piece first, each into the fullest sequence that still has
room. Pieces of one length are interchangeable, so the plan works on how many there are of each
length and moves whole groups of sequences at once. Its size depends on the sequence length alone,
however many documents there are. The documents then take the planned slots by their rank among
those of the same length.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.llm.running import running_sum
from marksync.llm.words import columns, owners, text_slices
from marksync.session import new_run_dir

MAX_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id long, piece int, start long, length long, tokens binary"
SLOTS = "at_length long, first_rank long, last_rank long, first_sequence long, per_sequence long, at_offset long"



def read_encoding(file: str) -> tiktoken.Encoding:
    """The byte-level tokeniser of a file of base64 pieces and ranks. Its one special token follows
    the last rank."""
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(texts: pa.Array, encoding: tiktoken.Encoding, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by ``end_id``, and where each text's ids begin."""
    flat, offsets = array("I"), np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts.to_pylist()):
        if text:
            flat.extend(encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text))
        flat.append(end_id)
        offsets[i + 1] = len(flat)
    return np.frombuffer(flat, np.uint32) if flat else np.zeros(0, np.uint32), offsets


def cut(batches: Iterator[pa.RecordBatch], tokenizer_file: str, max_tokens: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoding = read_encoding(tokenizer_file)
    for batch in text_slices(batches):
        ids, offsets = token_ids(batch.column("text"), encoding, end_id)
        n_pieces = -(-np.diff(offsets) // max_tokens)
        pieces = np.append(0, np.cumsum(n_pieces))
        of = owners(pieces)
        piece = np.arange(len(of)) - pieces[of]
        stop = offsets[1:][of] - (n_pieces[of] - 1 - piece) * max_tokens
        begin = np.where(piece == 0, offsets[of], stop - max_tokens)
        edges = (4 * np.append(begin, offsets[-1])).astype(np.int32)
        tokens = pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])
        yield columns(PIECES, batch.column("doc_id").take(pa.array(of)), piece.astype(np.int32), begin - offsets[of], stop - begin, tokens)


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The documents as token pieces: ``tokens`` holds little-endian unsigned 32-bit ids.

    A document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone. Only a
    document over ``max_tokens`` is cut, so that all pieces but the first are full. Every row of
    ``docs`` counts as a document, repeated and null ids included."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: cut(batches, tokenizer_file, max_tokens, end_id), PIECES)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, as rows of ``SLOTS``.

    Pieces of ``at_length`` ranked ``first_rank`` to ``last_rank`` fill sequences from
    ``first_sequence`` on, ``per_sequence`` in each, one after another from ``at_offset``.
    """
    rows: list[tuple[int, int, int, int, int, int]] = []
    open_groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 1, counts[length]
        while left:
            room = next((r for r in range(length, capacity) if open_groups[r]), capacity)
            first, many = open_groups[room].pop() if room < capacity else (sequences, left)
            each = min(room // length, left)
            filled = min(many, left // each)
            rows.append((length, rank, rank + filled * each - 1, first, each, capacity - room))
            open_groups[room - each * length].append((first, filled))
            if room == capacity:
                sequences += filled
            elif filled < many:
                open_groups[room].append((first + filled, many - filled))
            rank += filled * each
            left -= filled * each
    return rows


def pack(pieces: DataFrame, capacity: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...), each with its ``sequence_id`` and ``offset`` there.

    Reads ``pieces`` three times, so it should be a stored table. Pieces that share id, number and
    length are interchangeable and still get a slot each."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(plan(counts, capacity), SLOTS)
    queued = pieces.withColumn("_turn", F.xxhash64("doc_id", "piece")).withColumn("_one", F.lit(1))
    ranked = running_sum(queued, ["length"], "_turn", "_one", "_rank", sum(counts.values()), ["doc_id", "piece"])
    place = F.col("_rank") - F.col("first_rank")
    return ranked.join(F.broadcast(slots), (F.col("length") == F.col("at_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank"))).select(
        *pieces.columns, (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("at_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset"))


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of the documents goes, with a checksum of its token ids."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(docs, file).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    stored = new_run_dir(docs.sparkSession, "pack")
    pieces.write.parquet(stored)
    return pack(docs.sparkSession.read.parquet(stored))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of ``MAX_TOKENS`` tokens."""
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
