"""Likelihood of texts under a unigram model of word pieces.

A text can be cut into pieces of a given vocabulary in many ways, and its probability is the sum
over all of them. A forward recursion over the lattice of pieces adds them up in log space. Pieces
hold a space at their start only, so the sum factors into words: each distinct word is scored once,
whatever the number of its occurrences, and a text adds up its words and one end.

Files of byte pairs rank their pieces but give them no probabilities. These are fitted to all words of
the training texts, each as often as it occurs: from the tokeniser's own cuts first, then from the
expected number of times that each piece is used over all cuts. A smoothed unigram model of whole words
serves as the base to compare with.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.llm.components import stored
from marksync.llm.words import Substrings, columns, hash_strings, mixed, owners, split_words, sums, text_slices

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words with more than this share of all occurrences are sent to every task; there can be no more
#: than a million of them.
FREQUENT = 1e-6
#: Added to the count of each piece and of the end.
SMOOTHING = 0.1
WORDS = "word string, n long"
PIECES = "piece long, n double"
SCORED = "word long, n long, known int, base double, score double"
PARTS = ("row long, doc_id long, held_out boolean, word long, times long, n_tokens long, n_known long, "
         "base_score double, score double")


def read_vocabulary(file: str) -> dict[bytes, int]:
    """Pieces and their ids from a file of base64 pieces and ranks."""
    with open(file, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs in the training texts, for the words of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, offsets = split_words(batch.column("text"), lower=True)
            coded = words.dictionary_encode()
            learnt = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            n = np.bincount(coded.indices.to_numpy(), weights=learnt[owners(offsets)], minlength=len(coded.dictionary))
            yield columns(WORDS, coded.dictionary, n.astype(np.int64))

    return texts.mapInArrow(count, WORDS).groupBy("word").agg(F.sum("n").alias("n"))


class Lattice:
    """All ways to cut words, with a space before them, into pieces of given log probabilities.

    Words are worked on byte by byte together, the longest first in the arrays, so that those that
    reach a byte stand at the front. Each word has a node for every number of bytes.
    """

    def __init__(self, pieces: list[bytes], log_probabilities: np.ndarray):
        hashes, lengths = hash_strings(pa.array(pieces, pa.binary())), np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(hashes)
        self.log_probabilities = log_probabilities
        self.by_length = {int(n): (hashes[at], at) for n in np.unique(lengths) for at in [order[lengths[order] == n]]}

    def place(self, words: pa.Array) -> None:
        spaced = pc.binary_join_element_wise("", words, " ")
        lengths = pc.binary_length(spaced).to_numpy().astype(np.int64)
        self.order = np.argsort(-lengths, kind="stable")
        self.hashes = Substrings(spaced.take(pa.array(self.order)))
        self.lengths = lengths[self.order]
        self.first = self.hashes.starts + np.arange(len(lengths))

    def ending(self, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pieces that end after ``end`` bytes of a word: the nodes they lead from and to, and which."""
        reaching = int(np.searchsorted(-self.lengths, -end, side="right"))
        start, to = self.hashes.starts[:reaching], self.first[:reaching] + end
        for size, (pieces, which) in self.by_length.items():
            if size <= end:
                wanted = self.hashes.between(start + end - size, start + end)
                at = np.minimum(np.searchsorted(pieces, wanted), len(pieces) - 1)
                found = np.flatnonzero(pieces[at] == wanted)
                yield to[found] - size, to[found], which[at[found]]

    def forward(self) -> np.ndarray:
        """For each node, the log probability of all ways that lead to it."""
        ways = np.full(int(self.lengths.sum()) + len(self.lengths), -np.inf)
        ways[self.first] = 0
        for end in range(1, int(self.lengths.max(initial=0)) + 1):
            for before, after, which in self.ending(end):
                ways[after] = np.logaddexp(ways[after], ways[before] + self.log_probabilities[which])
        return ways

    def score(self, words: pa.Array) -> np.ndarray:
        """The log probability of each word."""
        self.place(words)
        out = np.empty(len(words))
        out[self.order] = self.forward()[self.first + self.lengths]
        return out

    def uses(self, words: pa.Array, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each of which occurs so many ``times``."""
        self.place(words)
        ways = self.forward()
        passed = np.zeros(len(ways))
        passed[self.first + self.lengths] = times[self.order]
        total = np.zeros(len(self.log_probabilities))
        for end in range(int(self.lengths.max(initial=0)), 0, -1):
            for before, after, which in self.ending(end):
                share = passed[after] * np.exp(ways[before] + self.log_probabilities[which] - ways[after])
                passed[before] += share
                np.add.at(total, which, share)
        return total


def total_uses(words: DataFrame, size: int, uses: Callable[[], Callable[[pa.Array, np.ndarray], np.ndarray]]) -> np.ndarray:
    """The sum of ``uses()(words, times)`` over all training words. One row for each piece reaches the
    driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, total = uses(), np.zeros(size)
        for batch in batches:
            total += of(batch.column("word"), batch.column("n").to_numpy())
        used = np.flatnonzero(total)
        yield columns(PIECES, used, total[used])

    counts = np.zeros(size)
    for row in words.filter("n > 0").mapInArrow(count, PIECES).groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row["piece"]] = row["n"]
    return counts


def fit_pieces(words: DataFrame, pieces: list[bytes], ends: int, rounds: int) -> np.ndarray:
    """Natural log probabilities of the pieces, in order of their ranks, and of the end of a text."""

    def tokenised() -> Callable[[pa.Array, np.ndarray], np.ndarray]:
        encoding = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})

        def uses(words: pa.Array, times: np.ndarray) -> np.ndarray:
            found = [encoding.encode_ordinary(f" {w}") for w in words.to_pylist()]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for x in found for i in x), np.int64, lengths.sum())
            return np.bincount(ids, np.repeat(times, lengths), minlength=len(pieces))

        return uses

    def logs(counts: np.ndarray) -> np.ndarray:
        smoothed = np.append(counts, ends) + SMOOTHING
        return np.log(smoothed / smoothed.sum())

    found = logs(total_uses(words, len(pieces), tokenised))
    for _ in range(rounds):
        found = logs(total_uses(words, len(pieces), lambda now=found[:-1]: Lattice(pieces, now).uses))
    return found


def likelihood(docs: DataFrame, held_out: Column, vocabulary_file: str | None = None, rounds: int = 2) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): ``n_tokens``, its words and one end; ``n_known``, those
    that occur in the training texts; ``train_tokens``, how many tokens those have; ``base_score``, the
    log10 probability under smoothed word frequencies; and ``score``, that under the piece model.

    Rows for which ``held_out`` holds are scored and not learnt from. A-Z count as a-z. A null or
    empty text is one end. Each row has a result of its own, whatever its id. Where nothing is left
    to learn from, all pieces are equally likely. Pieces are fitted in so many ``rounds``.
    """
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    vocabulary = read_vocabulary(file)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    ends = texts.filter(~F.col("held_out")).count()
    words = stored(word_counts(texts), "words")
    in_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    train_tokens = in_words + ends
    spread = train_tokens + distinct + (ends > 0) + 1

    pieces = sorted(vocabulary, key=vocabulary.get)
    values = fit_pieces(words, pieces, ends, rounds)
    per_end = (float(np.log10((ends + 1) / spread)), float(values[-1] / np.log(10)))

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, values[:-1])
        for batch in batches:
            n = batch.column("n").to_numpy()
            yield columns(SCORED, hash_strings(batch.column("word")).view(np.int64), n, (n > 0).astype(np.int32),
                          np.log10((n + 1) / spread), lattice.score(batch.column("word")) / np.log(10))

    scored = stored(words.mapInArrow(score_words, SCORED), "words")
    frequent = scored.filter(F.col("n") > F.lit(FREQUENT * train_tokens)).orderBy("word").toArrow()
    known, *tables = (frequent.column(c).to_numpy() for c in ("word", "base", "score"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with the sums over its end and its frequent words, and one for each
        other word in it. The first kind has a made-up word, which spreads it over tasks."""
        row = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            found, offsets = split_words(batch.column("text"), lower=True)
            coded = found.dictionary_encode()
            codes, of = coded.indices.to_numpy().astype(np.int64), owners(offsets)
            hashes = hash_strings(coded.dictionary).view(np.int64)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            is_known = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            base, score = (np.where(is_known, t[at], 0.0) if len(known) else np.zeros(len(hashes)) for t in tables)
            rows = row + np.arange(batch.num_rows)
            row += batch.num_rows
            ids, held = batch.column("doc_id"), batch.column("held_out")
            yield columns(PARTS, rows, ids, held, mixed(rows.astype(np.uint64)).view(np.int64), np.zeros(len(rows), np.int64),
                          np.diff(offsets) + 1, sums(is_known[codes], offsets) + (ends > 0),
                          sums(base[codes], offsets) + per_end[0], sums(score[codes], offsets) + per_end[1])
            rare = ~is_known[codes]
            pairs, times = np.unique(of[rare] * (len(hashes) + 1) + codes[rare], return_counts=True)
            of, codes = np.divmod(pairs, len(hashes) + 1)
            none = np.zeros(len(pairs), np.int64)
            yield columns(PARTS, rows[of], ids.take(pa.array(of)), held.take(pa.array(of)), hashes[codes], times, none, none,
                          none.astype(float), none.astype(float))

    parts = texts.mapInArrow(add_up, PARTS).join(
        scored.select("word", "known", F.col("base").alias("word_base"), F.col("score").alias("word_score")), "word", "left")

    def total(column: str, word_column: str) -> Column:
        return F.sum(F.col(column) + F.col("times") * F.coalesce(word_column, F.lit(0))).alias(column)

    return parts.groupBy("row", "doc_id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"), total("n_known", "known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        total("base_score", "word_base"), total("score", "word_score")).drop("row")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likelihood of every document, learnt from six in seven of them by a checksum of the id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return likelihood(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
