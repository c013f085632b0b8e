"""Byte-pair encoding of whole corpora by a trie of their words, and decoding.

Byte-pair encoding splits every prefix of a word in one way, and that way ends with one piece: the
prefix's last piece. What stands before it is the encoding of a shorter prefix. So a word's pieces
follow from the last pieces of its prefixes, and words that begin alike share them.

The distinct words of a part of the corpus form a trie. It is walked depth-first with the last piece
of every prefix on the way from the root at hand; sorted words are met in just that order. Each node
gets its piece once, however many words pass through it: the only piece of the vocabulary that ends
there and that merging leaves apart from the last piece before it.

Texts are normalised and split into words by the vocabulary file's own rules.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marksync.llm.words import columns, give_back, split_words, sums, text_slices

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words recur, so larger slices have fewer distinct ones to encode.
SLICE_BYTES = 16_000_000
ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
RUNS_AT_ONCE = 256
NEVER = 1 << 60


class Vocabulary:
    """Pieces, their ids and merges of a vocabulary file."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as text:
            rules = json.load(text)
        model = rules["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.pieces = {i: piece for piece, i in self.ids.items()} | {x["id"]: x["content"] for x in rules["added_tokens"]}
        self.special = {x["content"]: x["id"] for x in rules["added_tokens"]}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # how each piece comes about: when, and from which two
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.ids[left], self.ids[right]
            self.merges[pair] = rank
            self.parts.setdefault(self.ids[left + right], (rank, *pair))
        self.longest = max(map(len, self.ids))
        self.apart: dict[tuple[int, int], bool] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves a border between two pieces that follow each other. The merges that
        made them are taken back, latest first; at each stage, the parts that meet at the border must
        not be a pair that would have merged before. Of equal pairs the left one merges first."""
        pair = left, right
        if pair not in self.apart:
            self.apart[pair] = self.border_holds(left, right)
        return self.apart[pair]

    def border_holds(self, left: int, right: int) -> bool:
        until, left_last = NEVER, False
        while self.merges.get((left, right), NEVER) >= until + (not left_last and until < NEVER):
            made_left, made_right = self.parts.get(left), self.parts.get(right)
            if made_left is None and made_right is None:
                return True
            left_last = made_right is None or made_left is not None and made_left[0] > made_right[0]
            if left_last:
                until, _, left = made_left
            else:
                until, right, _ = made_right
        return False

    def last_piece(self, word: str, n: int, end: str, ids: list[int]) -> tuple[int, int]:
        """The last piece of the first ``n`` signs of ``word`` with ``end`` behind them, and where it
        starts, given the last piece of each shorter prefix."""
        for start in range(n - 1, max(0, n - self.longest) - 1, -1):
            piece = self.ids.get(word[start:n] + end)
            if piece is not None and (not start or self.stays_apart(ids[start], piece)):
                return piece, start
        raise ValueError(f"no piece of the vocabulary ends {word[:n][-20:]!r}")

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The ids of each distinct word. Words are given as the vocabulary writes bytes."""
        out = {}
        ids, starts, path = [-1], [0], ""  # the last piece of each prefix of path, by its length
        for word in sorted(set(words)):
            body = word[:-1]
            shared = len(os.path.commonprefix((path, body)))
            del ids[shared + 1:], starts[shared + 1:]
            for n in range(shared + 1, len(body) + 1):
                piece, start = self.last_piece(body, n, "", ids)
                ids.append(piece)
                starts.append(start)
            path = body
            piece, at = self.last_piece(word, len(word), self.word_end, ids)
            found = [piece]
            while at:
                found.append(ids[at])
                at = starts[at]
            out[word] = found[::-1]
        return out


class Encoder:
    """Ids of whole texts, by the rules of a vocabulary file."""

    def __init__(self, file: str):
        self.vocabulary = Vocabulary(file)
        rules = Tokenizer.from_file(file)
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        self.special = re.compile("(" + "|".join(map(re.escape, self.vocabulary.special)) + ")")

    def words(self, runs: list[str]) -> tuple[list[str], list[int]]:
        """The words of runs of text without white space, and how many there are up to the end of each
        run. Special tokens count as words.

        Runs are normalised and split many at a time, with spaces between. Where that gives another
        number of runs, as some have white space beyond ASCII, they are taken in smaller parts."""
        text = " ".join(runs)
        if len(runs) == 1 and self.special.search(text):
            parts = self.special.split(text)
            words = [word for i, part in enumerate(parts) if part for word in ([part] if i % 2 else self.words([part])[0])]
            return words, [len(words)]
        text = self.normalizer.normalize_str(text)
        sizes = [len(run) + 1 for run in text.split(" ")]
        if len(runs) > 1 and (len(sizes) != len(runs) or self.special.search(text)):
            middle = len(runs) // 2
            (words, ends), (more, later) = self.words(runs[:middle]), self.words(runs[middle:])
            return words + more, ends + [len(words) + end for end in later]
        split = self.splitter.pre_tokenize_str(text)
        return [word for word, _ in split], np.searchsorted([start for _, (start, _) in split], np.cumsum(sizes)).tolist() if len(runs) > 1 else [len(split)]

    def encode(self, runs: list[str]) -> list[list[int]]:
        """The ids of each run."""
        words, ends = [], [0]
        for start in range(0, len(runs), RUNS_AT_ONCE):
            found, more = self.words(runs[start:start + RUNS_AT_ONCE])
            ends += [len(words) + end for end in more]
            words += found
        special = self.vocabulary.special
        ids = self.vocabulary.encode(word for word in words if word not in special) | {piece: [i] for piece, i in special.items()}
        return [ids[words[start]] if stop - start == 1 else [i for word in words[start:stop] for i in ids[word]] for start, stop in pairwise(ends)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``: their pieces with spaces between, special tokens included."""
        return " ".join(self.vocabulary.pieces[i] for i in ids)


def encode_batches(batches: Iterator[pa.RecordBatch], file: str) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(file)
    for batch in text_slices(batches, max_bytes=SLICE_BYTES):
        words, offsets = split_words(batch.column("text"))
        coded = words.dictionary_encode()
        ids = encoder.encode(coded.dictionary.to_pylist())
        counts = np.array([len(x) for x in ids], np.int64)[coded.indices.to_numpy()]
        full = np.append(0, np.cumsum(counts > 0))[offsets].tolist()
        runs = coded.indices.filter(pa.array(counts > 0))
        numbers, pieces = [" ".join(map(str, x)) for x in ids], [encoder.decode(x) for x in ids]
        del ids
        digests = [], []
        for start, stop in pairwise(full):
            text = runs[start:stop].to_pylist()
            for parts, found in zip((numbers, pieces), digests, strict=True):
                found.append(hashlib.sha256(" ".join(map(parts.__getitem__, text)).encode()).hexdigest())
        yield columns(ENCODED, batch.column("doc_id"), sums(counts, offsets), *(pa.array(x, pa.string()) for x in digests))


def encode_texts(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) the number of its ids, and digests of the ids, in decimal
    with spaces between, and of the text decoded from them.

    A null text counts as empty and has no ids. Every row has its result, repeated and null ids
    included. Other columns are ignored.
    """
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(lambda batches: give_back(encode_batches(batches, file)), ENCODED)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded and decoded."""
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
