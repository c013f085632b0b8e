"""Aligning the tokens of two tokenizers over a corpus.

Both split the same text, one into byte-level pieces, the other into pieces with a mark for spaces
and single bytes where it knows no piece. The spans that the libraries report cut the text where a
token ends with a character. A token that ends inside a character has no span of its own; where it
ends follows from the bytes that it stands for. Byte offsets at which tokens of both end cut the
tokens into the smallest groups that stand for the same text, and link the two tokens that end there.

How often two ids are linked in the whole corpus tells how well they match. Documents are worked on
in blocks. A block lists its distinct links with their numbers, and these lists are added up over the
corpus. Linked tokens end with the same bytes, so the two vocabularies set a limit to how many links
there are, however large the corpus is (about 324,000 for the default ones). All totals are therefore
sent to every task, and documents stay where they are.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marksync.llm.components import stored
from marksync.llm.words import columns, give_back, sums, text_slices

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE = "▁"
#: Words recur, so larger blocks have fewer distinct ones to split.
BLOCK_BYTES = 16_000_000
WORDS_AT_ONCE = 500
#: Neither tokenizer has pieces that reach over the border of a word and the space behind it.
WORD_END = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: A block has a row for each document and one, without ``links``, for each distinct link.
ALIGNED = f"doc_id long, {COUNTS}, links binary, link long, id_a int, id_b int, uses long"
RATED = f"doc_id long, {COUNTS}, n_best long, count_sum long"


def byte_values() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable ones for themselves,
    the others for the signs from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, and the bytes of each of their pieces."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        signs = byte_values()
        self.bytes_a = {i: bytes(map(signs.__getitem__, piece)) for piece, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]

        self.sizes_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.sizes_a[list(self.bytes_a)] = list(map(len, self.bytes_a.values()))
        self.sizes_b = np.array(list(map(len, self.bytes_b)))

    def aligned(self, words: list[str]) -> Iterator[Aligned]:
        """``words`` in texts of about ``WORDS_AT_ONCE``, which cost less than single words. One that ends
        with white space would change how the next one is split, so it stands alone."""
        texts = [[]]
        for word in words:
            if word[-1].isspace():
                yield from self.aligned_text([word])
            else:
                texts[-1].append(word)
                if len(texts[-1]) == WORDS_AT_ONCE:
                    texts.append([])
        for text in filter(None, texts):
            yield from self.aligned_text(text)

    def aligned_text(self, words: list[str]) -> Iterator[Aligned]:
        text = " ".join(words)
        data = f" {text}".encode()
        a, b = self.a.encode(f" {text}", add_special_tokens=False), self.b.encode(text, return_type="proto").pieces
        ids_a, ids_b = a.ids, [piece.id for piece in b]
        if b"".join(map(self.bytes_a.__getitem__, ids_a)) != data or b"".join(map(self.bytes_b.__getitem__, ids_b)) != data:
            middle = len(words) // 2  # find the words whose tokens don't give them back
            for part in (words[:middle], words[middle:]) if middle else ():
                yield from self.aligned_text(part)
            if not middle:
                yield Aligned(words, None, None, None, None)
            return
        signs = np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32)
        edges = np.append(0, np.cumsum(1 + (signs > 0x7F) + (signs > 0x7FF) + (signs > 0xFFFF)))
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        ends_a = refined(edges[[stop for _, stop in a.offsets]], self.sizes_a[ids_a])
        ends_b = refined(np.array([piece.end for piece in b]) + 1, self.sizes_b[ids_b])
        ends, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        groups = np.searchsorted(ends, np.cumsum([1 + len(word.encode()) for word in words])) + 1
        yield Aligned(words, ids_a, ids_b, np.stack([at_a, at_b]) + 1, groups)


def refined(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens of these sizes end in bytes. ``ends`` come from spans of whole characters, so tokens
    that are parts of one character share an end or a start; they are told apart by their bytes."""
    return ends if ends[0] and (np.diff(ends) > 0).all() else np.cumsum(sizes)


class Aligned(NamedTuple):
    """Words and their ids by both tokenizers. ``ends`` has the numbers of ids up to the end of each
    group, ``groups`` the number of groups up to the end of each word. Words whose tokens don't give
    them back have nothing."""

    words: list[str]
    ids_a: np.ndarray | None
    ids_b: np.ndarray | None
    ends: np.ndarray | None
    groups: np.ndarray | None

    def written(self) -> list[str]:
        """Each word's groups as text."""
        a, b = (list(map(str, ids.tolist())) for ids in (self.ids_a, self.ids_b))
        ends_a, ends_b = self.ends.tolist()
        groups = [(a[w] if x - w == 1 else ",".join(a[w:x])) + "|" + (b[v] if y - v == 1 else ",".join(b[v:y]))
                  for w, x, v, y in zip([0, *ends_a], ends_a, [0, *ends_b], ends_b)]
        return [";".join(groups[x:y]) for x, y in pairwise([0, *self.groups.tolist()])]


def align(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    both = Tokenizers(byte_file, piece_file)
    for batch in text_slices(batches, max_bytes=BLOCK_BYTES):
        yield from text_slices(align_block(batch, both), "links")


def align_block(batch: pa.RecordBatch, both: Tokenizers) -> Iterator[pa.RecordBatch]:
    codes: dict[str, int] = {}
    n_pieces = len(both.sizes_b)
    # A link is one number, of 4 bytes unless the vocabularies are very large.
    number = np.dtype(np.uint32 if len(both.sizes_a) * n_pieces <= 1 << 32 else np.uint64)
    texts = [array("i", [codes.setdefault(word, len(codes)) for word in WORD_END.split(text)] if text else []) for text in batch.column("text").to_pylist()]
    sizes, first, written, links, n_links = np.zeros((3, len(codes)), np.int64), np.zeros(len(codes), np.int64), [""] * len(codes), [], 0
    for found in both.aligned(list(codes)):
        at = [codes[word] for word in found.words]
        if found.groups is None:
            continue
        last = found.ends[:, found.groups - 1]
        sizes[:, at] = np.diff(np.concatenate([last, found.groups[None]]), axis=1, prepend=0)
        first[at] = n_links + found.groups - sizes[2, at]
        links.append(found.ids_a[found.ends[0] - 1] * n_pieces + found.ids_b[found.ends[1] - 1])
        n_links += len(links[-1])
        for i, groups in zip(at, found.written(), strict=True):
            written[i] = groups
    del codes
    texts = [text if all(map(written.__getitem__, text)) else array("i") for text in texts]
    digests = [hashlib.sha256(";".join(map(written.__getitem__, text)).encode()).hexdigest() if text else "" for text in texts]
    del written

    offsets = np.append(0, np.cumsum(list(map(len, texts))))
    words = np.frombuffer(b"".join(texts), np.int32)
    distinct, link = np.unique(np.concatenate([np.zeros(0, np.int64), *links]), return_inverse=True)
    each = sizes[2][words]
    ends = np.append(0, np.cumsum(each))
    used = link.astype(np.int32)[np.repeat(first[words] - ends[:-1], each) + np.arange(ends[-1])]
    edges = (number.itemsize * ends[offsets]).astype(np.int32)
    n, m = len(texts), len(distinct)
    yield columns(ALIGNED, batch.column("doc_id"), *(sums(sizes[i][words], offsets) for i in (0, 1, 2, 2)), pa.array(digests, pa.string()),
                  pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(edges), pa.py_buffer(distinct.astype(number)[used])]),
                  *(pa.nulls(n, t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int64())))
    yield columns(ALIGNED, *(pa.nulls(m, t) for t in (*[pa.int64()] * 5, pa.string(), pa.binary())),
                  distinct, (distinct // n_pieces).astype(np.int32), (distinct % n_pieces).astype(np.int32), np.bincount(used, minlength=m))


def rate(batches: Iterator[pa.RecordBatch], links: Broadcast[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Documents with the corpus-wide counts of their links."""
    known, total, best = (column.to_numpy() for column in links.value.columns)
    for docs in text_slices(batches, "links", BLOCK_BYTES):
        used = b"".join(docs.column("links").to_pylist())
        offsets = np.append(0, np.cumsum(docs.column("n_links").to_numpy()))
        number = np.uint64 if len(used) > 4 * offsets[-1] else np.uint32
        at = pc.index_in(pa.array(np.frombuffer(used, number)), value_set=pa.array(known.astype(number))).to_numpy()
        kept = [docs.column(part.split()[0]) for part in f"doc_id long, {COUNTS}".split(", ")]
        yield columns(RATED, *kept, sums(best[at], offsets), sums(total[at], offsets))


def align_texts(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The alignment of each row of ``docs`` (doc_id, text), and the links of the corpus.

    The first table has the numbers of tokens, groups and links, a digest of the groups, how many links
    are the best ones of their id of the second tokenizer, and the sum of all links' counts. The
    second has ``id_a``, ``id_b``, ``total``, how often they are linked, and ``best``, 1 if no other id is
    linked with ``id_b`` more often.

    Texts are split with a space before them. Null and empty texts, and those whose tokens don't give
    back the text, have no tokens. Every row has its result, repeated and null ids included. Other
    columns are ignored.
    """
    files = [given or os.path.join(os.environ["TOKENIZER_DIR"], name) for given, name in ((byte_file, BYTE_FILE), (piece_file, PIECE_FILE))]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = stored(texts.mapInArrow(lambda batches: give_back(align(batches, *files)), ALIGNED), "aligned")
    totals = blocks.filter("links is null").groupBy("link", "id_a", "id_b").agg(F.sum("uses").alias("total"))
    most = totals.groupBy("id_b").agg(F.max("total").alias("most"))
    links = stored(totals.join(most, "id_b").select("link", "id_a", "id_b", "total", (F.col("total") == F.col("most")).cast("long").alias("best")), "links")
    sent = docs.sparkSession.sparkContext.broadcast(links.select("link", "total", "best").toArrow())
    rated = blocks.filter("links is not null").drop("link", "id_a", "id_b", "uses").mapInArrow(lambda batches: rate(batches, sent), RATED)
    return rated, links.drop("link")


def align_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents aligned."""
    return align_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))[0]
