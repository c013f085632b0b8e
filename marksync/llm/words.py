"""Words of Arrow text columns as flat NumPy arrays.

A word is a run of characters other than the space and the ASCII controls tab to carriage
return. The functions work on whole columns at a time, so tasks spend their time in Arrow and
NumPy rather than in Python loops, and cut batches into slices of bounded size first, so memory
depends on the longest single text and never on how many rows a batch has.
"""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_500_000
#: Odd multiplier of the rolling hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts take about ``max_bytes``; one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def release_memory() -> None:
    """Gives freed memory back to the system. Otherwise workers hold it while they wait for tasks."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # other systems than Linux
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def give_back(results: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same results; afterwards, what making them took is released."""
    yield from results
    release_memory()


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and where each text's words begin (one entry more than texts).
    A null text has none. ``lower`` turns A-Z into a-z."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.zeros(len(words) + 1, np.int64)
    np.cumsum(full.to_numpy(zero_copy_only=False), out=before[1:])
    offsets = lists.offsets.to_numpy()
    return words.filter(full), before[offsets - offsets[0]]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where each text's words begin."""
    words, offsets = split_words(texts, lower)
    coded = words.dictionary_encode()
    return hash_strings(coded.dictionary)[coded.indices.to_numpy()], offsets


def mixed(values: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of splitmix64: spreads every input bit over the whole output."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, by differences of a running sum."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, n), out=total[1:])
    return mixed((total[size:] - total[:-size]) * powers(BASE_INVERSE, n - size + 1))


class Substrings:
    """Hashes of any parts of strings or binary values, by differences of a running sum in which
    each byte stands for a random number."""

    def __init__(self, strings: pa.Array):
        offsets = np.frombuffer(strings.buffers()[1] or bytes(4), np.int32)
        offsets = offsets[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
        data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.starts, self.ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.total[1:])
        self.back = powers(BASE_INVERSE, len(data) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.back[starts])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string or binary value."""
    parts = Substrings(strings)
    return parts.between(parts.starts, parts.ends)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element, the index of the text it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def inside(offsets: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` elements, whether it lies within one text."""
    owner = owners(offsets)
    return owner[size - 1:] == owner[:len(owner) - size + 1] if len(owner) >= size else np.zeros(0, bool)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bi" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def columns(schema: str, *arrays) -> pa.RecordBatch:
    """A record batch with the names of a Spark schema string ("a long, b int")."""
    names = [part.split()[0] for part in schema.split(",")]
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a) for a in arrays], names)
