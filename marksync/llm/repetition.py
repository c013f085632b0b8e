"""Quality rules on repetition inside a document.

The suffixes of a document's word sequence are sorted; the longest common prefixes of
neighbours bound the maximal repeated substrings. The union of their spans says how much of the
document is repeated, the longest of them how far one repeat goes, and a document that exceeds
either limit is turned down.

Only suffixes whose first ``min_words`` words occur again in the document can start a repeat that
counts, so only they are sorted. Each symbol of the sorted string is the run of ``min_words`` words
at a position, which makes the common prefix in words ``min_words - 1`` longer than in symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.llm.words import (BASE, BASE_INVERSE, columns, hash_strings, inside, mixed, owners, powers,
                                split_words, sums, text_slices, window_hashes)

SYMBOLS = "#*$%&|<>"
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, longest_repeat long")


def first_words(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """For each word position a symbol that two positions share if they start the same ``size``
    words in the same text; positions that share theirs with none have a symbol of their own."""
    symbols = np.arange(len(hashes), dtype=np.int64)
    runs = np.flatnonzero(inside(offsets, size))
    keys = window_hashes(hashes, size)[runs] ^ mixed(owners(offsets)[runs].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    keys, runs = keys[order], runs[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    symbols[runs] = runs[np.flatnonzero(fresh)][np.cumsum(fresh) - 1] if len(runs) else runs
    return symbols


def common_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share their first symbol with another, sorted, and how many symbols each
    has in common with the one before it (0 at the start of a group).

    Prefix doubling: suffixes are ranked by their first 1, 2, 4, ... symbols until no two tie. Common
    prefixes are then found from the finished order by halving steps over hashes of runs of symbols, so
    memory doesn't depend on the number of rounds.
    """
    n = len(symbols)
    active = np.flatnonzero(np.bincount(symbols, minlength=n)[symbols] > 1)
    suffixes = active[np.argsort(symbols[active], kind="stable")]
    m = len(suffixes)
    rank = np.arange(m, m + n + 1)  # all different
    rank[suffixes] = np.searchsorted(symbols[suffixes], symbols[suffixes])
    step, tied = 1, np.arange(m)
    while len(tied):
        at = suffixes[tied]
        key = rank[at] * (m + n + 1) + rank[np.minimum(at + step, n)]
        order = np.argsort(key)
        at, key = at[order], key[order]
        suffixes[tied] = at
        first = np.ones(len(at), bool)
        first[1:] = key[1:] != key[:-1]
        group = np.cumsum(first) - 1
        rank[at] = tied[np.flatnonzero(first)][group]
        tied = tied[np.bincount(group)[group] > 1]
        step *= 2
    del rank
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mixed(symbols.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=total[1:])
    back = powers(BASE_INVERSE, n + 1)
    common = np.zeros(m, np.int64)
    while step:
        left, right = suffixes[:-1] + common[1:], suffixes[1:] + common[1:]
        fits = np.flatnonzero(np.maximum(left, right) + step <= n)
        left, right = left[fits], right[fits]
        same = (total[left + step] - total[left]) * back[left] == (total[right + step] - total[right]) * back[right]
        common[1 + fits[same]] += step
        step >>= 1
    return suffixes, common


def repeats(hashes: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words inside a substring of ``min_words`` words or more that occurs again in the
    text, and the words of the longest such substring."""
    n = len(hashes)
    suffixes, common = common_prefixes(first_words(hashes, offsets, min_words))
    # The innermost interval that holds a suffix is as long as the longer of its two prefixes.
    longest = np.maximum(common, np.append(common[1:], 0))
    length = np.where(longest > 0, longest + min_words - 1, 0)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, suffixes, length > 0)
    np.add.at(edges, suffixes + length, -(length > 0).astype(np.int64))
    covered = sums(np.cumsum(edges[:-1]) > 0, offsets)
    most = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(most, owners(offsets)[suffixes], length)
    return covered, most


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text: lines with a word that equal an earlier line of the text."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    has_word = np.diff(split_words(lines.dictionary)[1]) > 0
    codes = lines.indices.to_numpy().astype(np.int64)
    key = owners(offsets) * (len(has_word) + 1) + codes
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    return sums(again & has_word[codes], offsets)


def measure(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = batch.column("text")
        words, offsets = split_words(texts)
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy()
        symbols = pc.count_substring_regex(coded.dictionary, f"[{SYMBOLS}]").to_numpy()
        sizes = pc.utf8_length(coded.dictionary).to_numpy()
        covered, longest = repeats(hash_strings(coded.dictionary)[codes], offsets, min_words)
        yield columns(SCHEMA, batch.column("doc_id"), np.diff(offsets), sums(sizes[codes].astype(np.int64), offsets),
                      sums(symbols[codes].astype(np.int64), offsets), repeated_lines(texts), covered, longest)


def repetition(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Measures of every row of ``docs`` (doc_id, text): words, their characters and symbols, lines
    that occur before, words inside a repeated substring of ``min_words`` words or more, and the
    longest repeat. A null or empty text has 0 everywhere. Rows with equal or null ids each have a
    row of their own; other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: measure(batches, min_words), SCHEMA)


def within_limits(max_fraction: float, max_repeat: int) -> Column:
    """Whether repeats cover at most that fraction of the words and none is longer than that."""
    return ((F.col("n_repeat_words") <= max_fraction * F.col("n_words"))
            & (F.col("longest_repeat") <= max_repeat))


def filter_repetition(spark: SparkSession, sf_dir: str, max_fraction: float = 0.2,
                      max_repeat: int = 50) -> DataFrame:
    """Quality verdict on every document: ``base_failed`` for those under 20 words or with over 30%
    of words repeated, ``kept`` for those that also stay within the two stricter repetition limits."""
    measured = repetition(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & within_limits(max_fraction, max_repeat))
