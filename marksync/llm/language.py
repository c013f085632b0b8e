"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text. A text is encoded with every one of
them, and the language whose dictionary leaves the fewest bytes is the prediction. Where the
runner-up comes close, the text is rejected.

Only letters count: texts are lower-cased and every run of other characters becomes one space. They
are encoded in blocks, so a dictionary weighs as much at the end of a long text as at its start.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
BLOCK_BYTES = 4096
#: Sample text per language, in bytes, made of excerpts of so many characters.
DICTIONARY_BYTES = 110_000
EXCERPT_CHARS = 200
#: Least saving on the runner-up, as a share of its size.
MIN_MARGIN = 0.01


def letters(text: str | None) -> str:
    """The text's letters in lower case, with one space for anything between them."""
    kept = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return kept if any(map(str.isalpha, kept)) else ""


def sample_texts(labelled: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Sample text of each language of ``labelled`` (text, lang), at most ``dictionary_bytes`` each.

    Rows are chosen by a hash of their text at a rate that gives each language about twice the
    excerpts it needs, so what reaches the driver depends on the number of languages alone.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    wanted = 2 * dictionary_bytes / EXCERPT_CHARS
    chosen = reduce(Column.__or__, [(F.col("lang") == k) & (chance < wanted / n) for k, n in counts.items()])
    spare = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    begin = (F.pmod(F.xxhash64("text", F.lit(1)), spare) + 1).cast("int")
    excerpts = rows.filter(chosen).select("lang", F.substr("text", begin, F.lit(EXCERPT_CHARS)).alias("text"))
    samples: dict[str, bytes] = {}
    for lang, text in sorted((r["lang"], letters(r["text"])) for r in excerpts.distinct().collect()):
        if text:
            samples[lang] = (samples.get(lang, b"") + text.encode() + b" ")[:dictionary_bytes]
    return samples


def encoders(samples: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=3, min_match=4, target_length=16,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0)
    out = {}
    for lang, sample in samples.items():
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        out[lang] = zstandard.ZstdCompressor(dict_data=words, compression_params=settings)
    return out


def classifier(samples: dict[str, bytes]) -> Callable[[str | None], tuple[str, float]]:
    """A function from a text to its language and the margin by which that language won."""
    by_language = encoders(samples)

    def classify(text: str | None) -> tuple[str, float]:
        data = letters(text).encode()
        if not data or not by_language:
            return UNDETERMINED, 0.0
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(e.compress(b)) for b in blocks), k) for k, e in by_language.items())
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

    return classify


def language_of(text: Column, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for a text column.

    The score grows with the margin from 0 to 1 and is a half at ``min_margin``, under which a text
    is rejected. A text that is null or has no letter is ``und``, with score 0, and rejected too.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = classifier(samples)
        for texts in batches:
            found = [classify(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([m / (m + min_margin) if m else 0.0 for _, m in found], pa.float64()),
                 pa.array([lang == UNDETERMINED or m < min_margin for lang, m in found], pa.bool_())],
                ["lang", "score", "rejected"])

    return identify(text.cast("string"))


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those that have a label; the rest,
    chosen by a checksum of the id, are marked ``held_out`` and measure the accuracy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = language_of(F.col("text"), sample_texts(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is beyond doubt, learnt from the labels among them."""
    return docs.filter(~language_of(F.col("text"), sample_texts(docs))["rejected"])
