"""Encoding, alignment and ranked search against plain versions. All texts are made up."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marksync.llm import alignment, ranking, word_pieces
from marksync.session import new_run_dir

TERM = re.compile(ranking.TERM)
TEXTS = [
    "Don't stop  the MUSIC, it's 2024!", "", None, " ", "日本語 テスト 𝔘𝔫𝔦 é́ x", "a\x1cb c　d\x85e   f", "ΑΣ ς İI",
    "<|endoftext|>x<|startoftext|> </s> <0x0A>", "tab\t\t end ", "▁ a▁b", "a" * 3000 + " " * 60 + "b", "👩‍👩‍👧 ok 👍🏽!", "\x00 a\x00b\r\n y", "the the the cat",
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "again  3", "x"), (3, "again  3", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, links string")


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_encoding_equals_the_library(spark, made_up, small_dir):
    library = Tokenizer.from_file(vocabulary(word_pieces.VOCABULARY_FILE))
    for docs in (made_up, documents(spark, small_dir)):
        expected = Counter()
        for row in docs.collect():
            ids = library.encode(row.text or "", add_special_tokens=False).ids
            expected[row.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))] += 1
        assert Counter(map(tuple, word_pieces.encode_texts(docs).collect())) == expected
    assert word_pieces.encode_texts(made_up.limit(0)).count() == 0


def test_words_of_few_letters_and_every_piece():
    file = vocabulary(word_pieces.VOCABULARY_FILE)
    model, own = Tokenizer.from_file(file).model, word_pieces.Vocabulary(file)
    draw = random.Random(7)
    words = {piece.removesuffix(own.word_end) or piece for piece in own.ids}
    for letters in ("a", "ha", "abno", "!?.", "Ãł¤Ģ"):
        words |= {"".join(draw.choices(letters, k=draw.randint(1, 24))) for _ in range(5000)}
    encoded = own.encode(words)
    assert all(encoded[word] == [token.id for token in model.tokenize(word)] for word in words)


def plain_alignment(texts):
    """Whole texts, token by token, with the lengths of the tokens' bytes alone."""
    both = alignment.Tokenizers(vocabulary(alignment.BYTE_FILE), vocabulary(alignment.PIECE_FILE))
    rows, counts = [], Counter()
    for text in texts:
        a = both.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        if not text or any(b"".join(map(pieces.__getitem__, ids)) != f" {text}".encode() for pieces, ids in ((both.bytes_a, a), (both.bytes_b, b))):
            rows.append((0, 0, 0, "", []))
            continue
        ends = []
        for pieces, ids in ((both.bytes_a, a), (both.bytes_b, b)):
            at, found = 0, {}
            for i, token in enumerate(ids, 1):
                at += len(pieces[token])
                found[at] = i
            ends.append(found)
        groups, links, x, y = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append("|".join(",".join(map(str, part)) for part in (a[x:ends[0][end]], b[y:ends[1][end]])))
            x, y = ends[0][end], ends[1][end]
            links.append((a[x - 1], b[y - 1]))
        counts.update(links)
        rows.append((len(a), len(b), len(groups), sha(";".join(groups)), links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, n, len(links), digest, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for n_a, n_b, n, digest, links in rows]


def test_alignment_equals_the_plain_one(spark, made_up, small_dir):
    for docs in (made_up, documents(spark, small_dir)):
        rows = docs.collect()
        expected = Counter((row.doc_id, *found) for row, found in zip(rows, plain_alignment([row.text for row in rows]), strict=True))
        assert Counter(map(tuple, alignment.align_texts(docs)[0].collect())) == expected
    assert alignment.align_texts(made_up.limit(0))[0].count() == 0


def test_aligned_documents_stay_where_they_are(made_up):
    plan = alignment.align_texts(made_up)[0]._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan


def plain_ranking(docs, queries, k):
    lower = str.maketrans(ranking.UPPER, ranking.LOWER)

    def terms(text):
        return TERM.findall((text or "").translate(lower))

    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None and terms(text)]
    total, df = sum(c.total() for _, c in held), Counter(term for _, c in held for term in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in wanted.items():
        scores = []
        for doc_id, counts in held:
            length = 50 + 50 * counts.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 20 * length))
                        for w in words & counts.keys())
            if score:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return Counter(rows)


def test_ranking_equals_scoring_every_document(spark, made_up, mid_dir):
    texts = documents(spark, mid_dir).select("doc_id", "text")
    items = spark.read.parquet(f"{mid_dir}/benchmark.parquet")
    own = spark.createDataFrame([(1, "THE cat, 日本語"), (2, None), (3, "unheard-of"), (4, "again again"), (4, "x"), (None, "cat"), (1, "THE cat, 日本語")], items.schema)
    for docs, queries, k in ((texts, items, 5), (made_up.select("doc_id", "text"), own, 50)):
        path = new_run_dir(spark, "index")
        ranking.index(docs.repartition(2), shard_bytes=1_000_000).write.parquet(path)
        found = ranking.search(spark.read.parquet(path), queries, k)
        assert Counter(map(tuple, found.collect())) == plain_ranking(docs.collect(), queries.collect(), k)
    for empty in (made_up.limit(0), made_up.filter("text is null")):
        assert ranking.search(ranking.index(empty), own).count() == 0


def test_bounds_spare_most_blocks():
    """A frequent term with little weight is read only where the rare one leaves candidates."""
    n_docs = 40_000
    lengths = ranking.Lengths(np.full(n_docs, 10), n_docs, 10 * n_docs)
    lists = []
    for weight, docs in ((10, range(n_docs)), (9000, range(0, n_docs, 400))):
        at = np.array(docs)
        first = np.arange(0, len(at), ranking.BLOCK)
        last = np.append(first[1:], len(at)) - 1
        gaps = np.diff(at, prepend=0)
        gaps[first] = at[first]
        data, stops = ranking.as_numbers(np.stack([gaps, np.ones_like(gaps)], axis=1).ravel())
        blocks = np.stack([at[last], np.ones_like(last), np.full_like(last, 10), stops[2 * last + 1]], axis=1)
        lists.append(ranking.Postings(weight, blocks.astype("int32").tobytes(), data.tobytes(), lengths))
    best, _ = ranking.best_documents(lists, n_docs, 10)
    assert best.tolist() == list(range(0, 4000, 400))
    assert len(lists[0].read) < len(lists[0].blocks) / 4
