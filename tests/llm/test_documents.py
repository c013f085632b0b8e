"""Operators on documents against plain versions of what they compute. All texts are made up."""

import base64
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken

import corpus_pipeline
from marksync.llm import language, likelihood, mixing, near_duplicates, packing, passages, repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size int, _rank string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Random words in two made-up languages, copies with and without edits, a passage that several
    documents share, and odd rows."""
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "eit", "bro", "zwi"]}
    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    shared = text("aa", 70)
    out = []
    for i in range(60):
        lang = "aa" if i % 3 else "bb"
        out.append((i, text(lang, rng.randint(30, 300)), lang, f"s{i % 4}"))
    for i in range(60, 75):
        own = out[i - 60][1].split(" ")
        if i % 2:
            own[len(own) // 2] = "edited"
        out.append((i, " ".join(own), out[i - 60][2], "s1"))
    out += [(i, f"{text('aa', 40)} {shared}\n{text('aa', 30)}", "aa", None) for i in range(75, 80)]
    out += [(80, None, None, None), (81, "", "aa", "s0"), (82, " \n ", None, "s0"), (83, "Ka", "aa", "s1"), (84, "ka ka", None, "s2"),
            (85, "lo mi " * 400, "aa", "s3"), (86, "12 % 34", None, "s3"), (87, "x" * 3000, None, "s3")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 7, "extra") for r in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repetition(docs, rows, empty):
    found = {r.doc_id: r for r in repetition.repetition(docs).collect()}
    for i, text, *_ in rows:
        own = WORD.findall(text or "")
        places = defaultdict(list)
        for k in range(len(own) - 7):
            places[tuple(own[k:k + 8])].append(k)
        covered = {k + j for v in places.values() if len(v) > 1 for k in v for j in range(8)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(own), sum(map(len, own)), len(covered)), i
    assert found[85].longest_repeat == 798
    assert repetition.repetition(empty).count() == 0


def test_repetition_verdicts(spark, tmp_path):
    rng = random.Random(3)
    def fresh(n):
        return [f"w{rng.randrange(10**9)}{rng.choice(['', '', '#', '<|>'])}" for _ in range(n)]
    def repeating(n, size, times):
        own = fresh(size)
        return " ".join(w for part in range(times) for w in [*fresh(n), *own])
    texts = [None, "", " \n ", "one two", " ".join(fresh(19)), " ".join(fresh(20)), repeating(30, 10, 4), repeating(40, 10, 4), repeating(40, 8, 5),
             repeating(600, 50, 2), repeating(600, 51, 2), "a b\n\nc # d\na b\n a b\na b\n \n" + " ".join(fresh(30))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    verdicts = Counter()
    for row in repetition.filter_repetition(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        own, lines = WORD.findall(text), text.split("\n")
        runs = [(a, b) for a in range(len(own)) for b in range(a) if own[a] == own[b]]
        same = {(a, b): next((k for k in range(len(own) - a) if own[a + k] != own[b + k]), len(own) - a) for a, b in runs}
        longest = max((n for n in same.values() if n >= 8), default=0)
        covered = {at + k for pair, n in same.items() if n >= 8 for at in pair for k in range(n)}
        failed = len(own) < 20 or 100 * len(covered) > 30 * len(own)
        kept = not failed and len(covered) <= 0.2 * len(own) and longest <= 50
        again = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
        assert (row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.longest_repeat, row.base_failed, row.kept) == (
            sum(text.count(c) for c in "#*$%&|<>"), again, len(covered), longest, failed, kept), row.doc_id
        verdicts[failed, kept] += 1
    assert verdicts == {(True, False): 5, (False, False): 2, (False, True): 5}


def test_language(docs, rows, empty):
    found = {r.doc_id: r for r in docs.select("doc_id", language.language_of(docs["text"], language.sample_texts(docs)).alias("f")).select("doc_id", "f.*").collect()}
    labelled = [(i, lang) for i, text, lang, _ in rows if lang and len(text or "") > 100]
    assert sum(found[i].lang == lang for i, lang in labelled) >= 0.97 * len(labelled)
    assert all(found[i].lang == "und" and found[i].rejected and found[i].score == 0 for i in (80, 81, 82, 86))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.sample_texts(empty) == {} and language.keep_identified(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        own = words(text)
        sets[i] = {tuple(own[k:k + 5]) for k in range(len(own) - 4)} or ({tuple(own)} if own else set())

    def components(min_percent):
        least = {i: i for i in sets}
        changed = True
        while changed:
            changed = False
            for a in sets:
                for b in sets:
                    if sets[a] and 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b]) and least[a] > least[b]:
                        least[a], changed = least[b], True
        return least

    least = components(85)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in sets}
    kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(docs.union(docs)).collect()]
    assert sorted(kept) == sorted(set(components(80).values()))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_copies_with_four_fifths_in_common_are_dropped(spark):
    own = [f"w{i}" for i in range(58)]
    edited = [*own[:29], "edited", *own[30:]]  # 49 of 59 shingles in common: 0.83
    docs = spark.createDataFrame([(1, " ".join(own)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()] == [1]
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {1, 2}


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_shingle_sets_are_shuffled_once(spark, monkeypatch, broadcast_rows):
    """Also if a family has several blocks, and rows the same id or none. The texts are made up."""
    own, plans, components = [f"w{i}" for i in range(80)], [], near_duplicates.components
    rows = [(i, " ".join([*own, f"end{i}"])) for i in (*range(1, 10), 3)] + [(3, " ".join(own)), (None, " ".join(own)), (20, "other words"), (21, None)]

    def watched(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components(links)

    monkeypatch.setattr(near_duplicates, "components", watched)
    monkeypatch.setattr(near_duplicates, "FAMILY_BLOCK", 2)
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROWS", broadcast_rows)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter((i, 1 if i and i < 10 else i) for i, _ in rows)
    assert plans[-1].split("MapInArrow shingle_sets")[0].count("Exchange") == 1


def test_repeated_passages(docs, rows, empty):
    first, repeated = {}, defaultdict(set)
    for i, text, *_ in rows:
        own = WORD.findall(text or "")
        for k in range(len(own) - 49):
            if first.setdefault(tuple(own[k:k + 50]), (i, k)) != (i, k):
                repeated[i].update(range(k, k + 50))
    found = defaultdict(set)
    for r in passages.repeated_passages(docs).collect():
        found[r.doc_id].update(range(r.first_word, r.end_word))
    assert found == repeated
    left = {r.doc_id: r.text for r in passages.cut_repeated_passages(docs).collect()}
    assert all(left[i] == text for i, text, *_ in rows if i not in repeated)
    assert passages.cut_repeated_passages(empty).count() == 0


def test_passages_shared_only_with_later_copies(spark):
    """The first document has the beginning of each passage, too short to count; the others have all of it."""
    rng = random.Random(3)
    texts = [[], [], []]
    expected = set()
    for _ in range(60):
        shared = [f"w{rng.randrange(10**6)}" for _ in range(52)]
        for i, n in enumerate((45, 52, 52)):
            texts[i] += [f"own{i}x{rng.randrange(10**6)}" for _ in range(20)] + shared[:n]
        expected.add((3, len(texts[2]) - 52, len(texts[2]), 2))
    docs = spark.createDataFrame([(i + 1, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {tuple(r)[:4] for r in passages.repeated_passages(docs).collect()} == expected


def test_passages_in_many_texts_across_batches(spark):
    """Passages that very many texts share, with other words around them, where sorted neighbours often
    stand in different batches."""
    rng = random.Random(8)
    common = [[f"c{k}w{i}" for i in range(60)] for k in range(2)]
    common[1][10:50] = common[0][10:50]  # alike in the middle only
    texts = []
    for i in range(150):
        own = [f"t{i}x{j}" for j in range(30)]
        start, end = rng.randrange(8), rng.randrange(52, 61)
        texts.append(own[:15] + common[i % 2][start:end] + own[15:])
    first, repeated = {}, defaultdict(set)
    for i, own in enumerate(texts):
        for k in range(len(own) - 49):
            if first.setdefault(tuple(own[k:k + 50]), i) != i:
                repeated[i].update(range(k, k + 50))
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(texts)], "doc_id long, text string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = {r.doc_id: set(range(r.first_word, r.end_word)) for r in passages.repeated_passages(docs).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == repeated


def test_passages_of_different_texts_with_one_id(spark):
    shared = " ".join(f"w{i}" for i in range(55))
    rows = [(1, f"{shared} one", 5), (2, "short", 6), (2, f"before {shared}", 7), (2, f"before {shared}", 8), (None, shared, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _spans int")
    left = sorted(map(tuple, passages.cut_repeated_passages(docs).collect()), key=lambda r: r[2])
    assert left == [(1, f"{shared} one", 5), (2, "short", 6), (2, "before ", 7), (2, "before ", 8), (None, shared, 9)]


def test_columns_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5), (2, "c d", "x", 6)], "doc_id long, text string, source string, _turn int")
    for left in (near_duplicates.drop_near_duplicates(docs), mixing.mix(docs)):
        assert sorted({tuple(r) for r in left.collect()}) == [(1, "a b", "x", 5), (2, "c d", "x", 6)]


def test_packing(docs, rows, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    encoding = packing.read_encoding(file)
    found = packing.pack_texts(docs, file).collect()
    ids = {i: [*encoding.encode_ordinary(text or ""), 0] for i, text, *_ in rows}
    taken, length = defaultdict(list), Counter()
    for r in found:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(b"".join(t.to_bytes(4, "little") for t in own)) == r.ids_crc32
        taken[r.sequence_id].append((r.offset, r.length))
        length[r.doc_id] += r.length
    assert length == {i: len(v) for i, v in ids.items()}
    for parts in taken.values():
        ends = [0]
        for offset, size in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + size)
        assert ends[-1] <= packing.MAX_TOKENS
    assert len(taken) <= math.ceil(sum(length.values()) / packing.MAX_TOKENS) + 1
    assert packing.pack_texts(empty, file).count() == 0


def test_mixing(docs, rows, empty):
    found = mixing.schedule(docs.select("doc_id", "source", mixing.word_count())).collect()
    sizes = Counter()
    for i, text, _, source in rows:
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights, targets = {s: k % 3 + 1 for k, s in enumerate(order)}, {}
    left, open_sources = sum(sizes.values()), set(order)
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * level > 3 * sizes[s]}
        for s in full or open_sources:
            targets[s] = 3 * sizes[s] if full else weights[s] * level
            left -= targets[s]
        open_sources -= full or open_sources
    taken = Counter()
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and len(r.finish) <= 3
        taken[r.source] += r.size * len(r.finish)
    assert all(abs(taken[s] - targets[s]) <= max(r.size for r in found if r.source == s) for s in order)
    laps = sorted((time, r.size) for r in found for time in r.finish)
    assert abs(sum(size for _, size in laps) - sum(sizes.values())) <= max(r.size for r in found) / 2
    for time, _ in laps[::20]:  # at any time, sources have sent equal shares of their targets
        for s in order:
            sent = sum(r.size for r in found if r.source == s for t in r.finish if t <= time)
            assert abs(sent - time * targets[s]) <= max(r.size for r in found if r.source == s)
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == sum(len(r.finish) for r in found)
    assert {r["size"] for r in mixed} == {7}  # a column of the table's own
    assert mixing.mix(empty).count() == 0


def test_likelihood(docs, rows, empty):
    found = {r.doc_id: r for r in likelihood.likelihood(docs, docs["doc_id"] % 7 == 2).collect()}
    tokens = {i: [*words(text), None] for i, text, *_ in rows}
    counts = Counter(w for i, own in tokens.items() if i % 7 != 2 for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert found[i].base_score == pytest.approx(base) and -math.inf < found[i].score < 0
    assert likelihood.likelihood(empty, empty["doc_id"] == 1).count() == 0


def cuts(word, pieces):
    """All ways to cut a word into pieces."""
    return [[]] if not word else [[p, *rest] for p in pieces if word.startswith(p) for rest in cuts(word[len(p):], pieces)]


def test_likelihood_adds_up_all_cuts(spark, tmp_path):
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b" ab", b"ba", b"bab", b" aba"]
    file = tmp_path / "pieces"
    file.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    texts = {1: "ab abab ab", 2: "Baba é", 3: None, 4: "abba aba", 5: "ab abab new", 6: "ab"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in likelihood.likelihood(table, table["doc_id"] >= 5, str(file), rounds=2).collect()}

    learnt = Counter(f" {w}".encode() for i, text in texts.items() if i < 5 for w in words(text))
    encoding = tiktoken.Encoding("own", pat_str=likelihood.SPLIT, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    uses = Counter()
    for word, n in learnt.items():
        for i in encoding.encode_ordinary(word.decode()):
            uses[pieces[i]] += n
    for _ in range(3):
        total = sum(uses.values()) + 4 + likelihood.SMOOTHING * (len(pieces) + 1)
        chance = {p: (uses[p] + likelihood.SMOOTHING) / total for p in pieces}
        weights = {w: [(math.prod(chance[p] for p in cut), cut) for cut in cuts(w, pieces)]
                   for w in {*learnt, *(f" {w}".encode() for text in texts.values() for w in words(text))}}
        uses = Counter()
        for word, n in learnt.items():
            for weight, cut in weights[word]:
                for p in cut:
                    uses[p] += n * weight / sum(w for w, _ in weights[word])
    for i, text in texts.items():
        own = [sum(weight for weight, _ in weights[f" {w}".encode()]) for w in words(text)]
        assert found[i] == pytest.approx(sum(map(math.log10, [*own, (4 + likelihood.SMOOTHING) / total])))


def test_pipeline(spark, docs, empty):
    for table in (docs, empty):
        for name, stage in corpus_pipeline.STAGES:
            before = table
            table = corpus_pipeline.stored(stage(spark, table, ""), name)
            assert name == "packing" or table.columns == before.columns
