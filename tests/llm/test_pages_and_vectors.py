"""Web pages and vectors. All pages are made up."""

import base64
import hashlib
import io

import numpy as np
from pyspark.sql import functions as F

from marksync.llm import archives, main_text, neighbours
from marksync.session import new_run_dir


def test_archives_round_trip(spark, tmp_path):
    long_page = "é" * 1_700_000
    rows = [(1, "http://a/1", "<p>x</p>"), (2, "http://a/2 b", "<p>x</p>"), (3, None, None), (4, "http://a/4", ""), (5, "u", long_page),
            (6, "u", "WARC/1.1\r\n\r\nin the text\r\n\r\n"), (None, "u", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    chunks = archives.read_archives(archives.write_archives(pages, new_run_dir(spark, "warc"))).collect()
    ends = {r.page_id: r for r in chunks if r.last}
    assert len(ends) == len(rows)
    for i, _, text in rows:
        data = (text or "").encode()
        assert ends[i].payload_bytes == len(data)
        assert ends[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if ends[i].record_type == "response":
            assert b"".join(bytes(r.data) for r in sorted(chunks, key=lambda r: r.chunk) if r.page_id == i) == data
    assert {i: r.refers_to for i, r in ends.items() if r.record_type == "revisit"} == {1: 2, 3: 4}
    assert sum(r.page_id == 5 for r in chunks) == 4
    none = spark.createDataFrame([], pages.schema)
    assert archives.read_archives(archives.write_archives(none, new_run_dir(spark, "warc"))).count() == 0


def test_other_record_types_are_passed_over():
    info = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    page = b"".join(archives.record(7, "http://a/", b"text", None, archives.DATE))
    assert [r["page_id"] for r in archives.chunks_of(io.BytesIO(info + page))] == [7]


def test_large_payloads_are_written_in_slices():
    payload = bytes(range(256)) * 20_000
    pieces = list(archives.record(7, "http://a/", memoryview(payload), None, archives.DATE))
    assert max(map(len, pieces)) <= archives.CHUNK_BYTES
    assert b"".join(r["data"] for r in archives.chunks_of(io.BytesIO(b"".join(pieces)))) == payload


def test_main_text(spark):
    article = "<html><head><title>t</title></head><body><nav>menu</nav><article><h1>Head &amp; more</h1><p>One<br>two <b>th</b>ree</p><div class='ad'>buy</div><section id=comments><p>me too</p></section></article><footer>f</footer></body></html>"
    plain = "<div>Site name</div><p>{}</p><div>All rights</div>"
    rows = [(1, "http://a/x/1", article), (2, "http://b/x/1", plain.format("first story")), (3, "http://b/x/2", plain.format("second story")),
            (4, None, None), (5, "http://c/", ""), (6, "http://b/x/3", "<p>cut <"), (7, "http://a/x/2", "<script>if (a<b) '</p>'</script>text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert found[1] == "Head & more\nOne two three"
    assert found[4] == found[5] == "" and found[7] == "text"
    lines = [{"host": "b", "path": f"/x/{i}", "lines": main_text.page_lines(h)[0], "trusted": main_text.page_lines(h)[1]} for i, _, h in rows[1:3]]
    assert main_text.main_text(lines[0], (None, lines[1])) == "first story"
    assert main_text.extract(spark.createDataFrame([], pages.schema)).count() == 0


def test_unwanted_elements_around_the_article():
    def text(page):
        return main_text.page_lines(page)[0]

    assert text('<div class="content-sidebar-wrap"><main>story</main><div class="sidebar">links</div></div>') == ["story"]
    assert text('<body><form id="aspnetForm"><div class="menu">menu</div><div><article>story</article></div></form>') == ["story"]
    assert text('<form><p>story</p><main><div class="has-widget"><article>more</article></div></main></form>') == ["story", "more"]
    assert text('<article class="post has-sidebar">story</article><div class="sidebar"><article>teaser</article></div>') == ["story"]
    assert text('<p>story</p><aside><article>teaser</article></aside><div id="comments"><article>me too</article></div>') == ["story"]
    assert text('<article>story<article class="comment">me too</article></article>') == ["story"]


def test_story_beside_article_elements():
    pages = [f"<div>Site name</div><div>{story} story</div><article>{story} teaser</article><article>same teaser</article>" for story in ("first", "second")]
    one, other = ({"host": "a", "path": f"/{i}", "lines": lines, "trusted": trusted} for i, (lines, trusted) in enumerate(map(main_text.page_lines, pages)))
    assert main_text.main_text(one, (None, other)) == "first story\nfirst teaser\nsame teaser"


def test_copies_are_compared_with_the_nearest_other_page(spark):
    plain = "<div>Site name</div><p>{}</p><div>All rights</div>"
    rows = [(i, f"http://a/x/{i // 2}", plain.format("first story" if i < 20 else "second story")) for i in range(30)]
    pages = spark.createDataFrame([*rows, (30, "http://b/", plain.format("alone"))], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert found == {i: "first story" if i < 20 else "second story" for i in range(30)} | {30: "Site name\nalone\nAll rights"}


def test_shared_lines_are_a_longest_common_subsequence():
    assert len(main_text.shared_lines("abcbdab", "bdcaba")) == 4
    assert main_text.shared_lines("aab", "ab") in ({0, 2}, {1, 2}) and main_text.shared_lines("", "a") == set()


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)).astype("float32")
    vectors[100:140] = vectors[0]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (None, rows[3][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        best = np.lexsort((np.arange(600), -scores.round(12)))[:5].tolist()
        mine = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        assert len(mine) == 5
        hits += len(set(best) & set(mine))
        if q in (0, 100):
            assert mine == best
    assert hits >= 0.9 * 60 and {r.query_id for r in found} == set(range(0, 600, 50))
    assert neighbours.nearest(spark.createDataFrame([], table.schema), F.col("vec_id") == 0).count() == 0
