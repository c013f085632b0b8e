"""The main text of web pages, by markup and by comparison with the nearest page.

A page is cut into lines, one for each block of text. Elements that never hold an article, and those
whose class or id names them as something else, are left out. What remains is compared with the page
of the same host whose URL path is nearest: both pages' lines are aligned by their longest common
subsequence, and lines that they share are the site's own and go. An element that the page itself
marks as its article is trusted: passages quoted on several pages stay there. Lines beside it are
compared like those of any other page, as some pages mark only their teasers as articles.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence, Set
from itertools import chain, groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.llm.components import stored
from marksync.llm.words import SLICE_BYTES, text_slices

#: Elements without article text.
LEFT_OUT = frozenset("head nav header footer aside form button select textarea fieldset dialog iframe object svg math canvas "
                     "audio video noscript template menu script style title".split())
#: Elements whose content is not markup.
RAW = r"script|style|title|textarea|noscript|template|iframe"
#: Elements that stand within a line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(["article", "main"])
#: Elements without article text that some pages put around everything.
WRAPPERS = frozenset(["form", "fieldset"])
#: Words of a class, id or role that mark an element as something other than the article.
NOT_ARTICLE = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar "
                        "navigation breadcrumb breadcrumbs header footer sidebar aside complementary notice notices cookie cookies "
                        "consent gdpr alert popup modal overlay comment comments reply replies respond discussion disqus related "
                        "recommended share sharing social newsletter subscribe subscription signup login search contentinfo "
                        "copyright disclaimer widget toolbar pagination pager".split())
#: Those of them that mark comments and adverts, which can be articles of their own.
BY_OTHERS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion comment comments reply replies "
                      "respond discussion disqus".split())
TEASERS = frozenset(["related", "recommended"])
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>",
                   re.IGNORECASE | re.DOTALL)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PLACE = "host string, path string, content long, page_id long"
LINES = f"{PLACE}, url string, lines array<string>, trusted array<boolean>, task int, guest boolean"
ENDS = f"{PLACE}, task int, end string"
TEXTS = "page_id long, url string, text string"


def unwanted(name: str, attributes: str) -> int:
    """0 for an element that can hold article text, 1 for one that does so only if the page's article
    element stands in it, and 2 for one whose article elements are comments, adverts or teasers."""
    if name in LEFT_OUT:
        return 1 if name in WRAPPERS else 2
    if name in ("html", "body", "main") or "=" not in attributes:
        return 0
    marks = " ".join(next(filter(None, m.groups()), "") for m in MARKS.finditer(attributes))
    found = {w.lower() for w in WORDS.findall(marks)}
    if name in MAIN:
        return 2 if found & BY_OTHERS else 0
    return 2 if found & (BY_OTHERS | TEASERS) else 1 if found & NOT_ARTICLE else 0


def page_lines(page: str) -> tuple[list[str], list[bool]]:
    """The page's lines of text, and whether each stands in an article element.

    An unwanted element is left out with all that it holds, unless that is the page's main element or,
    where every article element stands in unwanted ones, an article element in the fewest of them."""
    lines, trusted, articles = cut(page, frozenset())
    kept: set[int] = set()
    for name in ("main", "article"):
        around = [{at for at, _ in out} - kept for found, out in articles
                  if found == name and (name == "main" or all(at in kept or level == 1 for at, level in out))]
        fewest = min(map(len, around), default=0)
        kept.update(*(out for out in around if len(out) == fewest))
    return cut(page, kept)[:2] if kept else (lines, trusted)


def cut(page: str, kept: Set[int]) -> tuple[list[str], list[bool], list[tuple[str, tuple]]]:
    """The page's lines, whether each stands in an article element, and each article element's name
    with the unwanted elements around it: where they begin, and how unwanted they are. Elements that
    begin at ``kept`` are not left out."""
    lines: list[str] = []
    trusted: list[bool] = []
    articles: list[tuple[str, tuple]] = []
    parts: list[str] = []
    stack: list[tuple[str, tuple, bool]] = []  # open elements: name, unwanted ones around, in an article

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(text)
            trusted.append(bool(stack) and stack[-1][2])
        parts.clear()

    at = 0
    for token in TOKEN.finditer(page):
        out, main = stack[-1][1:] if stack else ((), False)
        if not out:
            parts.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_line()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()
                out, main = stack[-1][1:] if stack else ((), False)
            level = 0 if token.start() in kept else unwanted(name, token[4] or "")
            if level:
                out = (*out, (token.start(), level))
            elif name in MAIN:
                articles.append((name, out))
            stack.append((name, out, main or name in MAIN))
    if not (stack and stack[-1][1]):
        parts.append(page[at:])
    end_line()
    return lines, trusted, articles


def shared_lines(one: Sequence[str], other: Sequence[str]) -> set[int]:
    """Indices of the lines of ``one`` in a longest common subsequence with ``other``.

    Lines that match are visited in order; ``tails[k]`` is the least end in ``other`` of a common
    subsequence of k + 1 lines, as when looking for a longest increasing sequence."""
    places = defaultdict(list)
    for j, line in enumerate(other):
        places[line].append(j)
    tails: list[int] = []
    last: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(one):
        for j in reversed(places.get(line, ())):
            k = bisect_left(tails, j)
            chain = (i, last[k - 1] if k else None)
            if k == len(tails):
                tails.append(j)
                last.append(chain)
            else:
                tails[k], last[k] = j, chain
    shared, chain = set(), last[-1] if last else None
    while chain:
        shared.add(chain[0])
        chain = chain[1]
    return shared


class Place(NamedTuple):
    """A page's place in the order in which pages are compared; ``content`` is a hash of its lines."""

    host: str
    path: str
    content: int
    page_id: int | None

    def rank(self) -> tuple:
        return (*self[:3], self.page_id is not None, self.page_id or 0)

    def text(self) -> tuple[str, int]:
        return self.host, self.content


def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[Place], list[tuple[list[str], list[bool]]]]]:
    for batch in text_slices(batches, "html"):
        found = [page_lines(page or "") for page in batch.column("html").to_pylist()]
        contents = (int.from_bytes(hashlib.blake2b("\n".join(lines).encode(), digest_size=8).digest(), signed=True) for lines, _ in found)
        yield batch, list(map(Place, *(batch.column(c).to_pylist() for c in ("host", "path")), contents, batch.column("page_id").to_pylist())), found


def typed(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [()] * len(schema), schema, strict=True)], schema=schema)


PLACE_TYPES = [("host", pa.string()), ("path", pa.string()), ("content", pa.int64()), ("page_id", pa.int64())]


def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, found, _ in parsed(batches):
        yield typed(found, pa.schema(PLACE_TYPES))


def range_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last page of a task's range, and the nearest ones to them with another text."""
    ends: dict[str, Place] = {}
    for batch in batches:
        for page in map(Place, *(c.to_pylist() for c in batch.columns)):
            first, last = ends.setdefault("first", page), ends.get("last", page)
            if page.text() != first.text():
                ends.setdefault("second", page)
            if page.text() != last.text():
                ends["last but one"] = last
            ends["last"] = page
    task = TaskContext.get().partitionId()
    yield typed([(*page, task, end) for end, page in ends.items()], pa.schema([*PLACE_TYPES, ("task", pa.int32()), ("end", pa.string())]))


def guests_of(ranges: Sequence[dict[str, Place]]) -> dict[Place, list[int]]:
    """Pages that ranges need from others: the nearest one of the same host with another text, before
    the first page and after the last."""
    guests = defaultdict(list)
    for i, own in enumerate(ranges):
        for page, others, ends in ((own["first"], reversed(ranges[:i]), ("last", "last but one")), (own["last"], ranges[i + 1:], ("first", "second"))):
            beyond = (other[end] for other in others for end in ends if end in other)
            near = next((p for p in beyond if p.text() != page.text()), None)
            if near and near.host == page.host:
                guests[near].append(i)
    return dict(guests)


def main_text(page: dict, neighbours: Sequence[dict | None]) -> str:
    """The page's lines without those that it shares with the nearest of its neighbours."""
    near = [n for n in neighbours if n and n["host"] == page["host"] and n["lines"] != page["lines"]]
    shared: set[int] = set()
    if near and not all(page["trusted"]):
        closest = max(near, key=lambda n: len(commonprefix([n["path"], page["path"]])))
        shared = shared_lines(page["lines"], closest["lines"])
    return "\n".join(line for i, line in enumerate(page["lines"]) if page["trusted"][i] or i not in shared)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Consecutive pages of one host with the same lines, which are held once."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, run in groupby(rows, lambda page: (page["host"], page["content"])):
        pages = [next(run)]
        for page in run:
            same = page["trusted"] == pages[0]["trusted"]
            pages.append(page | {"lines": pages[0]["lines"], "trusted": pages[0]["trusted"] if same else page["trusted"]})
        yield pages


def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pages, each compared with the nearest ones before and after it that have another text."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
    before, pages = None, []
    done, size = [], 0
    for after in chain(runs(batches), [[]]):
        last, text = None, ""
        for page in pages:
            if last is None or (page["path"], page["trusted"]) != (last["path"], last["trusted"]):
                text = main_text(page, (before, after[0] if after else None))
            last = page
            if not page["guest"]:
                done.append((page["page_id"], page["url"], text))
                size += len(text) + 100
            if size > SLICE_BYTES:
                yield typed(done, schema)
                done, size = [], 0
        before, pages = last, after
    yield typed(done, schema)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a line is one space, and lines are joined
    by a line feed. A null or empty page has an empty text. Pages without a URL count as one host.
    Pages with the same lines are never compared with each other, but with the nearest other page. The
    result doesn't depend on the number of tasks: each gets the pages next to its range as guests.
    Pages are parsed twice, once to find the ranges: that takes less than storing lines.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1).alias("host"),
                         F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*://[^/?#]*)?([^?#]*)", 1).alias("path"), F.col("html").cast("string"))
    order = ["host", "path", "content", "page_id"]
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = stored(parts.mapInArrow(places, PLACE), "places")
    ranges: dict[int, dict[str, Place]] = defaultdict(dict)
    for row in known.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(range_ends, ENDS).collect():
        ranges[row["task"]][row["end"]] = Place(*row[:4])
    in_order = [ranges[task] for task in sorted(ranges)]
    starts, guests = [ends["first"].rank() for ends in in_order], guests_of(in_order)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*PLACE_TYPES, ("url", pa.string()), ("lines", pa.list_(pa.string())), ("trusted", pa.list_(pa.bool_())),
                            ("task", pa.int32()), ("guest", pa.bool_())])
        sent = set()
        for batch, found, texts in parsed(batches):
            rows = []
            for place, url, text in zip(found, batch.column("url").to_pylist(), texts, strict=True):
                rows.append((*place, url, *text, bisect_right(starts, place.rank()) - 1, False))
                if place in guests and place not in sent:
                    sent.add(place)
                    rows += [(*place, url, *text, task, True) for task in guests[place]]
            yield typed(rows, schema)

    dealt = parts.mapInArrow(deal, LINES).repartitionById(max(1, len(starts)), F.col("task"))
    return dealt.sortWithinPartitions(*order).mapInArrow(difference, TEXTS)


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
