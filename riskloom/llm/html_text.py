"""Main text of web pages by comparing pages with similar URLs.

Pages of one host share their menus, notices and other furniture, and the page
with the nearest path shares the most.  Pages are sorted by host and path, each is
aligned with its neighbour by a longest common subsequence of lines, and the
lines that both have are deleted.  Where the markup itself says what a line is, it decides:
text in an article stays even if another page repeats it (copied articles,
licence lines), and menus, adverts or comments go even if no other page has them.
An element that is furniture only by its name, or as a form, is none if the page's main text lies in it.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import slices
from riskloom.llm.url_filter import url_host, url_path

FURNITURE, PLAIN, ARTICLE = range(3)
_ORDER = ("host", "path", "page_id")
_START = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][^\s/>]*)|[!?/])")
_QUOTED = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
#: Elements whose content is no text of the page.
_SILENT = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in "script style template noscript textarea title svg iframe".split()}
#: Elements that begin and end a block of text.
_BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split())
#: Of these, the ones that can hold a part of a page with a role of its own.
_PARTS = set("article aside body dialog div dl fieldset figure footer form header main menu nav ol search section select table ul button".split())
_FURNITURE_TAGS = set("aside button dialog footer form menu nav search select".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_FURNITURE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|sidebar|nav|navbar|navigation|menu|breadcrumbs?|footer|masthead|contentinfo|complementary|comments?|disqus|repl(?:y|ies)|share|social|related|newsletter|subscribe|login|search)(?=$|[\s_-])", re.I)


class _Part(NamedTuple):
    """An open element: the role of its text, the elements around it that may be wrappers, and whether an article is among them.

    The wrappers are a chain: place of the innermost, place of the outermost, and the chain outside the innermost.
    """

    tag: str
    role: int
    doubtful: tuple | None  # None in what is furniture by its tag
    in_article: bool


def _open(tag: str, attributes: str, place: int, outer: _Part, wrappers: set[int]) -> _Part:
    """What the text of an element is, given what surrounds it."""
    article = tag in ("article", "main")
    doubtful, in_article = outer.doubtful, outer.in_article or article
    if (tag in _FURNITURE_TAGS and tag != "form") or (tag == "header" and not outer.in_article):
        return _Part(tag, FURNITURE, None, in_article)
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)) if attributes else ""
    if place not in wrappers and (tag == "form" or (names and tag != "body" and _FURNITURE_NAMES.search(names))):
        if doubtful is not None:
            doubtful = None if outer.in_article else (place, doubtful[1] if doubtful else place, doubtful)
        return _Part(tag, FURNITURE, doubtful, in_article)
    return _Part(tag, ARTICLE if article and outer.role != FURNITURE else outer.role, doubtful, in_article)


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Tags of a page in order: start, end, whether it closes, name and attributes.

    Comments and silent elements come whole and without a name.  Every part of the page is read a fixed number of times, however
    broken it is: a last tag without an end is text, and after a quotation mark without its
    partner, quotation marks no longer protect the end of a tag.
    """
    at, quotes = 0, True
    while m := _START.search(page, at):
        start, after = m.start(), m.end()
        if m[1]:
            end = page.find("-->", after)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, False, "", ""
            continue
        end = page.find(">", after)
        if end < 0:
            return
        if m[3] and quotes and (page.find('"', after, end) >= 0 or page.find("'", after, end) >= 0):
            closed = _QUOTED.match(page, after)
            quotes = closed is not None
            end = closed.end() - 1 if closed else end
        at, name, attributes = end + 1, (m[3] or "").lower(), page[after:end]
        if name in _SILENT and not m[2] and not attributes.endswith("/"):
            closed = _SILENT[name].search(page, at)
            at, name = closed.end() if closed else len(page), ""
        yield start, at, bool(m[2]), name, attributes


def lines_of(page: str | None) -> list[tuple[int, str]]:
    """Blocks of text of a page in order, each with its role; white space is one space, character references are decoded."""
    lines, wrappers = _parse(page or "", set())
    return _parse(page or "", wrappers)[0] if wrappers else lines


def _parse(page: str, wrappers: set[int]) -> tuple[list[tuple[int, str]], set[int]]:
    """Lines with their roles, and the places of elements that look like furniture but hold the main text.

    The main text is in the ``main`` element, or else in the article with the first heading of an article; on a page
    that has text only in such elements, in the one with most of it.
    """
    out: list[tuple[int, str]] = []
    open_parts, held, at = [_Part("", PLAIN, (), False)], [], 0
    main = titled = None
    sizes: Counter[int] = Counter()
    counts: Counter[str] = Counter()  # open elements by name

    def close() -> None:
        if line := " ".join(html.unescape("".join(held)).split()):
            out.append((open_parts[-1].role, line))
            if open_parts[-1].doubtful:
                sizes[open_parts[-1].doubtful[1]] += len(line)
        held.clear()

    for start, end, closes, tag, attributes in _tags(page):
        held.append(page[at:start])
        at = end
        if tag == "br":
            held.append(" ")
        if tag not in _BLOCKS and tag not in _PARTS:
            continue
        close()
        if tag == "h1" and not closes and titled is None and open_parts[-1].in_article:
            titled = open_parts[-1].doubtful
        if tag not in _PARTS or attributes.endswith("/"):
            continue
        if not closes:
            open_parts.append(_open(tag, attributes, start, open_parts[-1], wrappers))
            if tag == "main" and main is None:
                main = open_parts[-1].doubtful
            counts[tag] += 1
        elif counts[tag]:
            while (popped := open_parts.pop().tag) != tag:
                counts[popped] -= 1
            counts[tag] -= 1
    held.append(page[at:])
    close()
    found, chain = set(), main if main is not None else titled
    while chain:
        found.add(chain[0])
        chain = chain[2]
    if not found and sizes and all(role == FURNITURE for role, _ in out):
        found = {sizes.most_common(1)[0][0]}
    return out, found


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of two lists of lines."""
    start, end_a, end_b = 0, len(a), len(b)
    while start < min(end_a, end_b) and a[start] == b[start]:
        start += 1
    while start < min(end_a, end_b) and a[end_a - 1] == b[end_b - 1]:
        end_a, end_b = end_a - 1, end_b - 1
    where = defaultdict(list)
    for j in range(end_b - 1, start - 1, -1):  # from the end, so that one line of ``a`` takes one place at most
        where[b[j]].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i in range(start, end_a):
        for j in where.get(a[i], ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = {*range(start), *range(end_a, len(a))}, chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(lines: list[tuple[int, str]], neighbour: list[tuple[int, str]] | None) -> tuple[str, int]:
    """Text of a page without furniture, and how many of its lines its neighbour shares.

    Text in an article stays, and so do the other lines that the neighbour lacks; all of them, if the neighbour is a copy.
    """
    shared = common_lines([t for _, t in lines], [t for _, t in neighbour]) if neighbour else set()
    own = [(i, role, t) for i, (role, t) in enumerate(lines) if role != FURNITURE]
    copy = all(i in shared for i, _, _ in own)
    return "\n".join(t for i, role, t in own if copy or role == ARTICLE or i not in shared), len(shared)


def _with_neighbours(pages: DataFrame) -> DataFrame:
    """Pages sorted by host, path and id in parts of about equal size.

    Each ``part`` also has the pages next to it on either side, with ``guest`` set, so that
    a page meets the same neighbours however the pages are dealt out.
    """
    # The session's number, as Spark would join parts by the size of the keys, not of the pages.
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = pages.select("host", "path", "page_id").repartitionByRange(parts, *_ORDER).withColumn("part", F.spark_partition_id())
    key = F.struct(*_ORDER)
    # Two keys for every part of the table.
    ends = sorted(tuple(map(_comparable, r)) for r in keys.groupBy("part").agg(F.min(key).alias("first"), F.max(key).alias("last")).select("first", "last").collect())
    firsts, lasts = [e[0] for e in ends], [e[1] for e in ends]

    @F.arrow_udf("array<struct<part:int,guest:boolean>>")
    def places(host: pa.Array, path: pa.Array, page_id: pa.Array) -> pa.Array:
        out = []
        for own in map(_comparable, zip(host.to_pylist(), path.to_pylist(), page_id.to_pylist())):
            part = min(bisect_left(lasts, own), len(lasts) - 1)
            found = [{"part": part, "guest": False}]
            if own == lasts[part] and part + 1 < len(lasts):
                found.append({"part": part + 1, "guest": True})
            if own == firsts[part] and part:
                found.append({"part": part - 1, "guest": True})
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("part", pa.int32()), ("guest", pa.bool_())])))

    placed = pages.select("*", F.explode(places(*_ORDER)).alias("place")).select("*", "place.*").drop("place")
    return placed.repartitionById(max(1, len(ends)), "part").sortWithinPartitions("part", *_ORDER)


def _comparable(key) -> tuple:
    """A page's key in Spark's order: text by its bytes, null first."""
    host, path, page_id = key
    return host.encode(), path.encode(), page_id is not None, page_id or 0


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_shared``.

    The neighbour of a page is the one before it on its host in order of path and id; for the first
    of a host, the one after it.  A page alone on its host has none.  A
    null page has an empty text.  Null ids and URLs and repeated rows keep their rows.
    """

    def compare(batches):
        before = held = None

        def row(page, other):
            text, shared = main_text(page[3], other[3] if other and other[2] == page[2] else None)
            return page[0], page[1], text, len(text), shared

        for batch in slices(batches, "html"):
            rows = []
            for page_id, url, host, part, guest, page in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "host", "part", "guest", "html"))):
                now = (page_id, url, (part, host), lines_of(page), guest)
                if held and not held[4]:
                    rows.append(row(held, before if before and before[2] == held[2] else now))
                before, held = held, now
            yield _batch(rows)
        if held and not held[4]:
            yield _batch([row(held, before)])

    columns = [F.col("page_id").cast("long"), "url", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")]
    return _with_neighbours(pages.select(*columns)).mapInArrow(compare, "page_id long, url string, text string, n_chars long, n_shared long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], ["page_id", "url", "text", "n_chars", "n_shared"])
