"""Main text of web pages: structure first, then lines that the page with the nearest URL has too go."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from html import unescape
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from partnerkit.llm.url_filter import url_host, url_path

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
# Elements whose content is no text of the page.
RAW = {"script", "style", "template", "textarea", "title", "iframe", "noscript", "svg", "select", "button"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "head", "menu", "dialog"}
# Words in a class, id or role that mark what readers wrote.
READER_WORDS = {"comment", "comments", "disqus", "replies"}
# Words in a class, id or role that mark page furniture, unless the box holds the article: pages name their layout so, too.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
    "consent", "cookie", "cookies", "footer", "header", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "search", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
ARTICLE = {"article", "main"}
WHOLE_PAGE = {"html", "body", "main"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dt", "dd", "td", "th", "figcaption", "caption"}
BOXES = {"div", "section", "ul", "ol", "dl", "table", "figure", "body", "html", "details", "fieldset"}
BLOCKS = PROSE | BOXES | FURNITURE | ARTICLE | {"hr", "tr", "thead", "tbody", "address", "summary", "legend"}
VOID = {"hr"}


def page_lines(html: str) -> list[tuple[str, bool, int]]:
    """Text blocks of a page in order, each with whether it is page furniture, and its place.

    A block is the text between two block tags, references decoded and white space collapsed. The place is
    0 outside an article, 1 in one, and 2 in a paragraph, heading or the like of one. A box that only its class calls
    furniture is none if it holds an article or over half of the page's text.
    """
    lines: list[tuple[str, bool, tuple[int, ...], int]] = []
    boxes: list[tuple[str, bool, tuple[int, ...], bool]] = [("", False, (), False)]  # name, furniture, boxes by class, article
    by_class: list[int] = []  # letters in each box that its class calls furniture
    layout: set[int] = set()
    parts: list[str] = []
    prose, at = False, 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, furniture, inside, article = boxes[-1]
            lines.append((text, furniture, inside, 1 + prose if article else 0))
            for i in inside:
                by_class[i] += 0 if furniture else len(text)

    while match := TAG.search(html, at):
        parts.append(html[at:match.start()])
        at = match.end()
        closing, name, rest = match.groups()
        name = (name or "").lower()
        if name in RAW and not closing:
            if not rest.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            parts.append(" ")
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            flush()
            prose = name in PROSE and not closing
            if closing:
                depth = next((i for i in range(len(boxes) - 1, 0, -1) if boxes[i][0] == name), 0)
                del boxes[depth or len(boxes):]
                continue
            if name in PROSE and boxes[-1][0] == name:
                boxes.pop()  # its end tag was left out
            if name not in PROSE | VOID or HIDDEN.search(rest) or ATTRIBUTE.search(rest):
                _, furniture, inside, article = boxes[-1]
                words = {w for m in ATTRIBUTE.findall(rest) for w in re.split(r"[^a-z]+", "".join(m).lower())}
                furniture |= name in FURNITURE or bool(HIDDEN.search(rest))
                if name not in WHOLE_PAGE:
                    furniture |= bool(words & READER_WORDS)
                if name in ARTICLE and not furniture:
                    layout.update(inside)
                elif words & FURNITURE_WORDS and name not in WHOLE_PAGE:
                    inside = (*inside, len(by_class))
                    by_class.append(0)
                boxes.append((name, furniture, inside, article or name in ARTICLE))
    parts.append(html[at:])
    flush()
    half = sum(len(text) for text, furniture, _, _ in lines if not furniture) / 2
    layout.update(i for i, n in enumerate(by_class) if n > half)
    return [(text, furniture or not layout.issuperset(inside), place) for text, furniture, inside, place in lines]


def shared_lines(a: list[str], b: list[str]) -> list[bool]:
    """Which lines of ``a`` lie on a longest common subsequence with ``b``.

    Equal beginnings and ends and lines that the other page lacks are set aside; the rest is solved with one
    big number per line of ``b``, whose zero bits mark where the subsequence grows.
    """
    flags = [False] * len(a)
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    tail = next((i for i, (x, y) in enumerate(zip(a[head:][::-1], b[head:][::-1])) if x != y),
                min(len(a), len(b)) - head)
    for i in [*range(head), *range(len(a) - tail, len(a))]:
        flags[i] = True
    known_a, known_b = set(a[head:len(a) - tail]), set(b[head:len(b) - tail])
    left = [i for i in range(head, len(a) - tail) if a[i] in known_b]
    right = [y for y in b[head:len(b) - tail] if y in known_a]
    places: dict[str, int] = {}
    for bit, i in enumerate(left):
        places[a[i]] = places.get(a[i], 0) | 1 << bit
    full = (1 << len(left)) - 1
    row, rows = full, []
    for y in right:
        grown = row & places[y]
        row = ((row + grown) | (row - grown)) & full
        rows.append(row)
    i, j = len(left) - 1, len(right) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            flags[left[i]] = True
            i, j = i - 1, j - 1
    return flags


def main_text(lines: list[tuple[str, bool, int]], neighbours: list[list[tuple[str, bool, int]]]) -> tuple[str, int]:
    """Blocks of the article joined by blank lines, and how many lines the nearest other page shares.

    Furniture goes. If the page marks an article, so does all outside it. Of the rest, shared lines go,
    except for prose that the page itself puts in its article: two copies of an article stay whole. A
    neighbour with the same lines throughout is a copy of the page and tells nothing, so the next one counts.
    """
    texts = [t for t, _, _ in lines]
    shared = [False] * len(lines)
    for other in neighbours:
        if (theirs := [t for t, _, _ in other]) != texts:
            shared = shared_lines(texts, theirs)
            break
    marked = any(a and not f for _, f, a in lines)
    kept = [t for (t, f, a), s in zip(lines, shared) if not f and (a or not marked) and (a == 2 or not s)]
    return "\n\n".join(kept), sum(shared)


@dataclass
class Page:
    """A page on its way through a sorted partition; its lines are found when they are needed."""

    id: object
    url: str | None
    html: str
    host: str
    path: str

    @cached_property
    def lines(self) -> list[tuple[str, bool, int]]:
        return page_lines(self.html)

    def solve(self, before: Page | None, after: Page | None) -> tuple:
        """Id, URL, text, its length, and the number of lines shared with the nearer page of the host."""
        near = [x for x in (before, after) if x and x.host == self.host]
        near.sort(key=lambda x: -len(commonprefix([x.path, self.path])))
        text, n = main_text(self.lines, [x.lines for x in near])
        return self.id, self.url, text, len(text), n


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one at a time, and None at the end."""
    for batch in batches:
        for i in range(len(batch)):
            yield tuple(c[i].as_py() for c in batch.columns)
    yield None


def extract_text(df: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id_col``, ``url_col``, text (empty if none), n_chars and n_shared_lines.

    Pages are sorted by host and path, and each is compared with the nearer of its neighbours on the host, the
    one whose path has the longer common start. The few pages at the ends of the sorted partitions meet their
    neighbours in one more task, so the result does not depend on the partitions. A null page is empty;
    pages without a URL are neighbours of each other. Repeated rows stay; other columns are ignored.
    """
    # A fixed number of partitions, so that both uses below read the same ones.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = (df.select(F.col(id_col), F.col(url_col), F.coalesce(F.col(html_col), F.lit("")).alias("_html"),
                       url_host(F.col(url_col)).alias("_host"), url_path(F.col(url_col)).alias("_path"))
             .repartitionByRange(parts, "_host", "_path", id_col).sortWithinPartitions("_host", "_path", id_col))
    schema = StructType([df.schema[id_col], df.schema[url_col], StructField("text", StringType()),
                         StructField("n_chars", LongType()), StructField("n_shared_lines", LongType())])
    types = [to_arrow_type(f.dataType) for f in schema]
    # An end page with its neighbour inside the partition, if any: before it (-1) or after it (1).
    ends = StructType([*pages.schema.fields, StructField("_side", LongType()), StructField("_inner_html", StringType()),
                       StructField("_inner_host", StringType()), StructField("_inner_path", StringType())])
    end_types = [to_arrow_type(f.dataType) for f in ends]

    def in_batches(rows: Iterator[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
        while part := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)

    def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved() -> Iterator[tuple]:
            before = page = None
            for row in read_pages(batches):
                after = row and Page(*row)
                if before and page and after:
                    yield page.solve(before, after)
                before, page = page, after
        return in_batches(solved(), types, schema.names)

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            before = page = None
            for after in read_pages(batches):
                if page and not (before and after):
                    side, near = (-1, before) if before else (1, after) if after else (0, None)
                    yield *page, side, *(near[2:] if near else (None, None, None))
                before, page = page, after
        return in_batches(found(), end_types, ends.names)

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved() -> Iterator[tuple]:
            before = page = side = near = None
            for row in read_pages(batches):
                after = row and Page(*row[:5])
                if page:
                    yield page.solve(near if side < 0 else before, near if side > 0 else after)
                before, page = page, after
                if row:
                    side, near = row[5], Page(None, None, *row[6:]) if row[5] else None
        return in_batches(solved(), types, schema.names)

    at_ends = pages.mapInArrow(outer, ends).repartition(1).sortWithinPartitions("_host", "_path", id_col, F.desc("_side"))
    return pages.mapInArrow(inner, schema).unionByName(at_ends.mapInArrow(join_ends, schema))
