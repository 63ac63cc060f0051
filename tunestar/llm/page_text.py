"""The main text of web pages, by wrapper induction over the pages of a host.

A host fills a template, or one for each layout, with different texts.  To tell them
apart, the element trees of a host's pages, and of those of each layout, are aligned with
one of them by simple tree matching.  A text that stays the same at its place in
nearly all of these pages belongs to the template; places where texts vary are
slots, and what fills them is content.

Menus, adverts and the like vary too.  Elements that say what they are, by tag,
role or class, are left out before pages are aligned, and if a page marks its
article, only the article counts.  Readers' comments are often marked as articles too; they
count only if the page has no other text.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.url_filter import host_of
from tunestar.session import fresh_folder

#: Elements that are part of a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
NEVER = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
#: Whole names in a class, id or role that say the same, unless the element is or holds an article.
MARKS = re.compile(
    r"(?<!\S)(ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|popup|promo|related|share|sharing|sidebar|"
    r"social|sponsored|subscribe|widget)(?!\S)"
)
#: Those of them that mean readers' comments.
COMMENTS = re.compile(r"(?<!\S)(comments?|disqus)(?!\S)")
#: Elements that end an open one of their kind.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Elements that mark the article.
ARTICLE = frozenset(["article", "main"])
#: Elements that no name leaves out.
KEPT = ARTICLE | {"html", "body"}
#: Why an element is left out: by its name, as a reader's comment, or by its tag or as hidden.
NAMED, COMMENT, BARRED = 1, 2, 3
#: Elements nested deeper than this count as lying at this depth.
DEPTH = 60
#: Elements that come and go with an article's text and say nothing about a page's layout.
FLOWING = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
#: A text is part of the template if its host or layout has so many different pages, and this
#: share of them the text at its place: all of them, if there are fewer than ten.
PAGES, SAME = 3, 0.9


class Page(HTMLParser):
    """A page's tree of elements ``[tag, children]``; a child that is a string is a block of text."""

    def __init__(self, html: str, holders: frozenset[int] = frozenset()):
        """``holders`` are the numbers of named start tags whose elements are kept, as they hold an article."""
        super().__init__(convert_charrefs=True)
        self.root: list = ["", []]
        self.open: list[tuple[str, list, int, int]] = [("", self.root, 0, 0)]  # tag, element, left out, number if named
        self.count: Counter[str] = Counter()  # open elements by tag
        self.starts, self.holders = 0, holders
        self.found: tuple[set[int], set[int]] = set(), set()  # named elements that hold an article, and those that hold a comment
        self.text: list[str] = []
        self.articles: list[list] = []
        self.feed(html)
        self.close()
        self._end_block()
        kept = self.found[0] or (self.found[1] if self.found[1] and not blocks(self.root) else ())
        if kept and not holders:
            # Only now is it known which named elements hold an article: read again and keep them.
            self.__init__(html, frozenset(kept))

    def _leave(self, at: int) -> None:
        """End the open elements from number ``at`` on."""
        self.count.subtract(tag for tag, *_ in self.open[at:])
        del self.open[at:]

    def _end_block(self) -> None:
        block = " ".join("".join(self.text).split())
        self.text.clear()
        _, element, out, _ = self.open[-1]
        if block and not out:
            element[1].append(block)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.starts += 1
        if tag == "br":
            self.text.append(" ")
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower() if attrs else ""
        comment = bool(marks and COMMENTS.search(marks))
        number = self.starts if marks and (tag not in KEPT and MARKS.search(marks) or tag == "article" and comment) else 0
        barred = tag in NEVER or any(k == "hidden" for k, _ in attrs)
        if tag in EMPTY or (tag in INLINE and not number and not barred):
            return
        self._end_block()
        if (ends := ENDS.get(tag)) and any(self.count[t] for t in ends):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in ends:
                    self._leave(at)
                    break
                if self.open[at][0] not in INLINE and tag != "p":
                    break
        _, parent, out, _ = self.open[-1]
        inside = any(self.count[t] for t in ARTICLE)
        if barred or (tag == "header" and not inside):
            out = BARRED
        elif number and number not in self.holders:
            out = max(out, COMMENT if comment else NAMED)
        if tag in ARTICLE and out in (NAMED, COMMENT):
            found = self.found[out == COMMENT]
            if number:
                found.add(number)
            for *_, n in reversed(self.open):
                if n in found:
                    break  # and so are all around it
                if n:
                    found.add(n)
        element = parent
        if not out and len(self.open) < DEPTH:
            element = [tag, []]
            parent[1].append(element)
            if tag in ARTICLE and not inside:
                self.articles.append(element)
        self.open.append((tag, element, out, number))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in EMPTY or not self.count[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._end_block()
                self._leave(at)
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """What begins with ``<![`` is a comment up to the next ``>``, as in browsers."""
        return self.parse_bogus_comment(i, 0)

    def content(self) -> list:
        """The articles' elements if the page marks any, else all of its elements."""
        return ["", self.articles or self.root[1]]


def blocks(element: list) -> list[str]:
    """All blocks of text in an element, in order."""
    out, left = [], [element]
    while left:
        now = left.pop()
        if isinstance(now, list):
            left.extend(reversed(now[1]))
        else:
            out.append(now)
    return out


def digest(block: str) -> int:
    return zlib.crc32(block.encode("utf-8", "surrogatepass"))


def shape(element: list) -> list:
    """An element's tree with checksums for texts."""
    return [element[0], [shape(x) if isinstance(x, list) else digest(x) for x in element[1]]]


def leaves(element: list | int) -> int:
    return sum(map(leaves, element[1])) if isinstance(element, list) else 1


def layout(element: list) -> int:
    """A checksum of the paths of tags in a tree, without those of flowing text."""
    paths, left = set(), [(element, "")]
    while left:
        now, path = left.pop()
        paths.add(path)
        left.extend((x, f"{path}/{x[0]}") for x in now[1] if isinstance(x, list) and x[0] not in FLOWING)
    return digest(" ".join(sorted(paths)))


def align(a: list | int, b: list | int, first: int = 0) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of ``b`` with ``a``.

    Elements match if their tags do; children are paired in order so that the
    most elements match.  Returns how many do, and for each matched text its number
    in ``a``, counted from ``first``, with its checksum in ``b``.
    """
    if isinstance(a, int) or isinstance(b, int):
        return (1, [(first, b)]) if isinstance(a, int) and isinstance(b, int) else (0, [])
    if a[0] != b[0]:
        return 0, []
    numbers = [first]
    for child in a[1]:
        numbers.append(numbers[-1] + leaves(child))
    matched, pairs, start = 1, [], 0

    def plain(x: list | int) -> str | None:
        """Elements that hold one text and nothing else match any of the same tag equally well."""
        return "" if isinstance(x, int) else x[0] if len(x[1]) == 1 and isinstance(x[1][0], int) else None

    ends = len(a[1]), len(b[1])
    while start < min(ends) and plain(a[1][start]) == plain(b[1][start]) is not None:
        n, found = align(a[1][start], b[1][start], numbers[start])
        matched, start = matched + n, start + 1
        pairs += found
    while start < min(ends) and plain(a[1][ends[0] - 1]) == plain(b[1][ends[1] - 1]) is not None:
        ends = ends[0] - 1, ends[1] - 1
        n, found = align(a[1][ends[0]], b[1][ends[1]], numbers[ends[0]])
        matched += n
        pairs += found
    left = [(x, numbers[i]) for i, x in enumerate(a[1][start : ends[0]], start)]
    n, found = _align_lists(left, b[1][start : ends[1]])
    return matched + n, pairs + found


def form(shape: list | int) -> str:
    """A shape's tags without its texts.  How many elements of two shapes match depends on their forms alone."""
    return "." if isinstance(shape, int) else f"<{shape[0]}{''.join(map(form, shape[1]))}>"


def _align_lists(left: list[tuple[list | int, int]], right: list) -> tuple[int, list[tuple[int, int]]]:
    """Pair children in order so that the most elements match; ``left`` has each child's first number.

    Children of equal form are compared once.  Of the table of best counts only every so
    many rows are kept, and those between them are made again on the way back.
    """
    if not left or not right:
        return 0, []
    forms: dict[str, int] = {}
    rows = [forms.setdefault(form(x), len(forms)) for x, _ in left]
    columns = np.array([forms.setdefault(form(y), len(forms)) for y in right])
    examples = {code: y for code, y in zip(columns.tolist(), right)}
    gains: dict[int, np.ndarray] = {}
    for code, (x, _) in zip(rows, left):
        if code not in gains:
            of_form = np.zeros(len(forms), np.int64)
            for other, y in examples.items():
                of_form[other] = align(x, y)[0]
            gains[code] = of_form

    def after(best: np.ndarray, row: int) -> np.ndarray:
        """The best counts with one more child of ``left``, by the number of children of ``right``."""
        paired = np.maximum(best[1:], best[:-1] + gains[rows[row]][columns])
        return np.maximum.accumulate(np.concatenate([[0], paired]))

    step = math.isqrt(len(left)) + 1
    best, kept = np.zeros(len(right) + 1, np.int64), []
    for i in range(len(left)):
        if i % step == 0:
            kept.append(best)
        best = after(best, i)
    pairs, i, j = [], len(left), len(right)
    while i and j:
        first = (i - 1) // step * step
        table = [kept[first // step]]
        for row in range(first, i):
            table.append(after(table[-1], row))
        while i > first and j:
            now, above = table[i - first], table[i - first - 1]
            if above[j - 1] + gains[rows[i - 1]][columns[j - 1]] == now[j]:
                i, j = i - 1, j - 1
                pairs += align(left[i][0], right[j], left[i][1])[1]
            elif above[j] == now[j]:
                i -= 1
            else:
                j -= 1
    return int(best[-1]), pairs


def texts_of(shape: list | int) -> list[int]:
    """The checksums of a shape's texts, in order."""
    return [shape] if isinstance(shape, int) else [text for child in shape[1] for text in texts_of(child)]


def numbered(shape: list | int, numbers: Iterator[int]) -> list | int:
    """A shape whose texts are replaced by ``numbers``."""
    return next(numbers) if isinstance(shape, int) else [shape[0], [numbered(child, numbers) for child in shape[1]]]


def constants(model: list, constant: set[tuple[int, int]], own: list) -> set[int]:
    """The numbers of a page's texts that are template: at a place of ``model`` with its ``constant`` text."""
    texts = texts_of(own)
    return {i for place, i in align(model, numbered(own, iter(range(len(texts)))))[1] if (place, texts[i]) in constant}


def parsed(pages: DataFrame) -> DataFrame:
    """``(page_id, url, host, layout, shape, page, blocks)`` of each row, ``page`` being a hash of the tree and its texts.

    ``shape`` and ``page`` are null if the page has no text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, urls, hosts, htmls = batch.columns
            layouts, shapes, texts = [], [], []
            for html in htmls:
                content = Page(html.as_py() or "").content()
                tree, own = shape(content), blocks(content)
                layouts.append(layout(tree))
                shapes.append(json.dumps(tree, separators=(",", ":")) if own else None)
                texts.append(own)
            columns = [ids, urls, hosts, pa.array(layouts, pa.int64()), pa.array(shapes, pa.string()), pa.array(texts, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "host", "layout", "shape", "blocks"])

    known = pages.select(F.col("page_id").cast("long"), "url", host_of(F.col("url")).alias("host"), "html").mapInArrow(
        run, "page_id long, url string, host string, layout long, shape string, blocks array<string>"
    )
    return known.withColumn("page", F.xxhash64("shape"))


def templates(pages: DataFrame) -> DataFrame:
    """``(host, layout, model, constant)`` for stored ``parsed`` pages: a page of each host and layout, and the texts that stay the same.

    ``constant`` holds places in ``model`` with their texts' checksums.  Layout -1 stands for a host's pages as a whole.
    All pages of a host that have text count, equal ones once.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "page-shapes")
    different = pages.where("shape is not null").select("host", "layout", "shape", "page").dropDuplicates(["host", "page"])
    different.write.option("compression", "zstd").parquet(folder)
    # Each page counts for its host as a whole and for its layout.
    shapes = spark.read.parquet(folder).withColumn("layout", F.explode(F.array(F.lit(-1).cast("long"), "layout")))
    folder = fresh_folder(spark, "page-models")
    groups = shapes.groupBy("host", "layout").agg(
        F.min_by("shape", "page").alias("model"), F.count(F.lit(1)).alias("pages"), F.min("page").alias("first")
    )
    # A host's only layout has the same pages as the host.
    groups.where(F.col("pages") >= PAGES).dropDuplicates(["host", "pages", "first"]).drop("first").write.parquet(folder)
    # Both sides of the join are stored, so Spark can split a host with very many pages.
    models = spark.read.parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, int, int, int]] = []
            for host, kind, own, model in zip(*(c.to_pylist() for c in batch.columns)):
                rows += [(host, kind, place, text) for place, text in align(json.loads(model), json.loads(own))[1]]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int32(), pa.int64()])],
                names=["host", "layout", "place", "text"],
            )

    aligned = shapes.join(models, ["host", "layout"]).select("host", "layout", "shape", "model").mapInArrow(
        run, "host string, layout long, place int, text long"
    )
    counts = aligned.groupBy("host", "layout", "place", "text").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(models.select("host", "layout", "pages"), ["host", "layout"])
    same = counts.where(F.col("n") >= SAME * F.col("pages")).groupBy("host", "layout")
    return same.agg(F.collect_set(F.struct("place", "text")).alias("constant")).join(models.drop("pages"), ["host", "layout"])


def extract(pages: DataFrame) -> DataFrame:
    """The main text of ``pages(page_id, url, html)``: ``(page_id, url, text)`` for each row.

    Blocks of text, in page order, stand on lines of their own; white space
    inside one is a single blank.  A page without content, or whose html is null, has an empty text.
    Pages without a host are taken as one host's.  Repeated rows are all returned.  Long pages are read
    whole.  Other columns of ``pages`` are left out, and an empty table gives no rows.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "pages")
    parsed(pages).write.option("compression", "zstd").parquet(folder)
    own = spark.read.parquet(folder)
    folder = fresh_folder(spark, "page-templates")
    templates(own).write.parquet(folder)
    # Read back, the templates have a known size: Spark broadcasts them if they are small.
    known = spark.read.parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for tree, found, *both in zip(*(c.to_pylist() for c in batch.columns[2:])):
                out: set[int] = set()
                for template in filter(None, both if tree else ()):
                    constant = {(c["place"], c["text"]) for c in template["constant"]}
                    out |= constants(json.loads(template["model"]), constant, json.loads(tree))
                texts.append("\n".join(block for i, block in enumerate(found) if i not in out))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    template = F.struct("model", "constant")
    of_host = known.where("layout = -1").select("host", template.alias("of_host"))
    of_layout = known.where("layout <> -1").select("host", "layout", template.alias("of_layout"))
    joined = own.join(of_host, "host", "left").join(of_layout, ["host", "layout"], "left")
    return joined.select("page_id", "url", "shape", "blocks", "of_host", "of_layout").mapInArrow(run, "page_id long, url string, text string")
