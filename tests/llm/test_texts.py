"""Language, quality and page text."""

from __future__ import annotations

import math
import os
import random
import time
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tunestar.llm import language, page_text, quality

WORDS = {
    "en": "the a of and that with house water other people which would there their about time".split(),
    "de": "der die und nicht haus wasser andere menschen welche würde über zeit schön größe ich".split(),
}


def sentences(kind: str, n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS[kind], k=draw.randint(6, 60))).capitalize() + "." for _ in range(n)]


def test_language(spark, odd_docs):
    pieces = language.letter_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(i, text, kind, "x") for kind in WORDS for i, text in enumerate(sentences(kind, 80, 1))]
    model = language.train(odd_docs.where("doc_id = 1").union(spark.createDataFrame(rows, odd_docs.schema)), pieces)
    new = spark.createDataFrame([(text, kind) for kind in WORDS for text in sentences(kind, 80, 2)], "text string, kind string")
    found = new.select("kind", language.identify(model)(F.col("text")).alias("own")).collect()
    assert sum(r.kind == r.own.lang for r in found) >= 158 and all(0.5 <= r.own.score <= 1 for r in found)
    for text, own in odd_docs.select("text", language.identify(model)(F.col("text"))).collect():
        lettered = any(c.isalpha() for c in text or "")
        assert (own.lang in WORDS and own.score > 0) if lettered else tuple(own) == ("und", 0.0)


def test_forward_sum_is_over_all_segmentations():
    odds = {"a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.05, "aba": 0.01, "b" * 12: 0.001}
    scorer = language.Identifier({"x": odds, "y": {"a": 0.5, "b": 0.4}})
    own = [{p: odds.get(p, 0) for p in odds}, {"a": 0.5, "b": 0.4}]
    runs = ["aba", "", "b" * 30, "ab" * 700 + "b" * 40, "a"]
    for run, got in zip(runs, scorer.scores(runs)):
        for k, chances in enumerate(own):
            sums = [Fraction(1)]
            for end in range(1, len(run) + 1):
                sums.append(sum(sums[a] * Fraction(chances.get(run[a:end], 0)) for a in range(max(0, end - 12), end)))
            assert got[k] == pytest.approx(math.log(sums[-1].numerator) - math.log(sums[-1].denominator))
        assert got[2] == len(run)
    assert sum(n * len(p) for p, n in language.expected_pieces("aba", odds, 0, 3).items()) == pytest.approx(3)


def test_numerals_are_no_letters(spark):
    model = language.train(spark.createDataFrame([(1, "ab ba", "x")], "doc_id long, text string, lang string"), ["a", "b"])
    found = spark.createDataFrame([("½ ② ③ Ⅷ 12",), ("½a",)], "text string").select(language.identify(model)(F.col("text")).alias("own")).collect()
    assert [r.own.lang for r in found] == ["und", "x"]


def test_unlabelled_language(odd_docs):
    model = language.train(odd_docs.where("false"), ["a"])
    assert {r[0].lang for r in odd_docs.select(language.identify(model)(F.col("text"))).collect()} == {"und"}


def test_quality(spark, odd_docs):
    good = sentences("en", 300, 3)
    bad = [text.upper().replace(" ", "!! ") for text in sentences("en", 150, 4)]  # made up to look like shouting
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(450)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    new = [(t, 1) for t in sentences("en", 100, 5)] + [(t.upper().replace(" ", "!! "), 0) for t in sentences("en", 100, 6)]
    found = spark.createDataFrame(new, "text string, quality int").select("quality", quality.score(model)(F.col("text")).alias("own")).collect()
    assert sum((r.own >= 0.5) == (r.quality == 1) for r in found) >= 195
    assert all(0 <= r[0] <= 1 for r in odd_docs.select(quality.score(model)(F.col("text"))).collect())
    for some in ("quality = 1", "false"):
        alone = quality.train(docs, labels.where(some))
        assert len({r[0] for r in odd_docs.select(quality.score(alone)(F.col("text"))).collect()}) == 1


def page(i: int, text: str, extra: str = "") -> str:
    return (f"<!DOCTYPE html><html><head><title>T{i}</title><script>var a='<p>no</p>';</script></head><body><nav><a>Home {i}</a></nav>"
            f"<div class='top'>Our site</div><div><h1>Title {i}</h1>{text}{extra}</div><div>Read us daily</div>"
            f"<div class='comments'>I liked {i}</div><footer>&copy; {i}</footer></body></html>")


def test_template_texts_are_left_out(spark):
    pages = [(i, f"http://one.example/{i}", page(i, f"<p>First <b>{i}</b> &amp;\n more<br>text<p>Second {i * 7}", "<p>Shared</p>" if i % 2 else "")) for i in range(30)]
    pages += [(50, "http://two.example/", page(50, "<p>Alone</p>")), (51, None, None), (52, "http://one.example/x", ""), (53, "http://two.example/", "<div>" * 5_000 + "deep"),
              (54, "x", "<article><header><h1>A</h1></header><p>b</article><p>outside")]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(found) == len(pages)
    for i in range(30):
        assert found[i] == f"Title {i}\nFirst {i} & more text\nSecond {i * 7}" + ("\nShared" if i % 2 else "")
    assert found[50] == "Our site\nTitle 50\nAlone\nRead us daily"  # one page alone shows no template
    assert (found[51], found[52], found[53], found[54]) == ("", "", "deep", "A\nb")


def test_each_layout_has_a_template(spark):
    pages = [(i, "http://one.example/", f"<div>Our site</div><div><p>Text {i}</p></div>") for i in range(20)]
    pages += [(i, "http://one.example/", f"<section><div>Our shop<p>Ware {i}</div></section><p>Buy now</p>") for i in range(20, 40)]
    pages += [(i, "http://one.example/", f"<nav>{i}</nav>") for i in range(40, 60)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text {i}" if i < 20 else f"Ware {i}" if i < 40 else "" for i in range(60)}


@pytest.mark.parametrize("html, text", [
    ("<body class='has-sidebar'><p>a</p><div class='x sidebar'>b</div></body>", "a"),
    ("<body class='sidebar'><main id='share'>a</main></body>", "a"),
    ("<div class='elementor-widget-container'><p>a</p></div>", "a"),
    ("<div class='widget'><div class='promo'>b</div><a class='share'><article class='related'>a</article></a></div>", "a"),
    ("<div class='widget'><aside><article>b</article></aside></div><p>a</p>", "a"),
])
def test_names_never_leave_out_articles(html, text):
    assert "\n".join(page_text.blocks(page_text.Page(html).content())) == text


def test_alignment_skips_inserted_elements():
    a = ["", [["h1", [1]], ["p", [2]], ["ul", [["li", [3]]]], ["p", [4]]]]
    b = ["", [["h1", [10]], ["table", [11]], ["p", [20]], ["ul", [["li", [30]], ["li", [31]]]], ["p", [40]]]]
    matched, pairs = page_text.align(a, b)
    assert sorted(pairs) == [(0, 10), (1, 20), (2, 30), (3, 40)] and matched == 10


@pytest.mark.parametrize("html, text", [
    ("<div class='post'><p>a</p></div><div class='comments'><article><p>I agree</article></div>", "a"),
    ("<article>a</article><div id='comments'><article>b</article></div><article class='comment'>c</article>", "a"),
    ("<div class='widget'><article>a</article></div><div class='comments'><article>b</article></div>", "a"),
    ("<div class='comments'><article>only</article></div>", "only"),
])
def test_comments_marked_as_articles(html, text):
    """Comments are left out; only a page that has nothing else may show them."""
    assert "\n".join(page_text.blocks(page_text.Page(html).content())) == text


def test_template_texts_stay_where_they_are_content(spark):
    """Also on a host of three pages, and with a column that the operator uses itself."""
    body = "<div>Yes</div><div><h1>Title {0}</h1><p>Yes</p><p>Text {0}</p></div><div>Read us</div>"
    pages = [(i, "http://one.example/", body.format(i) if i else body.format(i).replace("<p>Yes</p>", "<p>No</p>"), i) for i in range(3)]
    found = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string, constant int"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Title {i}\n{'Yes' if i else 'No'}\nText {i}" for i in range(3)}


def test_time_grows_with_length():
    """Deep nesting, stray end tags and long lists take seconds, not minutes."""
    begin = time.monotonic()
    for html in ("<div>" * 20_000 + "a", "<div>" * 20_000 + "a</b>" * 20_000, "<div class='ad'>" + "<div id='ad'><article>a" * 10_000, "<div>" * 9_000 + "<p>a" * 20_000):
        page_text.Page(html)
    items = [["p", [["b", [i]], ["i", [i]]]] for i in range(3_000)]
    matched, pairs = page_text.align(["", [["h1", [1]], *items, ["h2", [["b", [2]], 3]]]], ["", [["h3", [4]], *items, ["h4", [5, 6]]]])
    assert len(pairs) == 6_000 and matched == 15_001
    assert time.monotonic() - begin < 60


def test_no_pages(spark):
    assert page_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_no_markup_stops_the_parser():
    for section in ("<![ x ]]>", "<![endif]-->", "<![CDATA[x]]>"):
        assert page_text.blocks(page_text.Page(f"<p>a</p>{section}b").content()) == ["a", "b"]
    draw = random.Random(4)
    for _ in range(20_000):
        page_text.Page("".join(draw.choice(["<", ">", "<!", "[", "]", "]]>", "--", "!", "p", "/", "&", "#x", ";", " ", "CDATA", "if", "?", "a='", "\x00"])
                               for _ in range(12)))


def test_long_lists_align_like_short_ones():
    items = [[f"t{i}", [i, i]] for i in range(250)]
    others = [["x", [i, i]] for i in range(300)]
    matched, pairs = page_text.align(["", items], ["", [*others, *items]])
    assert matched == 1 + 3 * len(items)
    assert sorted(pairs) == [(2 * i + k, i) for i in range(len(items)) for k in (0, 1)]
