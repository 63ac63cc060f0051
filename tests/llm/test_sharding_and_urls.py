"""Shards, slot maps and URL rules."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

from tunestar.llm import sharding, url_filter
from tunestar.session import fresh_folder


def test_shards_are_even_and_places_gapless(spark, odd_docs):
    rows = [(i, "x" * (i % 97) * 10, "en", "x") for i in range(3_000)] + [(5_000, "same", "en", "x")] * 1_500 + [(None, "none", "en", "x")] * 1_500
    docs = odd_docs.where("length(text) < 1000 or text is null").union(spark.createDataFrame(rows, odd_docs.schema))
    got = sharding.shard(docs, 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 1, crc32((r.text or "").encode())) for r in docs.collect()
    )
    size = Counter()
    for r in got:
        size[r.shard] += r.size
    assert set(size) == set(range(8)) and max(size.values()) - min(size.values()) < 1_000
    for shard in range(8):
        own = sorted(r.place for r in got if r.shard == shard)
        assert own == list(range(len(own)))


def test_rebalancing_moves_little(spark):
    folder = fresh_folder(spark, "maps")
    first = sharding.SlotMap.first(4, 400)
    first.store(spark, folder)
    sizes = {slot: 100 + slot % 7 for slot in range(400)}
    more = sharding.SlotMap.load(spark, folder).rebalanced(sizes, 5)
    more.store(spark, folder)
    moved = [slot for slot in range(400) if more.shard_of[slot] != first.shard_of[slot]]
    assert 70 <= len(moved) <= 95 and sum(more.shard_of[s] == 4 for s in moved) >= 78
    assert sharding.SlotMap.load(spark, folder) == more and sharding.SlotMap.load(spark, folder, 1) == first
    fewer = more.rebalanced(sizes, 3)
    load = Counter()
    for slot, shard in enumerate(fewer.shard_of):
        load[shard] += sizes[slot]
    assert set(load) == {0, 1, 2} and max(load.values()) - min(load.values()) <= 107


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("b.example.org", "/", "block"), ("com", "/de/", "block")]


def plain_judgement(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://org", "http://ORG/", "http://xorg/", "https://a.B.example.org/es/1?x=/de/",
            "http://a.example.org/es/1", "http://a.example.org/es", "http://x.com/de/#/", "http://x.com?/de/", "ftp://É.com/de/é://b",
            "http://x.net\n.org/es/", "://org/"] + [f"http://h{i}.example.{t}/{p}/{i}" for i in range(300) for t, p in (("org", "es"), ("com", "de"), ("net", "en"))]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    got = url_filter.judge(pages, RULES).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert tuple(r)[1:] == plain_judgement((urls * 2)[r.page_id]), (urls * 2)[r.page_id]
    assert url_filter.judge(pages.where("false"), RULES).count() == 0


def test_cascade_is_exact(spark):
    listed = spark.range(0, 4_000, 3).selectExpr("cast(id as string) as key")
    universe = spark.range(20_000).selectExpr("cast(id as string) as key")
    cascade = url_filter.Cascade.of(listed, universe)
    assert len(cascade.filters) > 2
    wrong = universe.where(cascade.contains(universe.key) != ((universe.key % 3 == 0) & (universe.key < 4_000)))
    assert wrong.count() == 0
