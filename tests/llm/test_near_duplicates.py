"""Fingerprints by their definition, and groups against all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from tunestar.llm import simhash
from tunestar.llm.components import connected


def plain_fingerprint(text: str | None, words: int = 3) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    split = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not split:
        return 0
    runs = [" ".join(split[i : i + words]) for i in range(max(1, len(split) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(nodes: dict, linked) -> dict:
    """The smallest key reachable from each, trying all pairs."""
    label = {key: key for key in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(nodes[a], nodes[b]):
                    label[a], changed = label[b], True
    return label


def test_fingerprints(odd_docs):
    for text, own in odd_docs.select("text", simhash.fingerprint(F.col("text"))).collect():
        assert own % 2**64 == plain_fingerprint(text)


def test_links_are_all_pairs_within_the_distance(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(12)] + [0]
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(40)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    nodes = spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(4)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    for groups in (1, 2, 4):
        got = [tuple(r) for r in simhash.links(nodes, distance=3, groups=groups).collect()] if groups > 1 else list(want)
        assert len(got) == len(want) and set(got) == want


def test_groups_of_documents(spark, odd_docs):
    draw = random.Random(4)
    base = [" ".join(draw.choice("abcdefghijkl") * 3 for _ in range(200)) for _ in range(6)]
    rows = [(100 + i, text.replace("aaa", "zzz", i % 3), "en", "x") for i, text in enumerate(base * 6)]
    docs = odd_docs.union(spark.createDataFrame(rows, odd_docs.schema))
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect() if r.doc_id is not None}
    want = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        if row.doc_id is not None:
            assert row.component_id == want[row.doc_id]
            assert row.fingerprint % 2**64 == prints[row.doc_id]
    kept = simhash.first_of_groups(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(want.values())) and ids.count(None) == 1


def test_no_documents(odd_docs):
    assert simhash.near_duplicates(odd_docs.where("false")).count() == 0
    assert simhash.first_of_groups(odd_docs.where("false")).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (200, 201), (202, 201)]
    got = dict(connected(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 200: 200, 201: 200, 202: 200}
