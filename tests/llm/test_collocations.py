"""Phrases against a plain count of all runs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tunestar.llm import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows: list[tuple[str | None, str | None]], least: int, first: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", small):
            words = re.findall(r"[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n = sum(v for k, v in own.items() if len(k) == 1)
        frequent = {k: v for k, v in own.items() if len(k) > 1 and v >= least}
        held = {(p[i : i + k], v) for p, v in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        scored = []
        for p, a in frequent.items():
            if (p, a) not in held:
                score, _, left, right = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:first], 1)]
    return sorted(out)


@pytest.mark.parametrize("budget, first", [(1, 2_000), (7, 2_000), (1 << 19, 12)])
def test_same_as_a_plain_count(spark, budget, first):
    draw = random.Random(3)
    words = ["New", "york", "a", "b", "é", "ÉÉ", "of", "the", "\x00", "x y", "sea"]
    rows = [(draw.choice(["en", "de", None, "und"]), "".join(
        draw.choice(["New York  City of", "the sea\tthe", draw.choice(words), draw.choice(words)]) + draw.choice([" ", " ", " ", ", ", "\n", " . "])
        for _ in range(draw.randint(0, 40)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " \n.. "), ("en", "so it goes " * 3_000), *[("fr", "tous les jours")] * 30]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("other")).repartition(4)
    got = collocations.collocations(docs, least=12, first=first, budget=budget)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == plain(rows, 12, first)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
