"""Algorithms against brute-force versions on small inputs."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.operators import sketches
from tunestar.plans import estimates, listening
from tunestar.plans.inputs import fact_rows


def test_sketch_bounds(spark, small_dir):
    approx = {r.day: r.approx_active_users for r in estimates.approx_daily_active_users(spark, small_dir).collect()}
    exact = {r.day: r.active_users for r in listening.daily_active_users(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.03 * exact[d] for d in exact)
    fact = fact_rows(spark, small_dir)
    counts = {r.song_id: r.n for r in fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    hot = {r.song_id: r.approx_plays for r in estimates.approx_heavy_hitter_songs(spark, small_dir).collect()}
    assert {s for s, n in counts.items() if n >= 0.005 * total} <= hot.keys()
    assert all(counts[s] >= 0.004 * total and abs(hot[s] - counts[s]) <= 0.001 * total for s in hot)
    summary, n = sketches.heavy_hitters(fact.select("song_id"), "song_id", 5)
    assert n.collect()[0]["n"] == total
    assert summary.count() <= 5


def test_quantiles_are_data_values_within_rank_error(spark, small_dir):
    q = {r.level: r for r in estimates.approx_session_length_quantiles(spark, small_dir).collect()}
    sessions = listening.session_records(spark, small_dir, logged_in_only=True)
    for level, row in q.items():
        values = sorted(r.m for r in sessions.where(F.col("level") == level).select(
            (F.col("duration_seconds") / 60.0).alias("m")).collect())
        n = len(values)
        assert row.sessions == n
        for p, got in ((0.5, row.p50_minutes), (0.9, row.p90_minutes), (0.99, row.p99_minutes)):
            exact_rank = int(np.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def _text(row) -> tuple:
    return tuple(map(str, row))


def test_exact_median_matches_numpy(spark):
    from tunestar.operators.quantiles import exact_median

    rnd = random.Random(11)
    rows = [("hot", float(rnd.randrange(500))) for _ in range(5001)]          # odd count, many ties
    rows += [("even", float(x)) for x in (4, 1, 3, 2)]
    rows += [("one", 7.5), ("nulls", None), ("nulls", 2.0), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        want[g] = float(np.median(values))
    assert got == want


def test_split_median_path_matches_numpy(spark, monkeypatch):
    from tunestar.operators import quantiles

    monkeypatch.setattr(quantiles, "DIRECT_LIMIT", 10)
    monkeypatch.setattr(quantiles, "CUTS", 8)
    rnd = random.Random(13)
    rows = [("big", float(rnd.randrange(300))) for _ in range(2000)] + [("tiny", 1.0), ("tiny", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in quantiles.exact_median(df, ["g"], "v").collect()}
    assert got == {g: float(np.median([v for k, v in rows if k == g])) for g in ("big", "tiny")}


def test_large_groups_are_cut_close_to_their_median(spark, monkeypatch):
    from tunestar.operators import quantiles

    monkeypatch.setattr(quantiles, "DIRECT_LIMIT", 1000)
    df = spark.range(20_001).selectExpr("id % 2 as g", "cast(id * 7919 % 20001 as double) as v")
    out = quantiles.exact_median(df, ["g"], "v")
    values = [i * 7919 % 20001 for i in range(20_001)]
    assert {r.g: r.median for r in out.collect()} == {g: float(np.median(values[g::2])) for g in (0, 1)}
    # A value is compared with a few cut points only, however large its group.
    assert quantiles.CUTS <= 10
