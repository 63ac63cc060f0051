"""Jobs whose results are checked against brute force or stated laws."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_root
from tunestar.plans import dimensions, star_jobs


def _is_record(line: str) -> bool:
    try:
        value = json.loads(line, object_pairs_hook=_no_repeats)
    except ValueError:
        return False
    return isinstance(value, dict)


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def test_trimmed_match_keeps_every_exact_match(spark, small_dir):
    exact = star_jobs.build_songplay_fact(spark, small_dir).drop("songplay_id")
    trimmed = star_jobs.songplay_trimmed_match(spark, small_dir)
    ids = sorted(r.songplay_id for r in trimmed.select("songplay_id").collect())
    assert ids == list(range(len(ids)))
    have = Counter(map(tuple, trimmed.drop("songplay_id").collect()))
    need = Counter(map(tuple, exact.collect()))
    assert all(have[row] >= n for row, n in need.items())
    assert sum(have.values()) >= sum(need.values())


def test_load_report_adds_up(spark, odd_dir):
    report = star_jobs.staging_load_report(spark, odd_dir)
    totals = {r.feed: (r.a, r.r, r.b) for r in report.groupBy("feed").agg(
        F.sum("accepted").alias("a"), F.sum("rejected").alias("r"), F.sum("blank").alias("b")).collect()}
    log_rows = pq.read_table(data_root() / "odd" / "listen_log.parquet").num_rows
    lines = pq.read_table(data_root() / "odd" / "log_lines.parquet").column("line").to_pylist()
    files = pq.read_table(data_root() / "odd" / "song_files.parquet").num_rows
    assert sum(totals["log"][:2]) == log_rows and totals["log"][2] == 0
    assert sum(totals["log_text"]) == len(lines)
    assert totals["log_text"][2] == sum(1 for line in lines if line.strip() == "")
    assert totals["log_text"][0] == star_jobs.load_staging_events_json(spark, odd_dir).count()
    assert sum(totals["song_text"][:2]) == files
    assert totals["song_text"][0] == star_jobs.load_staging_songs_json(spark, odd_dir).count()


def test_songs_upsert_matches_a_python_merge(spark, odd_dir):
    stored = {r.song_id: r.asDict() for r in dimensions.songs_dim_dedup(spark, odd_dir).collect()}
    batch_rows = star_jobs.load_staging_songs_json(spark, odd_dir)
    merged = {r.song_id: r.asDict() for r in dimensions.upsert_songs_dim(spark, odd_dir).collect()}
    batch_ids = {r.song_id for r in batch_rows.select("song_id").collect()}
    for song_id, row in stored.items():
        if song_id not in batch_ids:
            assert merged[song_id] == row
    assert set(merged) == set(stored) | batch_ids
    for song_id in batch_ids:
        assert merged[song_id]["versions"] >= (stored[song_id]["versions"] if song_id in stored else 1)
