"""Corrected log files replace their own rows only; all records are made up."""

from __future__ import annotations

from collections import Counter

import pytest

from test_named_star import stored_text
from tunestar import schemas
from tunestar.operators import staging
from tunestar.plans import log_files
from tunestar.sinks.named import NamedTables


def log(spark, *records):
    """Plays ``(file, ts, userId, song)``; a user that is no number makes a record that can't be staged."""
    base = {"artist": "North", "page": "NextSong", "level": "free", "sessionId": 1, "status": 200, "location": "Oslo"}
    rows = [base | {"source_file": f, "ts": ts, "userId": user, "song": song} for f, ts, user, song in records]
    return staging.stage_listen_log(spark.createDataFrame([tuple(r.get(n) for n in schemas.LISTEN_LOG.names) for r in rows], schemas.LISTEN_LOG))


@pytest.fixture()
def loaded(spark, tmp_path):
    tables = NamedTables.at(spark, str(tmp_path), f"files_{abs(hash(str(tmp_path)))}")
    log_files.reset(tables)
    song = {"artist_id": "AR1", "artist_name": "North", "song_id": "SO1", "title": "Beta", "duration": 2.0, "year": 2000}
    songs = spark.createDataFrame([tuple(song.get(n) for n in schemas.SONG_DATA.names)], schemas.SONG_DATA)
    log_files.load_catalogue(tables, staging.stage_song_data(songs))
    log_files.load_files(tables, log(
        spark, ("d/it's 1.json", 1_000, "11", "Beta"), ("d/it's 1.json", 1_000, "11", "Beta"), ("d/it's 1.json", 2_000, "oldbad", "Beta"),
        ("d/2.json", 1_000, "11", "Beta"), ("d/2.json", 3_000, "12", "Other"), ("d/3.json", 4_000, "13", "Beta"), (None, 5_000, "14", "Beta")))
    return tables, tmp_path


def test_only_the_files_own_rows_change(spark, loaded):
    tables, folder = loaded
    kept = "source_file is null or source_file = 'd/2.json'"
    before = {name: Counter(tables.read(name).where(kept).collect()) for name in log_files.BY_FILE}
    assert sorted(r[0] for r in tables.read("songplay").select("songplay_id").collect()) == [0, 1, 2, 3, 4]
    new = log(spark, ("d/it's 1.json", 1_000, "11", "Beta"), ("d/it's 1.json", 9_000, "newbad", "Beta"), ("d/4.json", 6_000, "15", "Beta"))
    files = ["d/it's 1.json", "d/3.json", "d/4.json"]
    report = log_files.replace_files(tables, new, files).collect()
    assert [tuple(r) for r in report] == [("d/3.json", 1, 0, 1, 0), ("d/4.json", 0, 1, 0, 1), ("d/it's 1.json", 2, 1, 2, 1)]
    assert before == {name: Counter(tables.read(name).where(kept).collect()) for name in log_files.BY_FILE}
    fact = tables.read("songplay").collect()
    assert len({r.songplay_id for r in fact}) == 4 and {r.user_id for r in fact} == {11, 14, 15}
    assert Counter(r.start_time for r in fact) == Counter(r.start_time for r in tables.read("time").collect())
    assert "newbad" in stored_text(folder) and "oldbad" not in stored_text(folder)  # no old version stays on disk
    again = log_files.replace_files(tables, new, files).collect()
    assert [(r.staged_before, r.facts_before) for r in again] == [(r.staged_after, r.facts_after) for r in report] == [(r.staged_after, r.facts_after) for r in again]


def test_no_delivery_changes_nothing(spark, loaded):
    tables, _ = loaded
    before = Counter(tables.read("songplay").collect())
    assert log_files.replace_files(tables, log(spark)).count() == 0
    assert Counter(tables.read("songplay").collect()) == before
