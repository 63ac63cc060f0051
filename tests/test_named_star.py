"""Named tables: creation, removal, folders with several records in a file, and erased listeners; all records are made up."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from test_golden_etl import LOG_LINES, PATHS, SONG_FILES
from tunestar import schemas
from tunestar.plans import named_star
from tunestar.sinks.named import NamedTables, attach


def stored_text(root: Path) -> str:
    """Everything in the folder's files that a reader could find, as text."""
    import pyarrow.parquet as pq

    return "".join(str(pq.ParquetFile(f).read().to_pylist()) for f in root.rglob("*.parquet"))


def write_feeds(root: Path) -> None:
    cut_off = '{"artist":"North","userId":"2","song":"Be'  # deliberately damaged
    several = "\n".join(json.dumps(json.loads(body)) for body in SONG_FILES[:3]) + '\n\n{"song_id": "SO1", "ti\n'
    pretty = json.dumps(json.loads(SONG_FILES[3]), indent=2)
    files = {"log/a/x.json": "\n".join([*LOG_LINES, cut_off]), "paths.json": json.dumps({"jsonpaths": PATHS}),
             "songs/A/several.json": several, "songs/B/C/pretty.json": pretty, "songs/B/one.json": SONG_FILES[4]}
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")


@pytest.fixture()
def loaded(spark, tmp_path):
    write_feeds(tmp_path)
    database = f"star_{abs(hash(str(tmp_path)))}"
    feeds = [str(tmp_path / name) for name in ("log", "paths.json", "songs")]
    counts = named_star.load_folders(spark, *feeds, str(tmp_path / "star"), database)
    return NamedTables(spark, database), {r.table_name: r.row_count for r in counts.collect()}, tmp_path / "star"


def test_all_tables_by_name_also_later(spark, loaded):
    tables, counts, folder = loaded
    assert counts == {"staging_events": 7, "staging_songs": 5, "songplay": 5, "users": 5, "songs": 5, "artists": 3, "time": 5,
                      "staging_events_rejects": 1, "staging_songs_rejects": 1}
    (bad,) = tables.read("staging_events_rejects").collect()
    assert (bad.line_number, bad.reason) == (len(LOG_LINES) + 1, "malformed") and bad.source_file.endswith("log/a/x.json")
    # A session whose catalogue knows nothing: all tables come back by name, and dropping them leaves the files.
    later = attach(spark, str(folder), f"{tables.database}_later", named_star.TABLES)
    for name in named_star.TABLES:
        assert Counter(later.read(name).collect()) == Counter(tables.read(name).collect())
        later.drop(name)
    assert tables.read("songplay").count() == 5


def test_reset_removes_files_and_creates_once(spark, loaded):
    tables, _, folder = loaded
    assert "Alpha" in stored_text(folder)
    tables.drop("users")  # a missing table is no error
    named_star.reset(tables)
    assert not list(folder.rglob("*.parquet"))
    for name, schema in schemas.STAR_TABLES.items():
        assert [(f.name, f.dataType) for f in tables.read(name).schema] == [(f.name, f.dataType) for f in schema]
    tables.append("songs", spark.createDataFrame([("SO1", "x", "AR1", 1, 2)], "song_id string, title string, artist_id string, year int, duration int"))
    with pytest.raises(AnalysisException):
        tables.create("songs", schemas.SONGS)
    assert tables.read("songs").count() == 1


def test_erased_listeners_leave_no_trace(spark, loaded):
    tables, _, folder = loaded
    before = {name: Counter(tables.read(name).collect()) for name in named_star.TABLES}
    fact_of_2 = tables.read("songplay").where("user_id = 2").collect()
    requests = spark.createDataFrame([("2",), ("2",), ("99",), (None,)], "user_id string")
    report = {r.table_name: tuple(r)[1:] for r in named_star.erase_listeners(tables, requests).collect()}
    assert report == {"staging_events": (7, 2, 5), "staging_songs": (5, 0, 5), "time": (5, 2, 3), "songplay": (5, 2, 3),
                      "users": (5, 2, 3), "songs": (5, 0, 5), "artists": (3, 0, 3)}
    for name, column in (("staging_events", "userId"), ("songplay", "user_id"), ("users", "user_id")):
        assert Counter(tables.read(name).collect()) == Counter({r: n for r, n in before[name].items() if r[column] != 2})
    times = Counter(r.start_time for r in before["time"].elements()) - Counter(r.start_time for r in fact_of_2)
    assert Counter(r.start_time for r in tables.read("time").collect()) == times
    assert tables.read("staging_events_rejects").count() == 0
    text = stored_text(folder)
    assert "'userId': 2" not in text and "'user_id': 2" not in text and '"userId":"2"' not in text
    again = named_star.erase_listeners(tables, requests).collect()
    assert all(r.rows_erased == 0 and r.rows_before == r.rows_after for r in again)
