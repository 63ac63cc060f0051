"""The whole job on a hand-made log and catalogue: row counts, time parts, rejects.

All records below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.plans.etl import QUARANTINE_EVENTS, Sources, new_job
from tunestar.session import fresh_folder

LOG_LINES = [
    '{"artist":"North","auth":"in","firstName":"Ada","gender":"F","itemInSession":0,"lastName":"Ek",'
    '"length":218.93179,"level":"free","location":"Oslo","method":"PUT","page":"NextSong",'
    '"registration":1540000000123.0,"sessionId":10,"song":"Alpha","status":200,"ts":1541289600000,'
    '"userAgent":"agent-1","userId":"1"}',
    '{"artist":"North","song":"Beta","page":"NextSong","userId":"1","level":"paid","ts":1546214400000}',
    '{"artist":"North","song":"Beta","page":"NextSong","userId":2,"level":"free","ts":1609459200000}',
    '{"artist":"North","song":"Beta","page":"NextSong","userId":2,"level":"free","ts":1541289599999}',
    '{"artist":"Söder","song":"gamma","page":"NextSong","userId":"3","level":"free","ts":1582977600000}',
    '{"artist":"North","song":"Alpha","page":"Home","userId":"1","level":"free","ts":1541289700000}',
    '{"artist":null,"song":null,"page":"NextSong","userId":"","level":"free","ts":1541289800000}',
]

SONG_FILES = [
    '{"song_id":"SO0000000000000001","title":"Alpha","artist_id":"AR0000000000000001","artist_name":"North",'
    '"artist_location":"Oslo","artist_latitude":59.91387,"artist_longitude":10.75225,"duration":218.93179,'
    '"year":2001,"extra":1}',
    '{"song_id":"SO0000000000000002","title":"Alpha","artist_id":"AR0000000000000001","artist_name":"North",'
    '"artist_location":"Oslo","artist_latitude":59.91387,"artist_longitude":10.75225,"duration":301.5,"year":0}',
    '{"song_id":"SO0000000000000003","title":"Beta","artist_id":"AR0000000000000001","artist_name":"North",'
    '"artist_location":"","artist_latitude":null,"duration":0.99,"year":1999}',
    '{"song_id":"SO0000000000000004","title":"Gamma","artist_id":"AR0000000000000002","artist_name":"Söder",'
    '"artist_latitude":-33.86788,"artist_longitude":-70.64828,"duration":180.0,"year":2010}',
    '{\n  "song_id":"SO0000000000000004","title":"Gamma","artist_id":"AR0000000000000002",\n'
    '  "artist_name":"Söder","artist_latitude":-33.86788,"artist_longitude":-70.64828,"duration":180.0,"year":2010\n}',
]

# The i-th path feeds the i-th staging column; two keys differ from their columns.
PATHS = [
    "$['artist']", "$['auth']", "$['firstName']", "$['gender']", "$['itemInSession']", "$['lastName']",
    "$['length']", "$['level']", "$['location']", "$['method']", "$['page']", "$['registration']",
    "$['sessionId']", "$['song']", "$['status']", "$['ts']", "$['userAgent']", "$['userId']",
]


def _sources(spark, log_lines=LOG_LINES, song_files=SONG_FILES):
    lines = spark.createDataFrame(
        [("log_data/2018/11/2018-11-04-events.json", line, 0, i) for i, line in enumerate(log_lines)],
        "source_file string, line string, _file int, _row long",
    )
    files = spark.createDataFrame(
        [(f"song_data/A/B/C/TR{i}.json", body) for i, body in enumerate(song_files)], "path string, body string"
    )
    return Sources(log_lines=lines, json_paths=PATHS, song_files=files)


@pytest.fixture()
def job(spark):
    j = new_job(spark, fresh_folder(spark, "golden"))
    j.reset()
    return j


def _counts(job):
    return {r.table_name: r.row_count for r in job.counts().collect()}


def test_one_run_then_rerun(spark, job):
    job.stage(_sources(spark))
    job.build()
    assert _counts(job) == {
        "staging_events": 7, "staging_songs": 5, "songplay": 5, "users": 5, "songs": 5, "artists": 3, "time": 5,
    }
    ids = sorted(r.songplay_id for r in job.table("songplay").collect())
    assert ids == [0, 1, 2, 3, 4]

    again = new_job(spark, job.wh.root, run_id="run2")
    again.stage(_sources(spark))
    again.build()
    assert _counts(again) == {
        "staging_events": 14, "staging_songs": 10, "songplay": 25, "users": 15, "songs": 15, "artists": 6,
        "time": 30,
    }
    ids = sorted(r.songplay_id for r in again.table("songplay").collect())
    assert ids == list(range(25))


def test_time_parts_and_types(spark, job):
    job.stage(_sources(spark))
    job.build()
    rows = sorted(tuple(r) for r in job.table("time").collect())
    assert rows == [
        (dt.datetime(2018, 11, 3, 23, 59, 59, 999000), 23, 3, 44, 11, 2018, 6),
        (dt.datetime(2018, 11, 4, 0, 0), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 11, 4, 0, 0), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 12, 31, 0, 0), 0, 31, 1, 12, 2018, 1),
        (dt.datetime(2021, 1, 1, 0, 0), 0, 1, 53, 1, 2021, 5),
    ]
    coords = {(r.latitude, r.longitude) for r in job.table("artists").collect()}
    assert (Decimal("59.9138"), Decimal("10.7522")) in coords
    assert (Decimal("-33.8678"), Decimal("-70.6482")) in coords
    durations = sorted(int(r.duration) for r in job.table("songs").collect())
    assert durations == [0, 180, 180, 218, 301]
    at = F.lit("2018-11-04 00:03:20").cast("timestamp_ntz")
    blank_user = job.table("staging_events").where(F.col("ts") == at)
    assert blank_user.collect()[0].userId is None


@pytest.mark.parametrize("line, reason, column", [
    ('{"artist":"North","page":"NextSong","ts":1', "malformed", None),
    ('{"userId":"abc","ts":1541289600000}', "bad_value", "userId"),
    ('{"status":40000,"ts":1541289600000}', "bad_value", "status"),
    ('{"level":"trial","ts":1541289600000}', "too_wide", "level"),
    ('{"level":"éééé","ts":1541289600000}', "too_wide", "level"),
    ('{"a":1}{"b":2}', "malformed", None),
    ('{"ts":1,"ts":2}', "malformed", None),
])
def test_bad_lines_are_quarantined(spark, job, line, reason, column):
    job.stage(_sources(spark, log_lines=[LOG_LINES[0], line, "   "], song_files=SONG_FILES[:1]))
    assert job.table("staging_events").count() == 1
    q = job.wh.read("staging_events_rejects", QUARANTINE_EVENTS).collect()
    assert [(r.reason, r.column_name, r.record, r.line_number) for r in q] == [(reason, column, line, 2)]


def test_lines_of_an_unnamed_file_are_loaded(spark, job):
    sources = _sources(spark, log_lines=[LOG_LINES[0], "not json"])
    sources.log_lines = sources.log_lines.withColumn("source_file", F.lit(None).cast("string"))
    job.stage(sources)
    assert job.table("staging_events").count() == 1
    assert [r.line_number for r in job.wh.read("staging_events_rejects", QUARANTINE_EVENTS).collect()] == [2]


def test_bad_catalogue_file_is_quarantined(spark, job):
    job.stage(_sources(spark, log_lines=LOG_LINES[:1], song_files=[SONG_FILES[0], '{"artist_latitude":1000.0}']))
    assert job.table("staging_songs").count() == 1
    q = job.wh.read("staging_songs_rejects", QUARANTINE_EVENTS).collect()
    assert [(r.reason, r.column_name) for r in q] == [("bad_value", "artist_latitude")]


def test_missing_path_fails_before_loading(spark):
    from tunestar.sources.json_text import check_paths

    with pytest.raises(ValueError):
        check_paths(list(enumerate(PATHS[:17])), len(schemas.STAGING_EVENTS))


def test_matched_play_without_user_fails_the_write(spark, job):
    line = '{"artist":"North","song":"Alpha","page":"NextSong","userId":"","level":"free","ts":1541289600000}'
    job.stage(_sources(spark, log_lines=[line]))
    with pytest.raises(Exception):
        job.build(parts=("songplay",))
    assert job.table("songplay").count() == 0


def test_catalogue_row_without_artist_fails_the_songs_write(spark, job):
    body = '{"song_id":"SO0000000000000009","title":"Zeta","artist_name":"Nobody","duration":1.0}'
    job.stage(_sources(spark, log_lines=LOG_LINES[:1], song_files=[body]))
    with pytest.raises(Exception):
        job.build(parts=("songs",))
    assert job.table("songs").count() == 0
