"""Played songs and subtotals on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from tunestar.plans import matching


def test_one_song_for_each_play(spark):
    songs = [("North", "Alpha", 200, "S2", "A1"), ("North", "Alpha", 200, "S2", "A1"), ("North", "Alpha", 204, "S1", "A1"),
             ("North", "alpha ", 202, "S0", "A1"), ("Söder", "Beta", None, "S4", "A2"), ("Söder", "Beta", 999, "S5", "A2"),
             (None, "Gamma", 1, "S6", "A3")]
    catalogue = spark.createDataFrame(songs, "artist_name string, title string, duration int, song_id string, artist_id string")
    plays = [(1, "North", "Alpha", 201), (2, "North", "Alpha", 202), (3, "North", "Alpha", None), (4, " north", "ALPHA", 202), (5, "Söder", "Beta", 1),
             (6, "Soder", "Beta", 1), (7, None, "Gamma", 1), (8, "North", "Alpha", 201), (8, "North", "Alpha", 201)]
    got = matching.resolved(spark.createDataFrame(plays, "play int, artist_name string, song string, length int"), catalogue)
    # Exact names win over a nearer duration; ties and unknown lengths go to the smallest id.
    assert sorted((r.play, r.song_id, r.match) for r in got.collect()) == [
        (1, "S2", "exact"), (2, "S1", "exact"), (3, "S1", "exact"), (4, "S0", "spelling"), (5, "S5", "exact"), (6, None, "none"),
        (7, None, "none"), (8, "S2", "exact"), (8, "S2", "exact")]


def test_null_level_is_no_subtotal(spark):
    at = dt.datetime(2021, 1, 31, 23)
    rows = [(at, None, "A", 1), (at, "paid", "A", 1), (at, "paid", "B", 2)]
    fact = spark.createDataFrame(rows, "start_time timestamp_ntz, level string, artist_id string, user_id int")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in matching.cube(fact).collect()}
    month = dt.date(2021, 1, 1)
    assert len(got) == 1 + 1 + 2 + 2 + 2 + 2 + 3 + 3
    assert got[False, True, False, None, None, None] == (1, 1)
    assert got[False, False, False, None, None, None] == (3, 2)
    assert got[True, False, True, month, None, "A"] == (2, 1)
