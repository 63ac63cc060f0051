"""Folder trees of JSON files loaded into tables below a target; the records are made up for the test."""

from __future__ import annotations

import json
import sys

import pytest

from test_golden_etl import LOG_LINES, PATHS, SONG_FILES
from tunestar import __main__ as command_line


@pytest.fixture()
def feeds(tmp_path):
    days = {"log/2018/11/a.json": LOG_LINES[:4], "log/2018/12/deep/b.json": ["", *LOG_LINES[4:], '{"ts":1}]']}
    files = {name: "\n".join(lines) + "\n" for name, lines in days.items()}
    files |= {f"songs/A/{i}/song{i}.json": body for i, body in enumerate(SONG_FILES)}
    files["paths.json"] = json.dumps({"jsonpaths": PATHS})
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    return tmp_path


def test_folders_become_tables(spark, feeds, monkeypatch, capsys):
    arguments = ["--log", feeds / "log", "--json-paths", feeds / "paths.json", "--songs", feeds / "songs",
                 "--target", feeds / "star"]
    monkeypatch.setattr(sys, "argv", ["tunestar", "load_folders", *map(str, arguments)])
    command_line.main()
    assert "songplay" in capsys.readouterr().out
    sizes = {name: spark.read.parquet(str(feeds / "star" / name)).count()
             for name in ("songplay", "users", "songs", "artists", "time", "staging_songs_rejects")}
    assert sizes == {"songplay": 5, "users": 5, "songs": 5, "artists": 3, "time": 5, "staging_songs_rejects": 0}
    (bad,) = spark.read.parquet(str(feeds / "star" / "staging_events_rejects")).collect()
    assert bad.source_file.endswith("log/2018/12/deep/b.json")
    assert (bad.line_number, bad.record, bad.reason) == (5, '{"ts":1}]', "malformed")
    with pytest.raises(FileExistsError):
        command_line.main()
