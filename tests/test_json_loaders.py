"""The raw JSON loaders against a brute-force Python reading of the same text."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_DOWN, Decimal

import pyarrow.parquet as pq
import pytest

from conftest import data_root
from tunestar.plans import star_jobs

EVENT_COLUMNS = ["artist_name", "auth", "firstName", "gender", "iteminSession", "lastName", "length", "level",
                 "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent",
                 "userId"]
WIDTHS = {"artist_name": 500, "auth": 30, "firstName": 50, "gender": 1, "lastName": 50, "level": 4,
          "location": 100, "method": 3, "page": 40, "song": 300, "userAgent": 200}
INT_RANGES = {"iteminSession": 2**31, "sessionId": 2**31, "status": 2**15, "userId": 2**31}


class Bad(Exception):
    pass


def _object(text: str) -> dict:
    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise Bad("malformed")
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=no_repeats)
    except (ValueError, Bad):
        raise Bad("malformed")
    if not isinstance(value, dict):
        raise Bad("malformed")
    return value


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _integer(v, limit):
    if v is None or (isinstance(v, str) and v.strip() == ""):
        return None
    s = str(v).strip()
    try:
        n = int(s)
    except ValueError:
        raise Bad("bad_value")
    if not -limit <= n < limit:
        raise Bad("bad_value")
    return n


def _decimal(v, places, limit):
    if v is None or (isinstance(v, str) and v.strip() == ""):
        return None
    try:
        d = Decimal(str(v).strip())
    except Exception:
        raise Bad("bad_value")
    q = d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_DOWN)
    if abs(q) >= limit:
        raise Bad("bad_value")
    return q


def expected_event(line: str):
    obj = _object(line)
    keys = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
            "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]
    raw = {c: obj.get(k) for c, k in zip(EVENT_COLUMNS, keys)}
    out, wide = {}, None
    for c in EVENT_COLUMNS:
        v = raw[c]
        if c in INT_RANGES:
            out[c] = _integer(v, INT_RANGES[c])
        elif c in ("length", "registration"):
            out[c] = _decimal(v, 0, Decimal(10) ** 18)
        elif c == "ts":
            out[c] = _integer(v, 2**63)
        else:
            out[c] = _text(v)
            if out[c] is not None and len(out[c].encode("utf-8")) > WIDTHS[c] and wide is None:
                wide = c
    if wide:
        raise Bad("too_wide")
    return out


def _row_key(values: dict) -> tuple:
    return tuple((values[c] is None, str(values[c])) for c in EVENT_COLUMNS)


def _as_expected(row) -> dict:
    out = row.asDict()
    if out["ts"] is not None:
        out["ts"] = int((out["ts"] - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_log_lines_by_paths(spark, scale):
    folder = data_root() / scale
    lines = pq.read_table(folder / "log_lines.parquet").column("line").to_pylist()
    accepted, counts = [], {}
    for line in lines:
        if line.strip() == "":
            continue
        try:
            accepted.append(expected_event(line))
        except Bad as err:
            counts[str(err)] = counts.get(str(err), 0) + 1
    got = [_as_expected(r) for r in star_jobs.load_staging_events_json(spark, str(folder)).collect()]
    assert sorted(map(_row_key, got)) == sorted(map(_row_key, accepted))
    reasons = {}
    for r in star_jobs.quarantine_bad_log_lines(spark, str(folder)).collect():
        reasons[r.reason] = reasons.get(r.reason, 0) + 1
    assert reasons == counts


SONG_COLUMNS = ["artist_id", "artist_latitude", "artist_longitude", "artist_location", "artist_name", "song_id",
                "title", "duration", "year"]
SONG_WIDTHS = {"artist_id": 18, "artist_location": 300, "artist_name": 500, "song_id": 18, "title": 300}


def expected_song(body: str) -> dict:
    obj = _object(body)
    out, wide = {}, None
    for c in SONG_COLUMNS:
        v = obj.get(c)
        if c in ("artist_latitude", "artist_longitude"):
            out[c] = _decimal(v, 4, Decimal(1000))
        elif c == "duration":
            out[c] = _decimal(v, 0, Decimal(10) ** 18)
        elif c == "year":
            out[c] = _integer(v, 2**15)
        else:
            out[c] = _text(v)
            if out[c] is not None and len(out[c].encode("utf-8")) > SONG_WIDTHS[c] and wide is None:
                wide = c
    if wide:
        raise Bad("too_wide")
    return out


def _song_key(values: dict) -> tuple:
    return tuple((values[c] is None, str(values[c])) for c in SONG_COLUMNS)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_song_files_by_name(spark, scale):
    folder = data_root() / scale
    bodies = pq.read_table(folder / "song_files.parquet").column("body").to_pylist()
    accepted = []
    for body in bodies:
        try:
            accepted.append(expected_song(body))
        except Bad:
            pass
    got = [r.asDict() for r in star_jobs.load_staging_songs_json(spark, str(folder)).collect()]
    assert sorted(map(_song_key, got)) == sorted(map(_song_key, accepted))
