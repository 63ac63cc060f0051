"""Declared tables of the star schema.

Each field carries its constraints in ``StructField.metadata``:

- ``width``     maximum length in UTF-8 bytes of a ``varchar(n)`` / ``char(n)``
- ``not_null``  the write fails when a row holds null here
- ``key``       declared primary key (audited, not enforced)
- ``sort_key``  storage order of the table
"""

from __future__ import annotations

from pyspark.sql import types as T


def _field(name: str, dtype: T.DataType, width: int | None = None, **flags) -> T.StructField:
    meta = {k: v for k, v in flags.items() if v}
    if width is not None:
        meta["width"] = width
    return T.StructField(name, dtype, True, meta)


SHORT = T.ShortType()
INT = T.IntegerType()
LONG = T.LongType()
STR = T.StringType()
NTZ = T.TimestampNTZType()
# Bare ``numeric`` is taken as 18 digits without a fraction; coordinates are numeric(7,4).
WHOLE = T.DecimalType(18, 0)
COORD = T.DecimalType(7, 4)

STAGING_EVENTS = T.StructType([
    _field("artist_name", STR, 500),
    _field("auth", STR, 30),
    _field("firstName", STR, 50),
    _field("gender", STR, 1),
    _field("iteminSession", INT),
    _field("lastName", STR, 50),
    _field("length", WHOLE),
    _field("level", STR, 4),
    _field("location", STR, 100),
    _field("method", STR, 3),
    _field("page", STR, 40),
    _field("registration", WHOLE),
    _field("sessionId", INT),
    _field("song", STR, 300),
    _field("status", SHORT),
    _field("ts", NTZ),
    _field("userAgent", STR, 200),
    _field("userId", INT),
])

STAGING_SONGS = T.StructType([
    _field("artist_id", STR, 18),
    _field("artist_latitude", COORD),
    _field("artist_longitude", COORD),
    _field("artist_location", STR, 300),
    _field("artist_name", STR, 500),
    _field("song_id", STR, 18),
    _field("title", STR, 300),
    _field("duration", WHOLE),
    _field("year", SHORT),
])

SONGPLAY = T.StructType([
    _field("songplay_id", LONG, key=True, identity=True),
    _field("start_time", NTZ, not_null=True, sort_key=True),
    _field("user_id", INT, not_null=True),
    _field("level", STR, 4),
    _field("song_id", STR, 18, not_null=True),
    _field("artist_id", STR, 18, not_null=True),
    _field("session_id", INT),
    _field("location", STR, 100),
    _field("user_agent", STR, 200),
])

USERS = T.StructType([
    _field("user_id", INT, key=True),
    _field("first_name", STR, 50),
    _field("last_name", STR, 50),
    _field("gender", STR, 1),
    _field("level", STR, 4, sort_key=True),
])

SONGS = T.StructType([
    _field("song_id", STR, 18, key=True),
    _field("title", STR, 300),
    _field("artist_id", STR, 18, not_null=True),
    _field("year", SHORT),
    _field("duration", WHOLE),
])

ARTISTS = T.StructType([
    _field("artist_id", STR, 18, key=True),
    _field("name", STR, 500),
    _field("location", STR, 300),
    _field("latitude", COORD),
    _field("longitude", COORD),
])

TIME = T.StructType([
    _field("start_time", NTZ, key=True),
    _field("hour", SHORT),
    _field("day", SHORT),
    _field("week", SHORT),
    _field("month", SHORT),
    _field("year", SHORT),
    _field("weekday", SHORT),
])

STAR_TABLES: dict[str, T.StructType] = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
    "songplay": SONGPLAY,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}

# Raw feeds as delivered (decoded records).
LISTEN_LOG = T.StructType([
    T.StructField("artist", STR), T.StructField("auth", STR),
    T.StructField("firstName", STR), T.StructField("gender", STR),
    T.StructField("itemInSession", LONG), T.StructField("lastName", STR),
    T.StructField("length", T.DoubleType()), T.StructField("level", STR),
    T.StructField("location", STR), T.StructField("method", STR),
    T.StructField("page", STR), T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", LONG), T.StructField("song", STR),
    T.StructField("status", LONG), T.StructField("ts", LONG),
    T.StructField("userAgent", STR), T.StructField("userId", STR),
    T.StructField("source_file", STR),
])

SONG_DATA = T.StructType([
    T.StructField("artist_id", STR), T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()), T.StructField("artist_location", STR),
    T.StructField("artist_name", STR), T.StructField("song_id", STR),
    T.StructField("title", STR), T.StructField("duration", T.DoubleType()),
    T.StructField("year", LONG), T.StructField("num_songs", LONG),
    T.StructField("source_file", STR),
])

USERS_CURRENT = T.StructType([
    T.StructField("user_id", INT), T.StructField("first_name", STR),
    T.StructField("last_name", STR), T.StructField("gender", STR),
    T.StructField("level", STR), T.StructField("first_seen", NTZ),
    T.StructField("last_seen", NTZ), T.StructField("plays", LONG),
])

SONGS_CURRENT = T.StructType([
    T.StructField("song_id", STR), T.StructField("title", STR),
    T.StructField("artist_id", STR), T.StructField("year", SHORT),
    T.StructField("duration", WHOLE), T.StructField("versions", LONG),
])


def widths(schema: T.StructType) -> dict[str, int]:
    """Declared byte widths of the string columns, in column order."""
    return {f.name: f.metadata["width"] for f in schema.fields if "width" in f.metadata}


def required(schema: T.StructType) -> list[str]:
    """Columns declared ``not null``."""
    return [f.name for f in schema.fields if f.metadata.get("not_null")]


def primary_key(schema: T.StructType) -> str | None:
    keys = [f.name for f in schema.fields if f.metadata.get("key")]
    return keys[0] if keys else None
