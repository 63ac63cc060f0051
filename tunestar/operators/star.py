"""Star-schema transforms over staged tables.

- ``songplay``: every ``NextSong`` play joined to every catalogue row with an
  equal artist name and title (many-to-many; null never matches);
- ``users``: one row per ``NextSong`` play with a known user, as logged;
- ``songs``: a projection of every catalogue row;
- ``artists``: distinct artist attribute combinations;
- ``time``: one row per fact row with its calendar parts.

The join is declared, not forced: Catalyst prunes both sides to the four or
nine columns needed and pushes ``page = 'NextSong'`` and the not-null key
filters into the scans; the planner (and AQE at run time) broadcasts the
catalogue only while it is measured below the broadcast threshold and falls
back to a sort-merge join beyond it, where AQE splits skewed key partitions.
The stored fact is built by ``numbered_songplay``, which matches songs before plays move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.functions.timeparts import calendar_parts
from tunestar.operators import identity

PLAY_PAGE = "NextSong"

SONGPLAY_COLUMNS = [f.name for f in schemas.SONGPLAY.fields if f.name != "songplay_id"]


def plays(events: DataFrame) -> DataFrame:
    """Staged events that are plays."""
    return events.where(F.col("page") == PLAY_PAGE)


def _match_keys(trim_trailing: bool):
    def key(c):
        return F.rtrim(F.col(c)) if trim_trailing else F.col(c)

    return key


def _keyed_plays(events: DataFrame, trim_trailing: bool) -> DataFrame:
    key = _match_keys(trim_trailing)
    return plays(events).select("*", key("artist_name").alias("_k_artist"), key("song").alias("_k_title"))


def _keyed_catalogue(catalogue: DataFrame, trim_trailing: bool, columns: tuple[str, ...]) -> DataFrame:
    key = _match_keys(trim_trailing)
    return catalogue.select(
        *[F.col(c).alias(f"_cat_{c}") for c in columns],
        key("artist_name").alias("_c_artist"),
        key("title").alias("_c_title"),
    )


def _join_catalogue(left: DataFrame, right: DataFrame) -> DataFrame:
    same = (F.col("_k_artist") == F.col("_c_artist")) & (F.col("_k_title") == F.col("_c_title"))
    return left.join(right, same, "inner").drop("_c_artist", "_c_title")


def match_plays(events: DataFrame, catalogue: DataFrame, trim_trailing_blanks: bool = False,
                catalogue_columns: tuple[str, ...] = ("song_id", "artist_id")) -> DataFrame:
    """Plays joined to catalogue rows by (artist name, title).

    Exact comparison by default.  With ``trim_trailing_blanks`` trailing spaces
    are ignored on both sides (leading blanks, case and Unicode form still
    count); output values stay untrimmed.
    """
    left = _keyed_plays(events, trim_trailing_blanks)
    return _join_catalogue(left, _keyed_catalogue(catalogue, trim_trailing_blanks, catalogue_columns)).drop("_k_artist", "_k_title")


def _fact_columns(carried: tuple[str, ...]) -> list:
    return [
        F.col("ts").alias("start_time"),
        F.col("userId").cast("int").alias("user_id"),
        F.col("level"),
        F.col("_cat_song_id").alias("song_id"),
        F.col("_cat_artist_id").alias("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        *carried,
    ]


def songplay(events: DataFrame, catalogue: DataFrame, trim_trailing_blanks: bool = False, carried: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows without ids, in declared column order, then the ``carried`` columns of ``events``."""
    return match_plays(events, catalogue, trim_trailing_blanks).select(*_fact_columns(carried))


def numbered_songplay(events: DataFrame, catalogue: DataFrame, start: int = 0, trim_trailing_blanks: bool = False,
                      carried: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`songplay` in the order of their start time, with dense ids from ``start`` in front.

    Each play moves once, to its range of time, however large the catalogue is: the
    distinct songs played in a range are matched first, and their matches move to the range too.
    """
    song = [identity.RANGE, "_k_artist", "_k_title"]
    cuts = identity.cut_points(plays(events), "ts")
    placed = identity.in_ranges(_keyed_plays(events, trim_trailing_blanks), "ts", cuts)
    played = placed.groupBy(*song).agg(F.count(F.lit(1)).alias("_plays"))
    matches = _join_catalogue(played, _keyed_catalogue(catalogue, trim_trailing_blanks, ("song_id", "artist_id")))
    counts = {r[0]: r[1] for r in matches.groupBy(identity.RANGE).agg(F.sum("_plays")).collect()}
    ranges = len(cuts) + 1
    fact = placed.repartitionById(ranges, identity.RANGE).join(matches.repartitionById(ranges, identity.RANGE), song)
    return identity.number_ranges(fact.select(identity.RANGE, *_fact_columns(carried)), "songplay_id", "start_time", counts, start)


def users(events: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per play with a known user; a user repeats once per play.  ``carried`` columns of ``events`` follow."""
    return plays(events).where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *carried,
    )


def songs(catalogue: DataFrame) -> DataFrame:
    """Every catalogue row, duplicates kept."""
    return catalogue.select("song_id", "title", "artist_id", "year", "duration")


def artists(catalogue: DataFrame) -> DataFrame:
    """Distinct (id, name, location, latitude, longitude); nulls compare equal."""
    return catalogue.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time(fact: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per fact row: start time and its calendar parts, then the ``carried`` columns of ``fact``."""
    return fact.select("start_time", *calendar_parts("start_time"), *carried)
