"""Common inputs of the reports: staged rows, fact rows, plays of known listeners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.timeparts import from_epoch_millis
from tunestar.operators import staging, star
from tunestar.sources import tables


def known_user(col: str = "userId") -> Column:
    """A logged-in listener: ``userId`` is not blank."""
    return F.col(col).isNotNull() & ~F.col(col).rlike(r"^\s*$")


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the ``staging_events`` load accepts from the decoded log."""
    return staging.stage_listen_log(tables.listen_log(spark, data_dir)).accepted


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the ``staging_songs`` load accepts from the decoded catalogue."""
    return staging.stage_song_data(tables.song_data(spark, data_dir)).accepted


def fact_rows(spark: SparkSession, data_dir: str, catalogue_columns: tuple[str, ...] = ()) -> DataFrame:
    """The songplay fact (without ids) over the staged feeds.

    ``catalogue_columns`` adds columns of the matched catalogue row, named
    ``cat_<column>``.
    """
    events = staged_events(spark, data_dir)
    songs = staged_songs(spark, data_dir)
    cols = tuple(dict.fromkeys(("song_id", "artist_id") + catalogue_columns))
    m = star.match_plays(events, songs, catalogue_columns=cols)
    return m.select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("_cat_song_id").alias("song_id"),
        F.col("_cat_artist_id").alias("artist_id"),
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *[F.col(f"_cat_{c}").alias(f"cat_{c}") for c in catalogue_columns],
    )


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded log with ``start_time`` (UTC wall-clock) and ``day`` added."""
    df = tables.listen_log(spark, data_dir)
    return df.withColumn("start_time", from_epoch_millis("ts")).withColumn("day", F.to_date("start_time"))


def listener_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """``NextSong`` records of logged-in listeners, with ``user_id`` as int."""
    return (
        log(spark, data_dir)
        .where((F.col("page") == star.PLAY_PAGE) & known_user())
        .withColumn("user_id", F.col("userId").cast("int"))
    )


# DuckDB reference SQL for tests: the same inputs stated relationally over
# the raw tables (views named listen_log, song_data, ...).  Each report's SQL
# is a ``with`` list starting with the pieces it needs.
STAGED_EVENTS_SQL = """staged_events as (
  select artist as artist_name, auth, firstName, gender,
         cast(itemInSession as integer) as iteminSession, lastName,
         cast(trunc(length) as decimal(18,0)) as length, level, location, method, page,
         cast(trunc(registration) as decimal(18,0)) as registration,
         cast(sessionId as integer) as sessionId, song, cast(status as smallint) as status,
         epoch_ms(ts) as ts, userAgent,
         cast(case when trim(userId) = '' then null else userId end as integer) as userId,
         source_file
  from listen_log
  where coalesce(strlen(artist), 0) <= 500 and coalesce(strlen(auth), 0) <= 30
    and coalesce(strlen(firstName), 0) <= 50 and coalesce(strlen(gender), 0) <= 1
    and coalesce(strlen(lastName), 0) <= 50 and coalesce(strlen(level), 0) <= 4
    and coalesce(strlen(location), 0) <= 100 and coalesce(strlen(method), 0) <= 3
    and coalesce(strlen(page), 0) <= 40 and coalesce(strlen(song), 0) <= 300
    and coalesce(strlen(userAgent), 0) <= 200
    and (trim(userId) = '' or try_cast(userId as integer) is not null)
    and coalesce(itemInSession between -2147483648 and 2147483647, true)
    and coalesce(sessionId between -2147483648 and 2147483647, true)
    and coalesce(status between -32768 and 32767, true)
    and coalesce(abs(trunc(length)) < 1e18, true)
    and coalesce(abs(trunc(registration)) < 1e18, true)
)"""

STAGED_SONGS_SQL = """staged_songs as (
  select artist_id,
         cast(trunc(cast(artist_latitude as decimal(18,5)) * 10000) / 10000 as decimal(7,4)) as artist_latitude,
         cast(trunc(cast(artist_longitude as decimal(18,5)) * 10000) / 10000 as decimal(7,4)) as artist_longitude,
         artist_location, artist_name, song_id, title,
         cast(trunc(duration) as decimal(18,0)) as duration, cast(year as smallint) as year,
         source_file
  from song_data
  where coalesce(strlen(artist_id), 0) <= 18 and coalesce(strlen(artist_location), 0) <= 300
    and coalesce(strlen(artist_name), 0) <= 500 and coalesce(strlen(song_id), 0) <= 18
    and coalesce(strlen(title), 0) <= 300
    and coalesce(abs(trunc(cast(artist_latitude as decimal(18,5)) * 10000)) < 10000000, true)
    and coalesce(abs(trunc(cast(artist_longitude as decimal(18,5)) * 10000)) < 10000000, true)
    and coalesce(year between -32768 and 32767, true)
    and coalesce(abs(trunc(duration)) < 1e18, true)
)"""

FACT_SQL = """fact as (
  select e.ts as start_time, e.userId as user_id, e.level, s.song_id, s.artist_id,
         e.sessionId as session_id, e.location, e.userAgent as user_agent, s.year as cat_year
  from staged_events e join staged_songs s
    on e.artist_name = s.artist_name and e.song = s.title
  where e.page = 'NextSong'
)"""

LISTENER_PLAYS_SQL = """listener_plays as (
  select *, epoch_ms(ts) as start_time, cast(epoch_ms(ts) as date) as day,
         cast(userId as integer) as user_id
  from listen_log where page = 'NextSong' and trim(userId) <> ''
)"""

FACT_INPUTS_SQL = f"{STAGED_EVENTS_SQL},\n{STAGED_SONGS_SQL},\n{FACT_SQL}"
