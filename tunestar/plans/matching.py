"""Which song was played, how plays divide, and how late they arrive.

- ``resolve_played_songs``: one catalogue song for each play;
- ``songplay_cube``: plays and listeners with all subtotals;
- ``late_record_impact``: fact rows that came in later files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.timeparts import file_date
from tunestar.operators import staging, star
from tunestar.plans.inputs import FACT_INPUTS_SQL, fact_rows, staged_events, staged_songs
from tunestar.sources import tables

PLAY = ["user_id", "session_id", "start_time", "artist_name", "song"]


def _plain(text: Column) -> Column:
    return F.lower(F.trim(text))


def resolved(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``plays(artist_name, song, length, ...)`` with the one catalogue song that each refers to.

    Candidates have the same artist name and title; if there are none, the same
    after trimming blanks and lower-casing.  Of several, the one whose duration is
    nearest to the play's length wins, then the smallest ``song_id`` and ``artist_id``.

    The join is on distinct names, lengths and songs, not on plays: a song
    played by everybody is resolved once for each of its lengths.
    """
    keys = ["artist_name", "song", "length"]
    played = plays.select(*keys).where("artist_name is not null and song is not null").distinct()
    songs = catalogue.select(F.col("artist_name").alias("c_artist"), "title", "duration", "song_id", "artist_id").distinct()
    played = played.withColumn("p_artist", _plain(F.col("artist_name"))).withColumn("p_song", _plain(F.col("song")))
    songs = songs.withColumn("k_artist", _plain(F.col("c_artist"))).withColumn("k_song", _plain(F.col("title")))
    # Equal names are equal in plain form, too, so one join finds both kinds.
    pairs = played.join(songs, (F.col("p_artist") == F.col("k_artist")) & (F.col("p_song") == F.col("k_song")))
    spelt = ~((F.col("artist_name") == F.col("c_artist")) & (F.col("song") == F.col("title")))
    apart = F.abs(F.col("length") - F.col("duration"))
    best = pairs.groupBy(*keys).agg(F.min(F.struct(
        spelt.alias("spelt"), apart.isNull().alias("unknown"), apart.alias("apart"),
        F.col("song_id").isNull().alias("no_song"), "song_id", F.col("artist_id").isNull().alias("no_artist"), "artist_id")).alias("best"))
    best = best.select(*[F.col(k).alias(f"_{k}") for k in keys], "best")
    same = (F.col("artist_name") == F.col("_artist_name")) & (F.col("song") == F.col("_song")) & F.col("length").eqNullSafe(F.col("_length"))
    match = F.when(F.col("best").isNull(), "none").when(F.col("best.spelt"), "spelling").otherwise("exact")
    return plays.join(best, same, "left").select(plays["*"], "best.song_id", "best.artist_id", match.alias("match"))


def resolve_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with the one catalogue song it refers to, by exact names, then by spelling."""
    plays = star.plays(staged_events(spark, data_dir)).select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"), F.col("ts").alias("start_time"), "artist_name", "song", "length")
    return resolved(plays, staged_songs(spark, data_dir)).select(*PLAY, "song_id", "artist_id", "match")


RESOLVE_PLAYED_SONGS_SQL = f"""with {FACT_INPUTS_SQL},
plays as (select row_number() over () as play, * from staged_events where page = 'NextSong'),
pairs as (
  select p.play, s.song_id, s.artist_id, abs(p.length - s.duration) as apart,
         not (p.artist_name = s.artist_name and p.song = s.title) as spelt
  from plays p join staged_songs s
    on lower(trim(p.artist_name, ' ')) = lower(trim(s.artist_name, ' ')) and lower(trim(p.song, ' ')) = lower(trim(s.title, ' '))
),
best as (
  select *, row_number() over (partition by play order by spelt, apart nulls last, song_id nulls last, artist_id nulls last) as place from pairs
)
select userId as user_id, sessionId as session_id, ts as start_time, artist_name, song, b.song_id, b.artist_id,
       case when b.play is null then 'none' when spelt then 'spelling' else 'exact' end as match
from plays p left join best b on b.play = p.play and b.place = 1"""


def cube(fact: DataFrame) -> DataFrame:
    """Plays and distinct listeners of ``fact`` by every subset of month, level and artist.

    Rows are first counted for each listener, so a combination that holds
    most plays is spread over many tasks, and each subset is then summed up from these counts.
    """
    by_listener = fact.groupBy(F.to_date(F.date_trunc("month", "start_time")).alias("month"), "level", "artist_id", "user_id").agg(
        F.count(F.lit(1)).alias("plays"))
    axes = ["month", "level", "artist_id"]
    subsets = F.explode(F.array(*[
        F.struct(*[F.lit(bool(kept >> i & 1)).alias(name) for i, name in enumerate(("by_month", "by_level", "by_artist"))]) for kept in range(8)]))
    spread = by_listener.select("*", subsets.alias("kept")).select(
        "kept.*", *[F.when(F.col(f"kept.by_{name.removesuffix('_id')}"), F.col(name)).alias(name) for name in axes], "user_id", "plays")
    groups = ["by_month", "by_level", "by_artist", *axes]
    listeners = spread.groupBy(*groups, "user_id").agg(F.sum("plays").alias("plays"))
    return listeners.groupBy(*groups).agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"))


def songplay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact plays and listeners by month, level and artist with all subtotals."""
    return cube(fact_rows(spark, data_dir))


SONGPLAY_CUBE_SQL = f"""with {FACT_INPUTS_SQL},
f as (select cast(date_trunc('month', start_time) as date) as month, level, artist_id, user_id from fact)
select grouping(month) = 0 as by_month, grouping(level) = 0 as by_level, grouping(artist_id) = 0 as by_artist,
       month, level, artist_id, count(*) as plays, count(distinct user_id) as listeners
from f group by cube (month, level, artist_id)"""


def late_record_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many fact rows came in files dated later, and by how many days at most."""
    log = tables.listen_log(spark, data_dir)
    events = staging.accepted_with(staging.stage_listen_log(log), "source_file")
    fact = star.match_plays(events, staged_songs(spark, data_dir), catalogue_columns=())
    day = F.to_date("ts")
    late = F.greatest(F.datediff(file_date("source_file"), day), F.lit(0))
    counted = fact.select(day.alias("day"), F.coalesce(late, F.lit(0)).alias("late")).groupBy("day").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("late") > 0).alias("late_rows"), F.max("late").alias("max_days_late"))
    return counted.select("day", "fact_rows", "late_rows", (F.col("late_rows") / F.col("fact_rows")).alias("late_share"), "max_days_late")


LATE_RECORD_IMPACT_SQL = f"""with {FACT_INPUTS_SQL},
rows as (
  select cast(e.ts as date) as day,
         greatest(coalesce(try_cast(regexp_extract(e.source_file, '\\d{{4}}-\\d{{2}}-\\d{{2}}') as date) - cast(e.ts as date), 0), 0) as late
  from staged_events e join staged_songs s on e.artist_name = s.artist_name and e.song = s.title where e.page = 'NextSong'
)
select day, count(*) as fact_rows, count(*) filter (late > 0) as late_rows,
       count(*) filter (late > 0) / count(*) as late_share, max(late) as max_days_late
from rows group by day"""
