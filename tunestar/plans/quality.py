"""Data-quality reports: repeated records, join misses and fan-out, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import star
from tunestar.plans.inputs import FACT_INPUTS_SQL as _FI
from tunestar.plans.inputs import staged_events, staged_songs
from tunestar.sinks.warehouse import Warehouse
from tunestar.session import fresh_folder
from tunestar.sources import tables


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played (artist, title) pairs that match no catalogue row, with plays and listeners."""
    plays = star.plays(staged_events(spark, data_dir))
    keys = staged_songs(spark, data_dir).select(
        F.col("artist_name").alias("_a"), F.col("title").alias("_t")
    ).where(F.col("_a").isNotNull() & F.col("_t").isNotNull()).distinct()
    missed = plays.join(
        keys, (plays.artist_name == keys._a) & (plays.song == keys._t), "left_anti"
    )
    return missed.groupBy("artist_name", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("users")
    )


def match_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """(artist, title) keys matched by plays that have two or more catalogue rows."""
    cat = staged_songs(spark, data_dir).where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
    per_key = cat.groupBy("artist_name", "title").agg(
        F.count(F.lit(1)).alias("catalogue_rows"), F.count_distinct("song_id").alias("song_ids")
    ).where(F.col("catalogue_rows") >= 2)
    plays = star.plays(staged_events(spark, data_dir)).groupBy(
        F.col("artist_name"), F.col("song").alias("title")
    ).agg(F.count(F.lit(1)).alias("plays"))
    j = per_key.join(plays, ["artist_name", "title"])
    return j.select(
        "artist_name", "title", "catalogue_rows", "song_ids", "plays",
        (F.col("plays") * F.col("catalogue_rows")).alias("fact_rows"),
    )


def _copies_together(log: DataFrame) -> DataFrame:
    """Deal out records so that equal ones meet in one task.

    Most records are unique: looking for copies before that would hold a whole input split in memory.
    """
    return log.repartition(*log.columns)


def duplicate_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: records delivered more than once and the extra rows."""
    lg = tables.listen_log(spark, data_dir)
    copies = _copies_together(lg).groupBy(*lg.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return copies.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"),
    )


#: Records that one task compares; it holds them in memory.
TASK_ROWS = 200_000


def dedup_listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clean copy of the log with exact repeats removed, written as a table.

    The number of tasks grows with the log, so that the memory of each doesn't.
    """
    lg = tables.listen_log(spark, data_dir)
    clean = lg.repartition(lg.count() // TASK_ROWS + 1, *lg.columns).distinct()
    wh = Warehouse(spark, fresh_folder(spark, "dedup-log"))
    wh.append(clean, "listen_log_clean", "dedup")
    return wh.read("listen_log_clean", lg.schema)


def catalogue_song_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids whose raw catalogue records disagree on title, artist, duration or year."""
    sd = tables.song_data(spark, data_dir)
    rec = F.struct("title", "artist_id", "duration", "year")
    out = sd.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(rec).alias("variants"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        F.count_distinct("source_file").alias("files"),
    )
    return out.where(F.col("variants") >= 2)


def artist_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids with several attribute variants, and names shared by several ids."""
    sd = tables.song_data(spark, data_dir)
    variants = (
        sd.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
        .distinct()
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= 2)
        .select(F.lit("id_variants").alias("kind"), F.col("artist_id").alias("subject"), "count")
    )
    shared = (
        sd.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(F.count_distinct("artist_id").alias("count"))
        .where(F.col("count") >= 2)
        .select(F.lit("shared_name").alias("kind"), F.col("artist_name").alias("subject"), "count")
    )
    return variants.unionByName(shared)


def catalogue_never_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue songs that no staged play matched."""
    cat = staged_songs(spark, data_dir)
    matched = star.match_plays(staged_events(spark, data_dir), cat).select(
        F.col("_cat_song_id").alias("song_id")
    ).distinct()
    # The attributes come from one of the song's rows: the smallest by
    # (title, artist_id, artist_name), so the choice is reproducible.
    rec = F.struct("title", "artist_id", "artist_name")
    per_song = cat.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("catalogue_rows"), F.min_by(rec, rec).alias("r")
    )
    return per_song.join(matched, "song_id", "left_anti").select(
        "song_id", "r.title", "r.artist_id", "r.artist_name", "catalogue_rows"
    )


# -- DuckDB reference SQL (tests compare each report with it) ----------------
_LOG_COLUMNS = "artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId, source_file"

UNMATCHED_PLAYS_SQL = f"""with {_FI}
select artist_name, song, count(*) as plays, count(distinct userId) as users
from staged_events e
where page = 'NextSong' and not exists (
  select 1 from staged_songs s where s.artist_name = e.artist_name and s.title = e.song)
group by artist_name, song"""

MATCH_FANOUT_SQL = f"""with {_FI},
k as (select artist_name, title, count(*) as catalogue_rows, count(distinct song_id) as song_ids
      from staged_songs where artist_name is not null and title is not null
      group by artist_name, title having count(*) >= 2),
p as (select artist_name, song as title, count(*) as plays from staged_events where page = 'NextSong'
      group by artist_name, song)
select k.artist_name, k.title, k.catalogue_rows, k.song_ids, p.plays, p.plays * k.catalogue_rows as fact_rows
from k join p on k.artist_name = p.artist_name and k.title = p.title"""

DUPLICATE_LOG_RECORDS_SQL = f"""select source_file, count(*) as distinct_records, cast(sum(n - 1) as bigint) as extra_rows
from (select source_file, count(*) as n from listen_log group by {_LOG_COLUMNS} having count(*) > 1)
group by source_file"""

DEDUP_LISTEN_LOG_SQL = "select distinct * from listen_log"

CATALOGUE_SONG_CONFLICTS_SQL = """select song_id, count(*) as records,
       count(distinct (title, artist_id, duration, year)) as variants,
       min(duration) as min_duration, max(duration) as max_duration, count(distinct source_file) as files
from song_data group by song_id having count(distinct (title, artist_id, duration, year)) >= 2"""

ARTIST_ATTRIBUTE_CONFLICTS_SQL = """select 'id_variants' as kind, artist_id as subject, count(*) as count
from (select distinct artist_id, artist_name, artist_location, artist_latitude, artist_longitude from song_data)
group by artist_id having count(*) >= 2
union all
select 'shared_name' as kind, artist_name as subject, count(distinct artist_id) as count
from song_data where artist_name is not null group by artist_name having count(distinct artist_id) >= 2"""

CATALOGUE_NEVER_PLAYED_SQL = f"""with {_FI},
r as (select song_id, title, artist_id, artist_name,
             row_number() over (partition by song_id order by title nulls first, artist_id nulls first,
                                artist_name nulls first) as rn,
             count(*) over (partition by song_id) as catalogue_rows
      from staged_songs)
select song_id, title, artist_id, artist_name, catalogue_rows from r
where rn = 1 and song_id not in (select distinct song_id from fact)"""
