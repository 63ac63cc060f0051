"""Staging and star-schema jobs over a data folder of raw feeds.

Each function takes ``(spark, data_dir)``, runs its job in a fresh warehouse
folder below the session's shared root, and returns the stored result read
back from Parquet (lazily; nothing is collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.operators import constraints, identity, staging, star
from tunestar.plans.etl import QUARANTINE_EVENTS, Sources, StarJob, new_job
from tunestar.plans.inputs import FACT_INPUTS_SQL as _FI
from tunestar.plans.inputs import STAGED_EVENTS_SQL as _SE
from tunestar.plans.inputs import STAGED_SONGS_SQL as _SS
from tunestar.session import fresh_folder
from tunestar.sources import json_text, tables


def _job(spark: SparkSession, label: str) -> StarJob:
    job = new_job(spark, fresh_folder(spark, label))
    job.reset()
    return job


def decoded_sources(spark: SparkSession, data_dir: str, log: bool = True, songs: bool = True) -> Sources:
    return Sources(
        listen_log=tables.listen_log(spark, data_dir) if log else None,
        song_data=tables.song_data(spark, data_dir) if songs else None,
    )


def text_sources(spark: SparkSession, data_dir: str, log: bool = True, songs: bool = True) -> Sources:
    return Sources(
        log_lines=tables.log_lines(spark, data_dir) if log else None,
        json_paths=json_text.read_path_list(tables.json_paths(spark, data_dir)) if log else None,
        song_files=tables.song_files(spark, data_dir) if songs else None,
    )


# -- staging loads -----------------------------------------------------------

def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the decoded listening log into ``staging_events``; rejects are quarantined."""
    job = _job(spark, "load-events")
    job.stage(decoded_sources(spark, data_dir, songs=False))
    return job.table("staging_events")


def load_staging_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw log lines by the ordered JSON path list into ``staging_events``."""
    job = _job(spark, "load-events-json")
    job.stage(text_sources(spark, data_dir, songs=False))
    return job.table("staging_events")


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage decoded catalogue records into ``staging_songs``."""
    job = _job(spark, "load-songs")
    job.stage(decoded_sources(spark, data_dir, log=False))
    return job.table("staging_songs")


def load_staging_songs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw catalogue files, keys matched by name, into ``staging_songs``."""
    job = _job(spark, "load-songs-json")
    job.stage(text_sources(spark, data_dir, log=False))
    return job.table("staging_songs")


# -- star builds -------------------------------------------------------------

def _staged(spark: SparkSession, data_dir: str, label: str, log: bool = True, songs: bool = True) -> StarJob:
    job = _job(spark, label)
    job.stage(decoded_sources(spark, data_dir, log=log, songs=songs))
    return job


def build_songplay_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays matched to the catalogue, with dense ids, stored in start_time order."""
    job = _staged(spark, data_dir, "songplay")
    job.build(parts=("songplay",))
    return job.table("songplay")


def songplay_trimmed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songplay fact with trailing blanks ignored when matching artist and title."""
    job = _staged(spark, data_dir, "songplay-trimmed")
    job.build(parts=("songplay",), trim_trailing_blanks=True)
    return job.table("songplay")


def songplay_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with song, artist, listener and time attributes, one row per fact row.

    Each dimension joined has one row per key (songs and artists de-duplicated,
    listeners at their latest record), so no fact row is multiplied.  The
    wide table is stored range-partitioned and sorted by start time.
    """
    from tunestar.operators import dims

    job = _staged(spark, data_dir, "enriched")
    job.build(parts=("songplay",))
    fact = job.table("songplay")
    res = staging.stage_song_data(tables.song_data(spark, data_dir))
    songs = dims.songs_current(staging.accepted_with(res, "source_file")).select(
        "song_id", "title", "year", "duration"
    )
    artists = dims.artists_current(res.accepted).select("artist_id", F.col("name").alias("artist_name"))
    users = dims.users_current(tables.listen_log(spark, data_dir)).select(
        "user_id", "first_name", "last_name", "gender"
    )
    # Fact rows move once, to their range of time; the attributes of what a range holds move there too.
    cuts = identity.cut_points(fact, "start_time")
    placed = identity.in_ranges(fact, "start_time", cuts)
    played = placed.select(identity.RANGE, "song_id", "artist_id").distinct().join(songs, "song_id", "left").join(artists, "artist_id", "left")
    listeners = placed.select(identity.RANGE, "user_id").distinct().join(users, "user_id", "left")
    placed, played, listeners = (df.repartitionById(len(cuts) + 1, identity.RANGE) for df in (placed, played, listeners))
    wide = (
        placed.join(played, [identity.RANGE, "song_id", "artist_id"], "left")
        .join(listeners, [identity.RANGE, "user_id"], "left")
        .select(
            "songplay_id", "start_time", "user_id", "level", "song_id", "title", "year", "duration",
            "artist_id", "artist_name", "first_name", "last_name", "gender", "session_id",
            F.hour("start_time").cast("smallint").alias("hour"),
            F.weekofyear("start_time").cast("smallint").alias("week"),
            (F.dayofweek("start_time") - 1).cast("smallint").alias("weekday"),
        )
    )
    job.wh.append(wide, "songplay_enriched", "enriched", sort_by=["start_time"])
    return job.wh.read("songplay_enriched", wide.schema)


def build_users_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One users row per play with a known user, stored in level order."""
    job = _staged(spark, data_dir, "users", songs=False)
    job.build(parts=("users",), catalogue=job.spark.createDataFrame([], schemas.STAGING_SONGS))
    return job.table("users")


def build_songs_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged catalogue row projected to the songs table."""
    job = _staged(spark, data_dir, "songs", log=False)
    job.build(parts=("songs",), events=job.spark.createDataFrame([], schemas.STAGING_EVENTS))
    return job.table("songs")


def build_artists_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artist attribute combinations of the staged catalogue."""
    job = _staged(spark, data_dir, "artists", log=False)
    job.build(parts=("artists",), events=job.spark.createDataFrame([], schemas.STAGING_EVENTS))
    return job.table("artists")


def build_time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One time row per stored fact row."""
    job = _staged(spark, data_dir, "time")
    job.build(parts=("songplay", "time"))
    return job.table("time")


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both decoded feeds, build all five star tables, report rows added."""
    job = _staged(spark, data_dir, "star")
    added = job.build()
    return spark.createDataFrame(list(added.items()), "table_name string, rows_added bigint")


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job from every raw feed: reset, stage both forms of both feeds, build, audit."""
    job = _job(spark, "etl")
    sources = decoded_sources(spark, data_dir)
    text = text_sources(spark, data_dir)
    sources.log_lines, sources.json_paths, sources.song_files = text.log_lines, text.json_paths, text.song_files
    job.stage(sources)
    job.build()
    job.wh.append(key_audit_of(job), "key_audit", "run1-audit")
    return job.counts()


def rerun_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage-and-build twice without a reset: every table grows as appends do."""
    root = fresh_folder(spark, "rerun")
    first = new_job(spark, root, run_id="run1")
    first.reset()
    for run in ("run1", "run2"):
        job = new_job(spark, root, run_id=run)
        job.stage(decoded_sources(spark, data_dir))
        job.build()
    return new_job(spark, root).counts()


def key_audit_of(job: StarJob) -> DataFrame:
    parts = []
    for name in ("users", "songs", "artists", "time", "songplay"):
        schema = schemas.STAR_TABLES[name]
        parts.append(constraints.repeated_keys(job.table(name), name, schemas.primary_key(schema)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values repeated in the star tables after one run; rows untouched."""
    job = _staged(spark, data_dir, "audit")
    job.build()
    return key_audit_of(job)


# -- record-level jobs -------------------------------------------------------

def play_catalogue_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw NextSong records matched to raw catalogue rows by artist and title."""
    log = tables.listen_log(spark, data_dir).withColumnRenamed("artist", "artist_name")
    cat = tables.song_data(spark, data_dir)
    m = star.match_plays(log, cat, catalogue_columns=("song_id", "artist_id", "duration"))
    return m.select(
        "ts", "userId", "sessionId",
        F.col("_cat_song_id").alias("song_id"),
        F.col("_cat_artist_id").alias("artist_id"),
        F.col("_cat_duration").alias("duration"),
    )


def surrogate_key_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense, deterministic 64-bit ids 0..n-1 over the matched play set."""
    return identity.dense_id(play_catalogue_join(spark, data_dir), "songplay_id")


def epoch_millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct log time as a zone-free UTC timestamp."""
    from tunestar.functions.timeparts import from_epoch_millis

    ts = tables.listen_log(spark, data_dir).select("ts").where(F.col("ts").isNotNull()).distinct()
    return ts.select("ts", from_epoch_millis("ts").alias("start_time"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each distinct play time."""
    from tunestar.functions import timeparts

    plays = tables.listen_log(spark, data_dir).where(F.col("page") == star.PLAY_PAGE)
    t = plays.select(timeparts.from_epoch_millis("ts").alias("start_time")).where(
        F.col("start_time").isNotNull()
    ).distinct()
    return t.select("start_time", *timeparts.calendar_parts("start_time"))


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in the required columns of the candidate songplay and songs rows."""
    src = decoded_sources(spark, data_dir)
    events = staging.stage_listen_log(src.listen_log).accepted
    catalogue = staging.stage_song_data(src.song_data).accepted
    fact = star.songplay(events, catalogue)
    return constraints.null_report({
        "songplay": (fact, ["start_time", "user_id", "song_id", "artist_id"]),
        "songs": (star.songs(catalogue), ["artist_id"]),
    })


# Staging column -> (raw log column, declared width in bytes).
LOG_WIDTHS = {
    name: ("artist" if name == "artist_name" else name, width)
    for name, width in schemas.widths(schemas.STAGING_EVENTS).items()
}


def width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest UTF-8 length and over-width count of each raw log string column."""
    return constraints.width_report(tables.listen_log(spark, data_dir), LOG_WIDTHS)


def quarantine_bad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected non-blank raw log line with its first reason, stored as a quarantine."""
    job = _job(spark, "quarantine")
    job.stage(text_sources(spark, data_dir, songs=False))
    q = job.wh.read("staging_events_rejects", QUARANTINE_EVENTS)
    return q.select("source_file", "line_number", "reason", "column_name", F.col("record").alias("line"))


def strict_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing staging: a feed with any bad record adds nothing."""
    job = _job(spark, "strict")
    src = decoded_sources(spark, data_dir)
    rows = []
    feeds = (
        ("staging_events", staging.stage_listen_log(src.listen_log)),
        ("staging_songs", staging.stage_song_data(src.song_data)),
    )
    for table, result in feeds:
        bad = result.annotated.where(F.col(staging.REASON).isNotNull()).count()
        if bad:
            rows.append((table, "failed", 0, bad))
            break
        added = job._write(result.accepted, table, "strict")
        rows.append((table, "loaded", added, 0))
    return spark.createDataFrame(rows, "table_name string, outcome string, rows_added bigint, bad_rows bigint")


def staging_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, rejected and blank records per feed and source file."""
    log = staging.stage_listen_log(tables.listen_log(spark, data_dir))
    log_counts = log.annotated.groupBy(F.col("_raw_source_file").alias("source_file")).agg(
        F.count_if(F.col(staging.REASON).isNull()).alias("accepted"),
        F.count_if(F.col(staging.REASON).isNotNull()).alias("rejected"),
        F.lit(0).cast("bigint").alias("blank"),
    ).withColumn("feed", F.lit("log"))

    lines = tables.log_lines(spark, data_dir)
    paths = json_text.read_path_list(tables.json_paths(spark, data_dir))
    blank = json_text.is_blank(F.col("line"))
    text = json_text.stage_log_lines(lines.where(~blank), paths)
    text_counts = text.annotated.groupBy(F.col("_raw_source_file").alias("source_file")).agg(
        F.count_if(F.col(staging.REASON).isNull()).alias("accepted"),
        F.count_if(F.col(staging.REASON).isNotNull()).alias("rejected"),
    )
    blanks = lines.groupBy("source_file").agg(F.count_if(blank).alias("blank"))
    text_counts = blanks.join(text_counts, "source_file", "left").select(
        "source_file",
        F.coalesce("accepted", F.lit(0)).alias("accepted"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        "blank",
    ).withColumn("feed", F.lit("log_text"))

    songs = json_text.stage_song_files(tables.song_files(spark, data_dir))
    song_counts = songs.annotated.groupBy(F.col("_raw_path").alias("source_file")).agg(
        F.count_if(F.col(staging.REASON).isNull()).alias("accepted"),
        F.count_if(F.col(staging.REASON).isNotNull()).alias("rejected"),
        F.lit(0).cast("bigint").alias("blank"),
    ).withColumn("feed", F.lit("song_text"))

    cols = ["feed", "source_file", "accepted", "rejected", "blank"]
    report = log_counts.select(cols).unionByName(text_counts.select(cols)).unionByName(song_counts.select(cols))
    job = _job(spark, "load-report")
    job.wh.append(report, "staging_load_report", "report")
    return job.wh.read("staging_load_report", report.schema)


# -- DuckDB reference SQL (tests compare each job with it) -------------------
_EVENT_COLUMNS = ("artist_name, auth, firstName, gender, iteminSession, lastName, length, level, location, "
                  "method, page, registration, sessionId, song, status, ts, userAgent, userId")
_SONG_COLUMNS = ("artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, "
                 "duration, year")
_PARTS = ("cast(hour(start_time) as smallint) as hour, cast(day(start_time) as smallint) as day, "
          "cast(week(start_time) as smallint) as week, cast(month(start_time) as smallint) as month, "
          "cast(year(start_time) as smallint) as year, cast(dayofweek(start_time) as smallint) as weekday")

LOAD_STAGING_EVENTS_SQL = f"with {_SE}\nselect {_EVENT_COLUMNS} from staged_events"

LOAD_STAGING_SONGS_SQL = f"with {_SS}\nselect {_SONG_COLUMNS} from staged_songs"

BUILD_USERS_DIM_SQL = f"""with {_SE}
select userId as user_id, firstName as first_name, lastName as last_name, gender, level
from staged_events where page = 'NextSong' and userId is not null"""

BUILD_SONGS_DIM_SQL = f"with {_SS}\nselect song_id, title, artist_id, year, duration from staged_songs"

BUILD_ARTISTS_DIM_SQL = f"""with {_SS}
select distinct artist_id, artist_name as name, artist_location as location,
       artist_latitude as latitude, artist_longitude as longitude
from staged_songs"""

BUILD_TIME_DIM_SQL = f"with {_FI}\nselect start_time, {_PARTS} from fact"

BUILD_STAR_SQL = f"""with {_FI}
select 'songplay' as table_name, count(*) as rows_added from fact
union all select 'users', count(*) from staged_events where page = 'NextSong' and userId is not null
union all select 'songs', count(*) from staged_songs
union all select 'artists', count(*) from (select distinct artist_id, artist_name, artist_location,
                                                  artist_latitude, artist_longitude from staged_songs)
union all select 'time', count(*) from fact"""

RERUN_ETL_APPEND_SQL = f"""with {_FI},
c as (select (select count(*) from staged_events) as e, (select count(*) from staged_songs) as s,
             (select count(*) from fact) as p,
             (select count(*) from staged_events where page = 'NextSong' and userId is not null) as u,
             (select count(*) from (select distinct artist_id, artist_name, artist_location,
                                           artist_latitude, artist_longitude from staged_songs)) as a)
select 'staging_events' as table_name, 2 * e as row_count from c
union all select 'staging_songs', 2 * s from c
union all select 'songplay', 5 * p from c
union all select 'users', 3 * u from c
union all select 'songs', 3 * s from c
union all select 'artists', 2 * a from c
union all select 'time', 6 * p from c"""

KEY_AUDIT_SQL = f"""with {_FI},
users as (select userId as user_id from staged_events where page = 'NextSong' and userId is not null),
artists as (select distinct artist_id, artist_name, artist_location, artist_latitude, artist_longitude
            from staged_songs)
select 'users' as table_name, cast(user_id as varchar) as key_value, count(*) as copies
  from users group by user_id having count(*) > 1
union all select 'songs', song_id, count(*) from staged_songs where song_id is not null
  group by song_id having count(*) > 1
union all select 'artists', artist_id, count(*) from artists where artist_id is not null
  group by artist_id having count(*) > 1
union all select 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*) from fact
  group by start_time having count(*) > 1"""

PLAY_CATALOGUE_JOIN_SQL = """select l.ts, l.userId, l.sessionId, s.song_id, s.artist_id, s.duration
from listen_log l join song_data s on l.artist = s.artist_name and l.song = s.title
where l.page = 'NextSong'"""

EPOCH_MILLIS_TO_TIMESTAMP_SQL = """select distinct ts, epoch_ms(ts) as start_time from listen_log where ts is not null"""

CALENDAR_PARTS_SQL = f"""select start_time, {_PARTS}
from (select distinct epoch_ms(ts) as start_time from listen_log where page = 'NextSong' and ts is not null)"""

NOT_NULL_CHECK_SQL = f"""with {_FI},
c as (select 'songplay' as table_name, 'start_time' as column_name, count(*) filter (where start_time is null) as null_rows from fact
      union all select 'songplay', 'user_id', count(*) filter (where user_id is null) from fact
      union all select 'songplay', 'song_id', count(*) filter (where song_id is null) from fact
      union all select 'songplay', 'artist_id', count(*) filter (where artist_id is null) from fact
      union all select 'songs', 'artist_id', count(*) filter (where artist_id is null) from staged_songs)
select table_name, column_name, null_rows, null_rows = 0 as passes from c"""

WIDTH_CHECK_SQL = """select column_name, width, max_bytes, over_width from (
""" + "\nunion all\n".join(
    f"  select '{target}' as column_name, {width} as width, cast(max(strlen({source})) as integer) as max_bytes, "
    f"count(*) filter (where strlen({source}) > {width}) as over_width from listen_log"
    for target, (source, width) in LOG_WIDTHS.items()
) + "\n)"
