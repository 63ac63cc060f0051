"""Dimension maintenance: one-row-per-key dimensions, merges and level history.

A merge writes only the rows of the listeners or songs that a batch touches, as
a delta on top of the stored ones, and from time to time all of them as a new
base.  Loads are named after their batch, so a replayed batch is recognised and
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.functions.timeparts import calendar_parts, file_date, from_epoch_millis, to_epoch_millis
from tunestar.operators import dims, staging
from tunestar.operators.sequences import with_previous
from tunestar.plans.inputs import FACT_INPUTS_SQL as _FI
from tunestar.plans.inputs import STAGED_SONGS_SQL as _SS
from tunestar.plans.inputs import fact_rows, known_user, staged_songs
from tunestar.session import fresh_folder
from tunestar.sinks.warehouse import Warehouse
from tunestar.sources import json_text, tables

HOUR_MS = 3_600_000
BATCH_SPLIT = "2021-01-01"


def users_current_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listener with the attributes of the latest record, written keyed by user_id."""
    dim = dims.users_current(tables.listen_log(spark, data_dir))
    wh = Warehouse(spark, fresh_folder(spark, "users-current"))
    wh.write_snapshot(dim, "users_current", sort_by=["user_id"])
    return wh.read_latest("users_current", schemas.USERS_CURRENT)


def merge_users(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch's per-user summary into a stored one (both in ``users_current`` layout).

    The latest record wins with the tie rule of :func:`dims.users_current`;
    first/last seen widen and plays add up.  The merge is associative, so
    merging batch by batch equals building from the whole log.
    """
    both = stored.unionByName(batch)
    tie = [F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))
           for c in ("level", "first_name", "last_name", "gender")]
    key = F.struct((-to_epoch_millis("last_seen")).alias("t"), *tie)
    attrs = F.struct("first_name", "last_name", "gender", "level")
    out = both.groupBy("user_id").agg(
        F.min_by(attrs, key).alias("a"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("plays").cast("bigint").alias("plays"),
    )
    return out.select(
        "user_id", "a.first_name", "a.last_name", "a.gender", "a.level", "first_seen", "last_seen", "plays"
    )


class KeyedDimension:
    """A one-row-per-key table kept as a base snapshot plus small delta loads.

    A batch writes rows only for the keys it touches (merged with their stored
    rows), so its cost follows the batch, not the dimension.  Reading takes
    each key's row from the newest load holding it.  Every ``compact_every``
    deltas the current rows are written as a new base, which bounds the
    number of loads a read combines.  Steps are named after the batch, so a
    replayed batch is recognised and skipped.
    """

    def __init__(self, wh: Warehouse, table: str, schema, key: list[str],
                 merge, compact_every: int = 16):
        self.wh, self.table, self.schema, self.key = wh, table, schema, key
        self.merge, self.compact_every = merge, compact_every

    def _live_loads(self) -> list[tuple[str, str, int]]:
        self.wh.refresh()
        loads = self.wh.loads(self.table)
        bases = [i for i, (step, _, _) in enumerate(loads) if step.startswith("base-")]
        return loads[bases[-1]:] if bases else loads

    def current(self) -> DataFrame:
        loads = [entry for entry in self._live_loads() if entry[1]]
        if not loads:
            return self.wh.spark.createDataFrame([], self.schema)
        parts = [
            self.wh.spark.read.schema(self.schema).parquet(f"{self.wh.root}/{location}").withColumn("_seq", F.lit(i))
            for i, (_, location, _) in enumerate(loads)
        ]
        tagged = parts[0]
        for part in parts[1:]:
            tagged = tagged.unionByName(part)
        if len(parts) == 1:
            return tagged.drop("_seq")
        cols = [f.name for f in self.schema.fields]
        newest = tagged.groupBy(*self.key).agg(
            F.max_by(F.struct(*[c for c in cols if c not in self.key]), F.col("_seq")).alias("_row")
        )
        return newest.select(*self.key, *[F.col(f"_row.{c}").alias(c) for c in cols if c not in self.key])

    def applied(self, batch_id: str) -> bool:
        return any(step in (f"base-{batch_id}", f"delta-{batch_id}") for step, _, _ in self.wh.loads(self.table))

    def apply(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge ``batch`` (rows in the table's layout) into the dimension; False if already applied."""
        self.wh.refresh()
        if self.applied(batch_id):
            return False
        stored = self.current()
        touched = batch.select(*self.key).distinct()
        merged = self.merge(stored.join(touched, self.key, "left_semi"), batch)
        deltas = len(self._live_loads())
        if deltas >= self.compact_every:
            whole = stored.join(touched, self.key, "left_anti").unionByName(merged)
            self.wh.append(whole, self.table, f"base-{batch_id}", sort_by=self.key)
        else:
            self.wh.append(merged, self.table, f"delta-{batch_id}", sort_by=self.key)
        return True


def users_dimension(wh: Warehouse) -> KeyedDimension:
    return KeyedDimension(wh, "users_current", schemas.USERS_CURRENT, ["user_id"], merge_users)


def apply_users_batch(wh: Warehouse, batch_log: DataFrame, batch_id: str) -> bool:
    """Merge a batch of log records into the stored users dimension; False if already applied."""
    return users_dimension(wh).apply(dims.users_current(batch_log), batch_id)


def upsert_users_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from log files before the split date, then merge the rest."""
    log = tables.listen_log(spark, data_dir)
    early = file_date("source_file") < F.lit(BATCH_SPLIT).cast("date")
    wh = Warehouse(spark, fresh_folder(spark, "users-upsert"))
    apply_users_batch(wh, log.where(early), "before-" + BATCH_SPLIT)
    apply_users_batch(wh, log.where(~early), "from-" + BATCH_SPLIT)
    # A replay of the same batch is recognised and changes nothing.
    apply_users_batch(wh, log.where(~early), "from-" + BATCH_SPLIT)
    return users_dimension(wh).current()


def users_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods during which a listener's level stayed the same (a type-2 history)."""
    lg = tables.listen_log(spark, data_dir).where(known_user() & F.col("level").isNotNull())
    rows = lg.select(F.col("userId").cast("int").alias("user_id"), "ts", "level").distinct()
    prev = with_previous(rows, ["user_id"], F.floor(F.col("ts") / HOUR_MS),
                         [F.col("ts"), F.col("level")], ["level"])
    starts = prev.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    # The next period's start: the previous row in descending time order.
    nxt = with_previous(starts.select("user_id", "ts", "level"), ["user_id"],
                        -F.floor(F.col("ts") / HOUR_MS), [F.col("ts"), F.col("level")],
                        ["ts"], prefix="next_", descending=True)
    out = nxt.select(
        "user_id", "level",
        from_epoch_millis("ts").alias("valid_from"),
        from_epoch_millis("next_ts").alias("valid_to"),
        F.col("next_ts").isNull().alias("is_current"),
    )
    wh = Warehouse(spark, fresh_folder(spark, "level-history"))
    wh.write_snapshot(out, "users_level_history", sort_by=["user_id", "valid_from"])
    return wh.read_latest("users_level_history", out.schema)


def songs_dim_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per song id from the staged catalogue (last file wins), with versions."""
    res = staging.stage_song_data(tables.song_data(spark, data_dir))
    staged = staging.accepted_with(res, "source_file")
    dim = dims.songs_current(staged)
    wh = Warehouse(spark, fresh_folder(spark, "songs-dim"))
    wh.write_snapshot(dim, "songs_current", sort_by=["song_id"])
    return wh.read_latest("songs_current", schemas.SONGS_CURRENT)


def merge_songs(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge newer catalogue records (staged, with ``source_file``) into a songs dimension.

    A song in the batch takes the batch's chosen record; its versions grow by
    the batch's distinct records that differ from the stored one.
    """
    chosen = dims.songs_current(batch).drop("versions")
    rec_cols = list(dims.SONG_RECORD)
    batch_recs = batch.select("song_id", *rec_cols).distinct()
    s = stored.select("song_id", F.struct(*rec_cols).alias("_old"), "versions")
    added = batch_recs.join(s, "song_id", "left").groupBy("song_id").agg(
        F.count_if(F.col("_old").isNull() | ~F.struct(*rec_cols).eqNullSafe(F.col("_old"))).alias("_new")
    )
    updated = chosen.join(added, "song_id").join(s.select("song_id", "versions"), "song_id", "left").select(
        "song_id", *rec_cols, (F.coalesce("versions", F.lit(0)) + F.col("_new")).cast("bigint").alias("versions")
    )
    kept = stored.join(chosen.select("song_id"), "song_id", "left_anti")
    return kept.unionByName(updated)


def upsert_songs_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly delivered catalogue files into the songs dimension built from the decoded feed."""
    wh = Warehouse(spark, fresh_folder(spark, "songs-upsert"))
    res = staging.stage_song_data(tables.song_data(spark, data_dir))
    wh.append(dims.songs_current(staging.accepted_with(res, "source_file")), "songs_current", "base-decoded",
              sort_by=["song_id"])
    files = json_text.stage_song_files(tables.song_files(spark, data_dir))
    batch = staging.accepted_with(files, "path").withColumnRenamed("path", "source_file")
    songs = KeyedDimension(wh, "songs_current", schemas.SONGS_CURRENT, ["song_id"], merge_songs)
    songs.apply(batch, "song_files")
    songs.apply(batch, "song_files")  # a replayed batch is recognised and skipped
    return songs.current()


def artists_dim_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist id with the most informative catalogue values."""
    dim = dims.artists_current(staged_songs(spark, data_dir))
    wh = Warehouse(spark, fresh_folder(spark, "artists-dim"))
    wh.write_snapshot(dim, "artists_current", sort_by=["artist_id"])
    return wh.read_latest("artists_current", dim.schema)


def time_dim_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct play start time with its parts and number of fact rows."""
    fact = fact_rows(spark, data_dir)
    per = fact.groupBy("start_time").agg(F.count(F.lit(1)).alias("plays"))
    dim = per.select("start_time", *calendar_parts("start_time"), "plays")
    wh = Warehouse(spark, fresh_folder(spark, "time-distinct"))
    wh.write_snapshot(dim, "time_distinct", sort_by=["start_time"])
    return wh.read_latest("time_distinct", dim.schema)


# -- DuckDB reference SQL (tests compare each job with it) -------------------
USERS_CURRENT_DIM_SQL = """with k as (select *, cast(userId as integer) as user_id from listen_log where trim(userId) <> ''),
r as (select *, row_number() over (partition by user_id order by ts desc, level nulls last,
                                   firstName nulls last, lastName nulls last, gender nulls last) as rn from k),
a as (select user_id, min(ts) as f, max(ts) as l, count(*) filter (where page = 'NextSong') as plays
      from k group by user_id)
select r.user_id, r.firstName as first_name, r.lastName as last_name, r.gender, r.level,
       epoch_ms(a.f) as first_seen, epoch_ms(a.l) as last_seen, a.plays
from r join a using (user_id) where r.rn = 1"""

# Merging the later files into the dimension of the earlier ones equals the
# dimension of the whole log.
UPSERT_USERS_DIM_SQL = USERS_CURRENT_DIM_SQL

USERS_LEVEL_HISTORY_SQL = """with r as (select distinct cast(userId as integer) as user_id, ts, level
           from listen_log where trim(userId) <> '' and level is not null),
o as (select *, lag(level) over (partition by user_id order by ts, level) as pl from r),
s as (select user_id, ts, level from o where pl is null or pl <> level),
n as (select *, lead(ts) over (partition by user_id order by ts, level) as nts from s)
select user_id, level, epoch_ms(ts) as valid_from, epoch_ms(nts) as valid_to, nts is null as is_current from n"""

SONGS_DIM_DEDUP_SQL = f"""with {_SS},
d as (select distinct song_id, source_file, title, artist_id, year, duration from staged_songs),
r as (select *, row_number() over (partition by song_id order by source_file desc nulls last,
                                   duration desc nulls last, year desc nulls last, title desc nulls last,
                                   artist_id desc nulls last) as rn,
             count(distinct (title, artist_id, year, duration)) over (partition by song_id) as versions
      from d)
select song_id, title, artist_id, year, duration, versions from r where rn = 1"""

ARTISTS_DIM_DEDUP_SQL = f"""with {_SS},
ids as (select distinct artist_id from staged_songs),
nm as (select artist_id, artist_name as name from (
  select artist_id, artist_name, row_number() over (partition by artist_id order by count(*) desc, artist_name) as rn
  from staged_songs where artist_name is not null group by artist_id, artist_name) where rn = 1),
lc as (select artist_id, artist_location as location from (
  select artist_id, artist_location,
         row_number() over (partition by artist_id order by count(*) desc, artist_location) as rn
  from staged_songs where artist_location is not null and artist_location <> ''
  group by artist_id, artist_location) where rn = 1),
co as (select artist_id, artist_latitude as latitude, artist_longitude as longitude from (
  select artist_id, artist_latitude, artist_longitude,
         row_number() over (partition by artist_id order by count(*) desc, artist_latitude, artist_longitude) as rn
  from staged_songs where artist_latitude is not null and artist_longitude is not null
  group by artist_id, artist_latitude, artist_longitude) where rn = 1),
va as (select artist_id, count(*) as variants from (
  select distinct artist_id, artist_name, artist_location, artist_latitude, artist_longitude from staged_songs)
  group by artist_id)
select ids.artist_id, nm.name, lc.location, co.latitude, co.longitude, va.variants
from ids left join nm using (artist_id) left join lc using (artist_id) left join co using (artist_id)
left join va using (artist_id)"""

TIME_DIM_DISTINCT_SQL = f"""with {_FI}
select start_time, cast(hour(start_time) as smallint) as hour, cast(day(start_time) as smallint) as day,
       cast(week(start_time) as smallint) as week, cast(month(start_time) as smallint) as month,
       cast(year(start_time) as smallint) as year, cast(dayofweek(start_time) as smallint) as weekday,
       count(*) as plays
from fact group by start_time"""
