"""How listeners move on: from page to page, from song to song, from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.timeparts import from_epoch_millis
from tunestar.operators import star
from tunestar.plans.inputs import log


def session_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many sessions go from Home to a play, and from an advert to the Upgrade page.

    Only the first and last place of each page in a session matter, so sessions
    are aggregated, never sorted.
    """
    place = F.struct("ts", "itemInSession")

    def first(page: str):
        return F.min(F.when(F.col("page") == page, place))

    def last(page: str):
        return F.max(F.when(F.col("page") == page, place))

    sessions = log(spark, data_dir).where(F.col("userId") != "").groupBy("userId", "sessionId").agg(
        F.to_date(from_epoch_millis(F.min("ts"))).alias("day"),
        first("Home").alias("home"), last(star.PLAY_PAGE).alias("play"),
        first("Roll Advert").alias("advert"), last("Upgrade").alias("upgrade"),
    )
    counts = sessions.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("home").alias("home_sessions"),
        F.count_if(F.col("play") > F.col("home")).alias("home_play_sessions"),
        F.count("advert").alias("advert_sessions"),
        F.count_if(F.col("upgrade") > F.col("advert")).alias("advert_upgrade_sessions"),
    )
    return counts.withColumns({
        "home_play_share": F.col("home_play_sessions") / F.col("sessions"),
        "advert_upgrade_share": F.col("advert_upgrade_sessions") / F.col("sessions"),
    })


def skip_proxy_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song, how often the next play in a session of the mobile player starts before the song could have ended."""
    plays = spark.read.parquet(f"{data_dir}/mobile_log.parquet").where(
        (F.col("page") == star.PLAY_PAGE) & (F.col("userId") != "")
    ).distinct()
    # Plays at the same place of a session share the next one: the smallest greater place.
    session = ["userId", "sessionId"]
    places = plays.select(*session, "ts", "itemInSession").distinct()
    following = places.withColumn(
        "next_ts", F.lead("ts").over(Window.partitionBy(*session).orderBy("ts", "itemInSession"))
    ).where(F.col("next_ts").isNotNull())
    keys = [*session, "ts", "itemInSession"]
    following = following.select(*[F.col(c).alias(f"_{c}") for c in keys], "next_ts")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    named = F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("length").isNotNull()
    followed = plays.where(named).join(following, same).select(
        "artist", "song", (F.col("next_ts") - F.col("ts") < F.col("length").cast("bigint") * 1000).alias("skipped")
    )
    return followed.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("followed_plays"), F.count_if("skipped").alias("early_skips")
    ).withColumn("skip_share", F.col("early_skips") / F.col("followed_plays"))


def registration_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of registration and later month, how many of the listeners play and how much."""
    rows = log(spark, data_dir).where(F.col("userId") != "")

    def month_of(millis):
        return F.trunc(F.to_date(from_epoch_millis(millis)), "month")

    cohorts = rows.groupBy("userId").agg(F.min("registration").cast("bigint").alias("registered")).where(
        F.col("registered").isNotNull()
    ).select("userId", month_of("registered").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row for each listener and month before the join: heavy listeners are small by then.
    monthly = rows.where(F.col("page") == star.PLAY_PAGE).groupBy("userId", month_of("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    active = monthly.join(cohorts, "userId").where(F.col("month") >= F.col("cohort_month")).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_listeners"), F.sum("plays").alias("plays")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_listeners", "plays", (F.col("plays") / F.col("cohort_size")).alias("plays_per_listener"),
    )


# DuckDB SQL that states the same results, for tests.
SESSION_FUNNEL_DAILY_SQL = """with r as (select *, {'t': ts, 'i': itemInSession} as place from listen_log where userId <> ''),
s as (select userId, sessionId, cast(epoch_ms(min(ts)) as date) as day, bool_or(page = 'Home') as home,
             bool_or(page = 'Roll Advert') as advert from r group by all),
f as (select distinct a.userId, a.sessionId, a.page from r a join r b using (userId, sessionId)
      where (a.page, b.page) in (('Home', 'NextSong'), ('Roll Advert', 'Upgrade')) and b.place > a.place)
select day, count(*) as sessions, count_if(home) as home_sessions, count(p.page) as home_play_sessions,
       count_if(advert) as advert_sessions, count(u.page) as advert_upgrade_sessions,
       count(p.page) / count(*) as home_play_share, count(u.page) / count(*) as advert_upgrade_share
from s left join f p on p.userId = s.userId and p.sessionId = s.sessionId and p.page = 'Home'
       left join f u on u.userId = s.userId and u.sessionId = s.sessionId and u.page = 'Roll Advert'
group by day"""

SKIP_PROXY_BY_SONG_SQL = """with p as (select distinct * from mobile_log where page = 'NextSong' and userId <> ''),
n as (select a.artist, a.song, a.length, a.ts,
             (select min({'t': b.ts, 'i': b.itemInSession}) from p b where b.userId = a.userId and b.sessionId = a.sessionId
              and {'t': b.ts, 'i': b.itemInSession} > {'t': a.ts, 'i': a.itemInSession}) as next
      from p a where a.artist is not null and a.song is not null and a.length is not null)
select artist, song, count(*) as followed_plays, count_if(next.t - ts < 1000 * trunc(length)) as early_skips,
       count_if(next.t - ts < 1000 * trunc(length)) / count(*) as skip_share
from n where next is not null group by artist, song"""

REGISTRATION_COHORT_ACTIVITY_SQL = """with c as (
  select userId, cast(date_trunc('month', epoch_ms(cast(min(registration) as bigint))) as date) as cohort_month
  from listen_log where userId <> '' and registration is not null group by userId),
z as (select cohort_month, count(*) as cohort_size from c group by cohort_month),
p as (select userId, cast(date_trunc('month', epoch_ms(ts)) as date) as month from listen_log where page = 'NextSong')
select cohort_month, month, cast(date_diff('month', cohort_month, month) as integer) as months_since, cohort_size,
       count(distinct userId) as active_listeners, count(*) as plays, count(*) / cohort_size as plays_per_listener
from p join c using (userId) join z using (cohort_month) where month >= cohort_month group by cohort_month, month, cohort_size"""
