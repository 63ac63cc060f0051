"""Listening reports over the raw log: activity, sessions, streaks and retention.

All are aggregations with map-side partial aggregation.  Per-listener ordered
logic goes through :func:`tunestar.operators.sequences.with_previous` (buckets by
hour), or first reduces to one row per (listener, day), which is bounded by the
log's time span, so a listener holding a tenth of the log never lands in one
task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.timeparts import from_epoch_millis, to_epoch_millis
from tunestar.operators import star
from tunestar.operators.quantiles import exact_median
from tunestar.operators.sequences import distinct_in_buckets, with_previous
from tunestar.plans.inputs import LISTENER_PLAYS_SQL as _LP
from tunestar.plans.inputs import known_user, listener_plays, log
from tunestar.sources import tables

HOUR_MS = 3_600_000


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners per UTC day, all and per level, and plays."""
    p = listener_plays(spark, data_dir)
    return p.groupBy("day").agg(
        F.count_distinct("userId").alias("active_users"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
        F.count_distinct(F.when(F.col("level") == "free", F.col("userId"))).alias("free_users"),
        F.count(F.lit(1)).alias("plays"),
    )


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and first-time listeners per calendar month, and plays."""
    p = listener_plays(spark, data_dir).withColumn("month", F.trunc("day", "month"))
    first = p.groupBy("userId").agg(F.min("month").alias("first_month"))
    per_month = p.groupBy("month").agg(
        F.count_distinct("userId").alias("active_users"), F.count(F.lit(1)).alias("plays")
    )
    new = first.groupBy(F.col("first_month").alias("month")).agg(F.count(F.lit(1)).alias("new_users"))
    return per_month.join(new, "month", "left").select(
        "month", "active_users", F.coalesce("new_users", F.lit(0)).alias("new_users"), "plays"
    )


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's listeners split into first-time and returning."""
    days = listener_plays(spark, data_dir).select("userId", "day").distinct()
    first = days.groupBy("userId").agg(F.min("day").alias("first_day"))
    d = days.join(first, "userId")
    return d.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
        F.count_if(F.col("day") > F.col("first_day")).alias("returning_users"),
        F.count(F.lit(1)).alias("active_users"),
    )


def page_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, listeners and sessions per (page, auth)."""
    lg = log(spark, data_dir)
    user = F.when(known_user(), F.col("userId"))
    return lg.groupBy("page", "auth").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(user).alias("users"),
        F.count_distinct(F.col("userId"), F.col("sessionId")).alias("sessions"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    )


def error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, failed requests and guest records per day, with the failure rate."""
    lg = log(spark, data_dir)
    is_error = (F.col("status") == 404) | (F.col("page") == "Error")
    out = lg.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(is_error, F.lit(False))).alias("errors"),
        F.count_if(~known_user()).alias("guest_records"),
    )
    return out.withColumn("error_rate", F.col("errors") / F.col("records"))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per listener region (the code after the last ', ' of the location)."""
    from tunestar.functions.text import region

    lg = log(spark, data_dir).where(F.col("page") == star.PLAY_PAGE)
    return lg.groupBy(region("location").alias("region")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(known_user(), F.col("userId"))).alias("users"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
    )


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per client platform read from the user agent."""
    from tunestar.functions.text import platform

    lg = log(spark, data_dir).where(F.col("page") == star.PLAY_PAGE)
    return lg.groupBy(platform("userAgent").alias("platform")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(known_user(), F.col("userId"))).alias("users"),
        (F.count_if(F.col("level") == "paid") / F.count(F.lit(1))).alias("paid_share"),
    )


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: plays, distinct songs and artists, seconds played, first/last play, sessions."""
    p = listener_plays(spark, data_dir)
    song = F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(), F.struct("artist", "song"))
    return p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(song).alias("distinct_songs"),
        F.count_distinct("artist").alias("distinct_artists"),
        F.sum("length").alias("seconds_played"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
        F.count_distinct("sessionId").alias("sessions"),
    )


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's longest run of consecutive days with a play.

    Works on distinct (listener, day) pairs, at most one per day of the log's
    span per listener; consecutive days share ``day - row_number``.
    """
    days = listener_plays(spark, data_dir).select("user_id", "day").distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    runs = days.withColumn("_grp", F.date_sub("day", F.row_number().over(w).cast("int")))
    streaks = runs.groupBy("user_id", "_grp").agg(
        F.count(F.lit(1)).alias("len"), F.min("day").alias("start")
    )
    best = streaks.groupBy("user_id").agg(
        F.min_by(F.struct("len", "start"), F.struct((-F.col("len")).alias("n"), F.col("start"))).alias("b"),
        F.sum("len").alias("active_days"),
    )
    return best.select(
        "user_id",
        F.col("b.len").cast("int").alias("longest_streak"),
        F.col("b.start").alias("streak_start"),
        F.col("active_days").cast("bigint").alias("active_days"),
    )


def session_records(spark: SparkSession, data_dir: str, logged_in_only: bool = False) -> DataFrame:
    """One row per (userId, sessionId) with start, end, counts, duration, level."""
    lg = log(spark, data_dir)
    if logged_in_only:
        lg = lg.where(known_user())
    level_rank = F.when(F.col("level") == "paid", 2).when(F.col("level") == "free", 1).otherwise(0)
    return lg.groupBy("userId", "sessionId").agg(
        F.min("start_time").alias("session_start"),
        F.max("start_time").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("page") == star.PLAY_PAGE).alias("plays"),
        ((F.max("ts") - F.min("ts")) / 1000.0).alias("duration_seconds"),
        F.max("itemInSession").alias("max_item"),
        F.max_by("level", F.struct("ts", level_rank)).alias("level"),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session: who, start, end, records, plays, duration, last item, level."""
    return session_records(spark, data_dir)


def session_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (day, level): sessions, mean plays, mean/median/max minutes."""
    s = session_records(spark, data_dir, logged_in_only=True)
    s = s.withColumn("day", F.to_date("session_start")).withColumn("minutes", F.col("duration_seconds") / 60.0)
    stats = s.groupBy("day", "level").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("plays").alias("avg_plays"),
        F.avg("minutes").alias("avg_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    medians = exact_median(s, ["day", "level"], "minutes", "median_minutes")
    return stats.join(medians, ["day", "level"], "left").select(
        "day", "level", "sessions", "avg_plays", "avg_minutes", "median_minutes", "max_minutes"
    )


def hourly_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour of the span, logged-in sessions open in it and their listeners.

    Each session contributes one row per hour it spans; the hour grid is
    generated over the span (a fixed, small range) so empty hours give 0.
    """
    s = session_records(spark, data_dir, logged_in_only=True)
    # Hours are numbered from the epoch so the grid never depends on a time zone.
    first_h = F.floor(to_epoch_millis("session_start") / HOUR_MS)
    last_h = F.floor(to_epoch_millis("session_end") / HOUR_MS)
    hours = s.select("userId", F.explode(F.sequence(first_h, last_h)).alias("_h"))
    counts = hours.groupBy("_h").agg(
        F.count(F.lit(1)).alias("open_sessions"), F.count_distinct("userId").alias("open_users")
    )
    span = s.agg(F.min(first_h).alias("lo"), F.max(last_h).alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("_h"))
    grid = grid.join(counts, "_h", "left").withColumn("hour_start", from_epoch_millis(F.col("_h") * HOUR_MS))
    return grid.select(
        "hour_start",
        F.coalesce("open_sessions", F.lit(0)).cast("bigint").alias("open_sessions"),
        F.coalesce("open_users", F.lit(0)).cast("bigint").alias("open_users"),
    )


def rolling_7day_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays, plays over the trailing 7 days, and distinct listeners over them."""
    p = listener_plays(spark, data_dir)
    daily = p.groupBy("day").agg(F.count(F.lit(1)).alias("plays"))
    # Each (listener, day) pair counts towards that day and the six after it.
    pairs = p.select("userId", "day").distinct()
    spread = pairs.select("userId", F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"))
    users7 = spread.groupBy("day").agg(F.count_distinct("userId").alias("users_7d"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    g = grid.join(daily, "day", "left").withColumn("plays", F.coalesce("plays", F.lit(0)).cast("bigint"))
    # The grid is one row per day of the span: a small ordered window.
    w = Window.orderBy("day").rowsBetween(-6, 0)
    g = g.withColumn("plays_7d", F.sum("plays").over(w).cast("bigint"))
    return g.join(users7, "day", "left").select(
        "day", "plays", "plays_7d", F.coalesce("users_7d", F.lit(0)).cast("bigint").alias("users_7d")
    )


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners by week of first play, and how many play again in each later week."""
    from tunestar.functions.timeparts import week_monday

    weeks = listener_plays(spark, data_dir).select("userId", week_monday("start_time").alias("week")).distinct()
    cohort = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohort, "userId").withColumn(
        "weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    out = active.groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("users"))
    return out.join(sizes, "cohort_week").withColumn(
        "retention", F.col("users") / F.col("cohort_size")
    ).select("cohort_week", "weeks_since", "users", "cohort_size", "retention")


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of level between a listener's consecutive records.

    Records that agree in all columns kept here follow each other with one level and page,
    so it makes no difference whether they are repeats.
    """
    rows = tables.listen_log(spark, data_dir).where(known_user() & F.col("level").isNotNull()).select(
        F.col("userId").cast("int").alias("user_id"), "ts", "itemInSession", "level", "page", "sessionId", "source_file"
    )
    prev = with_previous(
        distinct_in_buckets(rows, ["user_id"], F.floor(F.col("ts") / HOUR_MS)), ["user_id"], F.col("bucket"),
        [F.col("ts"), F.col("itemInSession"), F.col("level"), F.col("page"), F.col("sessionId"),
         F.col("source_file")],
        ["level", "page"],
    )
    changed = prev.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
    direction = (
        F.when((F.col("prev_level") == "free") & (F.col("level") == "paid"), "upgrade")
        .when((F.col("prev_level") == "paid") & (F.col("level") == "free"), "downgrade")
        .otherwise("other")
    )
    return changed.select(
        "user_id",
        from_epoch_millis("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
        F.col("prev_page").alias("previous_page"),
        direction.alias("direction"),
    )


def user_inactivity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: number of gaps between consecutive plays, longest and median gap."""
    plays = tables.listen_log(spark, data_dir).where(
        (F.col("page") == star.PLAY_PAGE) & known_user()
    ).withColumn("user_id", F.col("userId").cast("int"))
    rows = distinct_in_buckets(plays, ["user_id"], F.floor(F.col("ts") / HOUR_MS))
    prev = with_previous(rows.select("user_id", "ts", "bucket"), ["user_id"], F.col("bucket"), [F.col("ts")], ["ts"])
    gaps = prev.where(F.col("prev_ts").isNotNull()).select(
        "user_id",
        ((F.col("ts") - F.col("prev_ts")) / HOUR_MS).alias("gap_hours"),
        from_epoch_millis("prev_ts").alias("gap_start"),
    )
    stats = gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.max("gap_hours").alias("longest_gap_hours"),
        F.min_by("gap_start", F.struct((-F.col("gap_hours")).alias("g"), F.col("gap_start"))).alias("longest_gap_start"),
    )
    medians = exact_median(gaps, ["user_id"], "gap_hours", "median_gap_hours")
    return stats.join(medians, "user_id")


def following_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that follow another in a listening session, with its artist and song as ``prev_artist`` and ``prev_song``."""
    plays = tables.listen_log(spark, data_dir).where(
        (F.col("page") == star.PLAY_PAGE) & known_user()
        & F.col("artist").isNotNull() & F.col("song").isNotNull()
    )
    order = ["itemInSession", "ts", "artist", "song", "source_file", "level", "length"]
    session = ["userId", "sessionId"]
    rows = distinct_in_buckets(plays, session, F.floor(F.col("itemInSession") / 1000)).select(*session, "bucket", *order)
    prev = with_previous(rows, session, F.col("bucket"), [F.col(c) for c in order], ["artist", "song"])
    return prev.where(F.col("prev_artist").isNotNull())


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one song follows another within a listening session."""
    return following_plays(spark, data_dir).groupBy(
        F.col("prev_artist").alias("from_artist"), F.col("prev_song").alias("from_song"),
        F.col("artist").alias("to_artist"), F.col("song").alias("to_song"),
    ).agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("userId").alias("users"))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners who cancelled: when, activity before, level at cancel, records after."""
    lg = log(spark, data_dir).where(known_user())
    cancel = lg.where(F.col("page") == "Cancellation Confirmation")
    level_rank = F.when(F.col("level") == "paid", 0).when(F.col("level") == "free", 1).otherwise(2)
    first = cancel.groupBy("userId").agg(
        F.min("ts").alias("cancel_ts"),
        F.min_by("level", F.struct("ts", level_rank)).alias("level_at_cancel"),
    )
    j = lg.join(first, "userId")
    before = F.col("ts") < F.col("cancel_ts")
    out = j.groupBy("userId", "cancel_ts", "level_at_cancel").agg(
        F.count_if(before & (F.col("page") == star.PLAY_PAGE)).alias("plays_before"),
        F.count_distinct(F.when(before, F.col("day"))).alias("active_days"),
        F.count_if(F.col("ts") > F.col("cancel_ts")).alias("later_records"),
    )
    return out.select(
        F.col("userId").cast("int").alias("user_id"),
        from_epoch_millis("cancel_ts").alias("cancelled_at"),
        "plays_before", "active_days", "level_at_cancel", "later_records",
    )


def late_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file with late records: rows, late rows and the largest delay in days."""
    from tunestar.functions.timeparts import file_date

    lg = log(spark, data_dir)
    late_days = F.datediff(file_date("source_file"), F.col("day"))
    out = lg.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late_days > 0).alias("late_rows"),
        F.max(F.when(late_days > 0, late_days)).cast("int").alias("max_days_late"),
    )
    return out.where(F.col("late_rows") > 0)


# -- DuckDB reference SQL (tests compare each report with it) ----------------

DAILY_ACTIVE_USERS_SQL = f"""with {_LP}
select day, count(distinct userId) as active_users,
       count(distinct case when level = 'paid' then userId end) as paid_users,
       count(distinct case when level = 'free' then userId end) as free_users,
       count(*) as plays
from listener_plays group by day"""

MONTHLY_ACTIVE_USERS_SQL = f"""with {_LP},
m as (select userId, cast(date_trunc('month', day) as date) as month from listener_plays),
f as (select userId, min(month) as month from m group by userId),
n as (select month, count(*) as new_users from f group by month),
a as (select month, count(distinct userId) as active_users, count(*) as plays from m group by month)
select a.month, a.active_users, coalesce(n.new_users, 0) as new_users, a.plays
from a left join n using (month)"""

NEW_VS_RETURNING_DAILY_SQL = f"""with {_LP},
d as (select distinct userId, day from listener_plays),
f as (select userId, min(day) as first_day from d group by userId)
select d.day, count(*) filter (where d.day = f.first_day) as new_users,
       count(*) filter (where d.day > f.first_day) as returning_users, count(*) as active_users
from d join f using (userId) group by d.day"""

PAGE_ACTION_COUNTS_SQL = """select page, auth, count(*) as records,
       count(distinct case when trim(userId) <> '' then userId end) as users,
       count(distinct (userId, sessionId)) as sessions,
       min(epoch_ms(ts)) as first_seen, max(epoch_ms(ts)) as last_seen
from listen_log group by page, auth"""

ERROR_RATE_DAILY_SQL = """select day, records, errors, guest_records, errors / records as error_rate from (
  select cast(epoch_ms(ts) as date) as day, count(*) as records,
         count(*) filter (where status = 404 or page = 'Error') as errors,
         count(*) filter (where trim(userId) = '') as guest_records
  from listen_log group by 1)"""

PLAYS_BY_LOCATION_SQL = """select region, count(*) as plays,
       count(distinct case when trim(userId) <> '' then userId end) as users,
       count(*) filter (where level = 'paid') as paid_plays
from (select *, case when location like '%, %' then trim(regexp_extract(location, '.*, (.*)$', 1)) end as region
      from listen_log where page = 'NextSong') group by region"""

PLAYS_BY_PLATFORM_SQL = """select platform, count(*) as plays,
       count(distinct case when trim(userId) <> '' then userId end) as users,
       (count(*) filter (where level = 'paid')) / count(*) as paid_share
from (select *, case when strpos(userAgent, '(') > 0
                     then trim(regexp_extract(userAgent, '\\(([^;)]*)', 1)) end as platform
      from listen_log where page = 'NextSong') group by platform"""

USER_LISTENING_SUMMARY_SQL = f"""with {_LP}
select user_id, count(*) as plays,
       count(distinct (artist, song)) filter (where artist is not null and song is not null) as distinct_songs,
       count(distinct artist) as distinct_artists, sum(length) as seconds_played,
       min(start_time) as first_play, max(start_time) as last_play, count(distinct sessionId) as sessions
from listener_plays group by user_id"""

LISTENING_STREAKS_SQL = f"""with {_LP},
d as (select distinct user_id, day from listener_plays),
g as (select user_id, day, day - cast(row_number() over (partition by user_id order by day) as integer) as grp from d),
s as (select user_id, grp, count(*) as len, min(day) as start from g group by user_id, grp),
r as (select *, row_number() over (partition by user_id order by len desc, start) as rn,
             sum(len) over (partition by user_id) as active_days from s)
select user_id, cast(len as integer) as longest_streak, start as streak_start,
       cast(active_days as bigint) as active_days
from r where rn = 1"""

SESSION_SUMMARY_SQL = """select userId, sessionId, min(epoch_ms(ts)) as session_start, max(epoch_ms(ts)) as session_end,
       count(*) as records, count(*) filter (where page = 'NextSong') as plays,
       (max(ts) - min(ts)) / 1000.0::double as duration_seconds, max(itemInSession) as max_item,
       arg_max(level, ts * 10 + case level when 'paid' then 2 when 'free' then 1 else 0 end) as level
from listen_log group by userId, sessionId"""

_LOGGED_IN = "from listen_log where trim(userId) <> ''"
_SESSIONS = f"sessions as ({SESSION_SUMMARY_SQL.replace('from listen_log', _LOGGED_IN, 1)})"

SESSION_LENGTH_STATS_SQL = f"""with {_SESSIONS}
select cast(session_start as date) as day, level, count(*) as sessions, avg(plays) as avg_plays,
       avg(duration_seconds / 60.0::double) as avg_minutes,
       median(duration_seconds / 60.0::double) as median_minutes,
       max(duration_seconds / 60.0::double) as max_minutes
from sessions group by 1, 2"""

HOURLY_CONCURRENT_SESSIONS_SQL = f"""with {_SESSIONS},
h as (select userId, unnest(generate_series(date_trunc('hour', session_start), date_trunc('hour', session_end),
                                            interval 1 hour)) as hour_start from sessions),
c as (select hour_start, count(*) as open_sessions, count(distinct userId) as open_users from h group by 1),
g as (select unnest(generate_series((select min(date_trunc('hour', session_start)) from sessions),
                                    (select max(date_trunc('hour', session_end)) from sessions),
                                    interval 1 hour)) as hour_start)
select g.hour_start, coalesce(c.open_sessions, 0) as open_sessions, coalesce(c.open_users, 0) as open_users
from g left join c using (hour_start)"""

ROLLING_7DAY_PLAYS_SQL = f"""with {_LP},
daily as (select day, count(*) as plays from listener_plays group by day),
g as (select cast(unnest(generate_series((select min(day) from daily)::timestamp,
                                         (select max(day) from daily)::timestamp, interval 1 day)) as date) as day),
p as (select distinct userId, day from listener_plays),
u as (select g.day, count(distinct p.userId) as users_7d from g join p on p.day between g.day - 6 and g.day group by g.day),
r as (select g.day, coalesce(daily.plays, 0) as plays from g left join daily using (day))
select r.day, r.plays, sum(r.plays) over (order by r.day rows between 6 preceding and current row) as plays_7d,
       coalesce(u.users_7d, 0) as users_7d
from r left join u using (day)"""

WEEKLY_RETENTION_COHORTS_SQL = f"""with {_LP},
w as (select distinct userId, cast(date_trunc('week', start_time) as date) as week from listener_plays),
c as (select userId, min(week) as cohort_week from w group by userId),
sz as (select cohort_week, count(*) as cohort_size from c group by cohort_week),
a as (select c.cohort_week, cast((w.week - c.cohort_week) / 7 as integer) as weeks_since, w.userId
      from w join c using (userId))
select a.cohort_week, a.weeks_since, count(*) as users, sz.cohort_size, count(*) / sz.cohort_size as retention
from a join sz using (cohort_week) group by a.cohort_week, a.weeks_since, sz.cohort_size"""

LEVEL_TRANSITIONS_SQL = """with d as (select distinct * from listen_log where trim(userId) <> '' and level is not null),
o as (select cast(userId as integer) as user_id, ts, level,
             lag(level) over w as prev_level, lag(page) over w as prev_page
      from d window w as (partition by cast(userId as integer)
                          order by ts, itemInSession, level, page, sessionId, source_file))
select user_id, epoch_ms(ts) as changed_at, prev_level as from_level, level as to_level,
       prev_page as previous_page,
       case when prev_level = 'free' and level = 'paid' then 'upgrade'
            when prev_level = 'paid' and level = 'free' then 'downgrade' else 'other' end as direction
from o where prev_level is not null and prev_level <> level"""

USER_INACTIVITY_GAPS_SQL = """with d as (select distinct * from listen_log where page = 'NextSong' and trim(userId) <> ''),
o as (select cast(userId as integer) as user_id, ts,
             lag(ts) over (partition by cast(userId as integer) order by ts) as prev_ts from d),
g as (select user_id, (ts - prev_ts) / 3600000.0::double as gap_hours, prev_ts from o where prev_ts is not null),
r as (select *, row_number() over (partition by user_id order by gap_hours desc, prev_ts) as rn from g)
select user_id, count(*) as gaps, max(gap_hours) as longest_gap_hours,
       epoch_ms(min(prev_ts) filter (where rn = 1)) as longest_gap_start, median(gap_hours) as median_gap_hours
from r group by user_id"""

SONG_TRANSITIONS_SQL = """with d as (select distinct * from listen_log
           where page = 'NextSong' and trim(userId) <> '' and artist is not null and song is not null),
o as (select userId, artist, song, lag(artist) over w as pa, lag(song) over w as ps
      from d window w as (partition by userId, sessionId
                          order by itemInSession, ts, artist, song, source_file, level, length nulls first))
select pa as from_artist, ps as from_song, artist as to_artist, song as to_song,
       count(*) as transitions, count(distinct userId) as users
from o where pa is not null group by pa, ps, artist, song"""

CHURNED_USERS_SQL = """with l as (select * from listen_log where trim(userId) <> ''),
c as (select userId, min(ts) as cts,
             arg_min(level, ts * 10 + case level when 'paid' then 0 when 'free' then 1 else 2 end) as lvl
      from l where page = 'Cancellation Confirmation' group by userId)
select cast(c.userId as integer) as user_id, epoch_ms(c.cts) as cancelled_at,
       count(*) filter (where l.ts < c.cts and l.page = 'NextSong') as plays_before,
       count(distinct cast(epoch_ms(l.ts) as date)) filter (where l.ts < c.cts) as active_days,
       c.lvl as level_at_cancel, count(*) filter (where l.ts > c.cts) as later_records
from c join l using (userId) group by c.userId, c.cts, c.lvl"""

LATE_LOG_RECORDS_SQL = """with l as (select source_file,
       cast(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) as date) - cast(epoch_ms(ts) as date) as late
  from listen_log)
select source_file, count(*) as rows, count(*) filter (where late > 0) as late_rows,
       cast(max(late) filter (where late > 0) as integer) as max_days_late
from l group by source_file having count(*) filter (where late > 0) > 0"""
