"""Approximate reports with stated error bounds (bounded memory per group)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import sketches
from tunestar.plans.inputs import fact_rows, listener_plays
from tunestar.plans.listening import session_records

# HLL sketch sizes (2^lg_k registers).  lg_k 16: standard error 0.4 %, so a
# daily estimate is off by 3 % only beyond seven standard errors (32 KB a day).
DAILY_LG_K = 16
# lg_k 14: standard error 0.8 % against the 5 % allowed per song (8 KB a song).
SONG_LG_K = 14
# Rank error of the quantile sketch: well inside 1 % of n.
QUANTILE_RANK_ERROR = 0.001
# Heavy hitters: report shares of at least 0.5 %, never below 0.4 %.
HOT_SHARE = 0.005
# Misra-Gries counters: estimates are low by at most N/(k+1) < 0.0005 N.
HOT_COUNTERS = 2000


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners per day estimated with an HLL sketch per day."""
    p = listener_plays(spark, data_dir)
    return p.groupBy("day").agg(sketches.approx_distinct("userId", DAILY_LG_K).alias("approx_active_users"))


def approx_distinct_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact plays and estimated distinct listeners of every played song."""
    fact = fact_rows(spark, data_dir)
    return fact.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        sketches.approx_distinct("user_id", SONG_LG_K).alias("approx_listeners"),
    )


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of logged-in session length (minutes) per level."""
    s = session_records(spark, data_dir, logged_in_only=True).withColumn(
        "minutes", F.col("duration_seconds") / 60.0
    )
    q = s.groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"),
        sketches.approx_quantiles("minutes", [0.5, 0.9, 0.99], QUANTILE_RANK_ERROR).alias("q"),
    )
    return q.select(
        "level", "sessions",
        F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"), F.col("q")[2].alias("p99_minutes"),
    )


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs holding at least half a percent of fact plays, found in one bounded-memory pass."""
    fact = fact_rows(spark, data_dir).select("song_id")
    summary, total = sketches.heavy_hitters(fact, "song_id", HOT_COUNTERS)
    n = total.collect()[0]["n"] or 0
    # Estimates are at most N/(k+1) low: report from HOT_SHARE minus that slack.
    threshold = (HOT_SHARE - 1.0 / (HOT_COUNTERS + 1)) * n
    return summary.where(F.col("estimate") >= F.lit(threshold)).select(
        "song_id", F.col("estimate").cast("bigint").alias("approx_plays")
    )
