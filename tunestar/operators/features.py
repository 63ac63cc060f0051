"""Per-listener activity features for the models, all as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.timeparts import from_epoch_millis

# Player pages counted as features (besides plays).
COUNTED_PAGES = {
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "add_to_playlist": "Add to Playlist",
    "add_friend": "Add Friend",
    "roll_advert": "Roll Advert",
    "errors": "Error",
    "help": "Help",
    "downgrade_visits": "Downgrade",
    "upgrade_visits": "Upgrade",
    "settings": "Settings",
}

FEATURES = [
    "plays", "sessions", "active_days", "plays_per_day", "plays_per_session", "paid_share",
    "artist_diversity", "tenure_days", *COUNTED_PAGES,
]


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(0.0)


def activity_features(log: DataFrame, until: Column | None = None) -> DataFrame:
    """One row per listener with activity counts and ratios.

    ``log`` rows need ``userId`` (not blank), ``ts``, ``page``, ``level``,
    ``sessionId``, ``artist`` and ``registration``.  With ``until`` (a column
    of epoch milliseconds on each row) only earlier records count.
    """
    rows = log if until is None else log.where(F.col("ts") < until)
    play = F.col("page") == "NextSong"
    aggs = [
        F.count_if(play).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct(F.to_date(from_epoch_millis("ts"))).alias("active_days"),
        F.count_if(play & (F.col("level") == "paid")).alias("_paid_plays"),
        F.count_distinct(F.when(play, F.col("artist"))).alias("_artists"),
        ((F.max("ts") - F.min("registration")) / 86_400_000.0).alias("tenure_days"),
        *[F.count_if(F.col("page") == page).alias(name) for name, page in COUNTED_PAGES.items()],
    ]
    out = rows.groupBy(F.col("userId").cast("int").alias("user_id")).agg(*aggs)
    return out.select(
        "user_id", *[F.col(c).cast("double").alias(c) for c in ("plays", "sessions", "active_days")],
        _ratio("plays", "active_days").alias("plays_per_day"),
        _ratio("plays", "sessions").alias("plays_per_session"),
        _ratio("_paid_plays", "plays").alias("paid_share"),
        _ratio("_artists", "plays").alias("artist_diversity"),
        F.coalesce(F.col("tenure_days"), F.lit(0.0)).alias("tenure_days"),
        *[F.col(name).cast("double").alias(name) for name in COUNTED_PAGES],
    )
