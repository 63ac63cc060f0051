"""One-row-per-key dimensions built from repeated or conflicting records.

Every choice is an aggregate with map-side partial aggregation (``max_by`` /
``min_by`` over an explicit ordering struct), so a key with many records is
combined before the shuffle; no window sorts a whole key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.timeparts import from_epoch_millis


def best_title(catalogue: DataFrame) -> DataFrame:
    """song_id -> smallest title by byte order among its rows."""
    return catalogue.groupBy("song_id").agg(F.min("title").alias("title"))


def _most_frequent(df: DataFrame, key: str, value: str, out: str, where=None) -> DataFrame:
    """key -> the value seen most often (ties: smallest value)."""
    src = df if where is None else df.where(where)
    counts = src.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(
        F.min_by(F.col(value), F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias(out)
    )


def artist_names(catalogue: DataFrame) -> DataFrame:
    """artist_id -> most frequent artist_name (ties: smallest)."""
    return _most_frequent(catalogue.where(F.col("artist_name").isNotNull()), "artist_id", "artist_name", "name")


def artists_current(catalogue: DataFrame) -> DataFrame:
    """One row per artist id with the most informative values and the variant count.

    name: most frequent name; location: most frequent value that is neither
    null nor ''; coordinates: most frequent non-null pair (ties: smallest
    latitude, then longitude); variants: distinct (name, location, latitude,
    longitude) combinations, nulls equal.
    """
    ids = catalogue.select("artist_id").distinct()
    name = artist_names(catalogue)
    loc = _most_frequent(
        catalogue, "artist_id", "artist_location", "location",
        where=F.col("artist_location").isNotNull() & (F.col("artist_location") != ""),
    )
    pairs = catalogue.where(F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull())
    pc = pairs.groupBy("artist_id", "artist_latitude", "artist_longitude").agg(F.count(F.lit(1)).alias("_n"))
    coords = pc.groupBy("artist_id").agg(
        F.min_by(
            F.struct(F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")),
            F.struct((-F.col("_n")).alias("n"), F.col("artist_latitude"), F.col("artist_longitude")),
        ).alias("c")
    )
    variants = (
        catalogue.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
        .distinct()
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("variants"))
    )
    return (
        ids.join(name, "artist_id", "left")
        .join(loc, "artist_id", "left")
        .join(coords, "artist_id", "left")
        .join(variants, "artist_id", "left")
        .select(
            "artist_id", "name", "location",
            F.col("c.latitude").alias("latitude"), F.col("c.longitude").alias("longitude"),
            "variants",
        )
    )


SONG_RECORD = ("title", "artist_id", "year", "duration")


def songs_current(catalogue: DataFrame, source_col: str = "source_file") -> DataFrame:
    """One row per song id: the record of the last source file wins.

    Within one file, the record with the largest duration, then largest year,
    wins; identical records collapse.  ``versions`` counts distinct records.
    """
    rec = F.struct(*[F.col(c) for c in SONG_RECORD])
    order = F.struct(F.col(source_col), F.col("duration"), F.col("year"), F.col("title"), F.col("artist_id"))
    distinct = catalogue.select("song_id", source_col, *SONG_RECORD).distinct()
    out = distinct.groupBy("song_id").agg(
        F.max_by(rec, order).alias("r"),
        F.count_distinct(rec).alias("versions"),
    )
    return out.select("song_id", *[F.col(f"r.{c}").alias(c) for c in SONG_RECORD], "versions")


def users_current(log: DataFrame) -> DataFrame:
    """One row per logged-in listener with the attributes of the latest record.

    Ties on the latest time go to the record sorting lowest by (level,
    firstName, lastName, gender) with nulls last.  first_seen/last_seen span
    all of the listener's records; plays counts ``NextSong`` records.
    """
    known = log.where(F.col("userId").isNotNull() & ~F.col("userId").rlike(r"^\s*$"))
    attrs = F.struct(
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        F.col("gender"), F.col("level"),
    )
    # min_by over (-ts, tie order): (is_null, value) pairs put nulls last.
    tie = [F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in ("level", "firstName", "lastName", "gender")]
    out = known.groupBy(F.col("userId").cast("int").alias("user_id")).agg(
        F.min_by(attrs, F.struct((-F.col("ts")).alias("t"), *tie)).alias("a"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
    )
    return out.select(
        "user_id",
        F.col("a.first_name").alias("first_name"),
        F.col("a.last_name").alias("last_name"),
        F.col("a.gender").alias("gender"),
        F.col("a.level").alias("level"),
        from_epoch_millis("_first").alias("first_seen"),
        from_epoch_millis("_last").alias("last_seen"),
        "plays",
    )
