"""Dense surrogate keys: ids ``start .. start+n-1``, each used once, deterministic.

Plan (no single-partition sort, no driver loop):

1. Group identical rows and count them.  Exact copies collapse map-side, so a
   huge group of copies costs one row in the shuffle.
2. Spread the distinct rows over ``B`` hash buckets of the whole row.  Bucket
   totals (``B`` rows, a bound we choose) get running offsets and are broadcast.
3. Within each bucket a window ordered by every column gives the running
   count before each distinct row.  Buckets hold distinct rows only, so no
   bucket is hot whatever the data.
4. A distinct row seen ``k`` times owns ids ``first .. first+k-1``.  Rows with
   more than ``chunk`` copies are cut into chunks that are re-spread before
   being expanded, so no task generates a third of the table.

The assignment depends only on the row values, so rerunning on the same input
gives the same ids; identical rows may swap ids, which is unobservable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_N = "_copies"
_B = "_bucket"
_FIRST = "_first_id"


def dense_id(df: DataFrame, name: str, start: int | Column = 0, buckets: int | None = None,
             chunk: int = 1_000_000) -> DataFrame:
    """Return ``df`` with a ``bigint`` column ``name`` in front: dense ids from ``start``."""
    cols = df.columns
    spark = df.sparkSession
    if buckets is None:
        buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    start_col = start if isinstance(start, Column) else F.lit(start).cast("bigint")

    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_N))
    grouped = grouped.withColumn(_B, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)))

    totals = grouped.groupBy(_B).agg(F.sum(_N).alias("_bucket_rows"))
    # At most ``buckets`` rows: a running sum over them is tiny.
    offsets = totals.select(
        _B,
        F.coalesce(
            F.sum("_bucket_rows").over(
                Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_bucket_offset"),
    )

    # A second 64-bit hash of the row leads the order: the sort settles almost
    # every comparison on that prefix; the columns only break hash ties.
    grouped = grouped.withColumn("_order_hash", F.xxhash64(F.lit("order"), *[F.col(c) for c in cols]))
    order = [F.col("_order_hash")] + [F.col(c).asc_nulls_first() for c in cols]
    within = Window.partitionBy(_B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = grouped.withColumn("_before", F.coalesce(F.sum(_N).over(within), F.lit(0)))
    ranked = ranked.join(F.broadcast(offsets), _B).select(
        *cols, _N, (start_col + F.col("_bucket_offset") + F.col("_before")).alias(_FIRST)
    )

    few = ranked.where(F.col(_N) <= chunk).select(
        F.explode(F.sequence(F.col(_FIRST), F.col(_FIRST) + F.col(_N) - 1)).alias(name), *cols
    )
    many = ranked.where(F.col(_N) > chunk).select(
        *cols, _N, _FIRST,
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(_N) - 1) / chunk).cast("bigint"))).alias("_chunk"),
    )
    many = many.repartition(_FIRST, "_chunk").select(
        F.explode(
            F.sequence(
                F.col(_FIRST) + F.col("_chunk") * chunk,
                F.least(F.col(_FIRST) + F.col(_N) - 1, F.col(_FIRST) + (F.col("_chunk") + 1) * chunk - 1),
            )
        ).alias(name),
        *cols,
    )
    return few.unionByName(many)


RANGE = "_range"
RANGES = 200
RANGE_ROWS = 750_000


def cut_points(df: DataFrame, by: str) -> list[Column]:
    """Values of ``by`` that cut ``df`` into at most ``RANGES`` ranges of like size, ``RANGE_ROWS`` rows or more.

    They needn't be exact, so a table whose ``by`` is spread alike will do.
    """
    found = df.agg(F.count(by).alias("n"), F.percentile_approx(by, [i / RANGES for i in range(1, RANGES)], 10_000).alias("at")).first()
    ranges = min(RANGES, found.n // RANGE_ROWS + 1)
    values = sorted({found.at[i * RANGES // ranges - 1] for i in range(1, ranges)})
    return [F.lit(str(v)).cast(df.schema[by].dataType) for v in values]


def _range_of(value: Column, cuts: list[Column], first: int = 0) -> Column:
    """How many cut points ``value`` reaches, plus ``first``, by halving them."""
    if not cuts:
        return F.lit(first)
    half = len(cuts) // 2
    return F.when(value >= cuts[half], _range_of(value, cuts[half + 1:], first + half + 1)).otherwise(_range_of(value, cuts[:half], first))


def in_ranges(df: DataFrame, by: str, cuts: list[Column]) -> DataFrame:
    """Add the number of the range between two ``cuts`` that holds each row's ``by``."""
    return df.withColumn(RANGE, _range_of(F.col(by), cuts))


def number_ranges(df: DataFrame, name: str, by: str, counts: dict[int, int], start: int = 0) -> DataFrame:
    """Number rows whose ranges each lie in one partition, as :func:`ordered_id` does; ``counts`` has each range's rows."""
    cols = [c for c in df.columns if c != RANGE]
    first = [start + sum(n for at, n in counts.items() if at < i) for i in range(max(counts, default=0) + 1)]
    order = Window.partitionBy(RANGE).orderBy(by, *[c for c in cols if c != by])
    offset = F.get(F.array(*[F.lit(n).cast("bigint") for n in first]), F.col(RANGE))
    return df.withColumn("_rank", F.row_number().over(order)).select((offset + F.col("_rank") - 1).alias(name), *cols)


def ordered_id(df: DataFrame, name: str, by: str, cuts: list[Column], start: int = 0) -> DataFrame:
    """Return ``df`` in the order of ``by`` with a ``bigint`` column ``name`` in front: dense ids from ``start`` in that order.

    Whole rows move once: each range between two ``cuts`` becomes one sorted partition, so files
    written from the result cover ascending ranges.  A first pass, which reads only what it
    takes to count the rows of each range, tells where a range's ids start.  Rows with equal
    ``by`` are ordered by the other columns: ids depend on the rows alone, not on the cuts.
    """
    placed = in_ranges(df, by, cuts)
    counts = {r[0]: r[1] for r in placed.groupBy(RANGE).count().collect()}
    return number_ranges(placed.repartitionById(len(cuts) + 1, RANGE), name, by, counts, start).select(name, *df.columns)


def next_id_after(stored: DataFrame | None, name: str) -> int:
    """First id for an append: stored maximum plus one, or 0 for an empty table.

    One small aggregate; Parquet min/max statistics keep it cheap.
    """
    if stored is None:
        return 0
    row = stored.agg(F.max(name).alias("m")).collect()[0]
    return 0 if row["m"] is None else int(row["m"]) + 1
