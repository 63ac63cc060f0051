"""Exact medians without holding a whole group in one task.

Spark's exact ``median`` merges each group's value counts in one task, so a
group holding a tenth of the data (one listener's gaps) would be held whole.
Here each large group is cut into sub-ranges at a few values close around its
median, taken from a bounded-memory quantile sketch; counting rows per sub-range (a
small table) tells which one holds the middle rank(s), and only those rows are
ranked exactly.  The result is exact whatever the sketch's error: the sketch only
decides how the rows are split.  Groups of at most ``DIRECT_LIMIT`` values skip the
sketch and are ranked directly: such a group is small enough for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cut points of a large group, half of them on each side of its median, each eight times as close as the one before.
CUTS = 6
DIRECT_LIMIT = 1_000_000


def exact_median(df: DataFrame, groups: list[str], value: str, out: str = "median") -> DataFrame:
    """Per group, the exact median of non-null ``value`` (mean of the middle two for even counts)."""
    v = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    shares = sorted(0.5 + side / 8 ** i for i in range(1, CUTS // 2 + 1) for side in (-0.5, 0.5))
    # So few groups are large that every task can know them: their rows needn't be moved to tell them apart.
    large = F.broadcast(v.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", shares, 10_000).alias("_cuts")
    ).where(F.col("_n") > DIRECT_LIMIT))
    group = Window.partitionBy(*groups)
    small = v.join(large, groups, "left_anti").select(
        *groups, "_v", F.row_number().over(group.orderBy("_v")).alias("_rank"), F.count("_v").over(group).alias("_n"))
    return _middle(small, groups, out).unionByName(_split_median(v.join(large, groups), groups, out))


def _middle(ranked: DataFrame, groups: list[str], out: str) -> DataFrame:
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.ceil((F.col("_n") + 1) / 2)
    middle = ranked.where((F.col("_rank") == low) | (F.col("_rank") == high))
    return middle.groupBy(*groups).agg(F.avg("_v").alias(out))


def _split_median(v: DataFrame, groups: list[str], out: str) -> DataFrame:
    """Median of large groups, whose rows carry their size and cut points: rank only the sub-range holding the middle."""
    # Sub-range of a value: how many cut points lie strictly below it.
    binned = v.withColumn("_b", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("_v"))))
    per_bin = binned.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.ceil((F.col("_n") + 1) / 2)
    spans = per_bin.withColumn("_start", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    wanted = spans.where(
        ((F.col("_start") < low) & (low <= F.col("_start") + F.col("_c")))
        | ((F.col("_start") < high) & (high <= F.col("_start") + F.col("_c")))
    ).select(*groups, "_b", "_start", "_n")
    rows = binned.select(*groups, "_b", "_v").join(F.broadcast(wanted), [*groups, "_b"])
    rank = F.col("_start") + F.row_number().over(Window.partitionBy(*groups, "_b").orderBy("_v"))
    return _middle(rows.withColumn("_rank", rank), groups, out)
