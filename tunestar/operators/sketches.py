"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

- distinct counts use Spark's DataSketches HLL (``hll_sketch_agg``): at most
  2^lgK small registers per group, merged map-side, order independent, and
  repeats never raise an estimate.  Small sets are kept as exact coupon lists,
  so groups with few members are counted (nearly) exactly;
- quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
  which returns values that occur in the data;
- heavy hitters use Misra-Gries summaries (mergeable, k counters each): every
  task keeps at most ``k`` counters while streaming its rows in Arrow batches,
  and the per-task summaries are merged by one aggregate.  A count is
  underestimated by at most N/(k+1) over N rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_k: int) -> Column:
    """HLL estimate of distinct non-null values; relative standard error about 1.04/sqrt(2^lg_k)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_quantiles(col: Column | str, probabilities: list[float], rank_error: float) -> Column:
    """Values whose ranks lie within ``rank_error * n`` of the exact ranks."""
    accuracy = max(1, int(round(1.0 / rank_error)))
    return F.percentile_approx(col, probabilities, accuracy)


def _prune(counts: dict, k: int) -> dict:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, drop non-positive."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c - cut > 0}


def heavy_hitters(df: DataFrame, key: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Misra-Gries summary of ``key`` over ``df``.

    Returns (summary, total): ``summary`` has ``key`` and ``estimate`` for at
    most ``k`` keys, each estimate in [true - N/(k+1), true]; ``total`` is a
    one-row frame with the exact row count N.
    """
    from tunestar.session import ship_python_code

    ship_python_code()

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        rows = 0
        for batch in batches:
            rows += len(batch)
            for value, c in batch[key].value_counts(dropna=False).items():
                counts[value] = counts.get(value, 0) + int(c)
            counts = _prune(counts, k)
        keys = list(counts)
        yield pd.DataFrame({
            key: keys + [None],
            "count": [counts[x] for x in keys] + [0],
            "rows": [0] * len(keys) + [rows],
        })

    key_type = dict(df.dtypes)[key]
    partial = df.select(key).mapInPandas(summarize, f"{key} {key_type}, count long, rows long")
    merged = partial.groupBy(key).agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
    total = merged.agg(F.sum("rows").cast("bigint").alias("n"))
    counted = merged.where(F.col("count") > 0).select(key, "count")
    # Merging summaries: subtract the (k+1)-th largest merged count (0 if fewer);
    # a distributed top-(k+1) brings k+1 numbers to the driver.
    top = [r[0] for r in counted.select("count").orderBy(F.col("count").desc()).limit(k + 1).collect()]
    cut = top[k] if len(top) > k else 0
    summary = counted.select(key, (F.col("count") - F.lit(cut)).alias("estimate")).where(F.col("estimate") > 0)
    return summary, total
