"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import fresh_folder


def _stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    folder = fresh_folder(df.sparkSession, "links")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges(a, b)``: the smallest node it is connected with.

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest neighbour.  Paths shrink by half or so, so the number of rounds grows with
    the logarithm of the longest path.  Nodes without edges aren't returned.
    """
    links = _stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Larger neighbours of each node point to the least of its neighbours and itself.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = _stored(large)
        # Then each node, and its smaller neighbours, to the least of these.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        new = _stored(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        if new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty():
            break
        links = new
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
