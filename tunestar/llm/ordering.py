"""Running totals over a table in sorted order, without sorting it in one place."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.session import fresh_folder


def with_running_total(rows: DataFrame, order: list[str], size: Column, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the sum of ``size`` over all rows before, in the order of ``order``.

    Rows are sorted into ranges and stored with the sum within their range; the
    ranges' totals, one number for each partition, are then added up.  Nulls come
    first; rows that are equal in ``order`` come in any order.
    """
    spark, folder = rows.sparkSession, fresh_folder(rows.sparkSession, "ordered")
    schema = T.StructType([*rows.schema.fields, T.StructField("_size", T.LongType()), T.StructField("_part", T.IntegerType()),
                           T.StructField("_at", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = total + np.cumsum(sizes)
            more = [pa.array(np.full(len(sizes), part, np.int32)), pa.array(ends - sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=schema.names)
            total = int(ends[-1]) if len(ends) else total

    in_order = rows.select("*", size.cast("long").alias("_size")).repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.mapInArrow(run, schema).write.parquet(folder)
    stored = after_parts(spark.read.schema(schema).parquet(folder), "_part", F.col("_at") + F.col("_size"), "_before")
    return stored.withColumn(name, F.col("_before") + F.col("_at")).drop("_size", "_part", "_at", "_before")


def after_parts(stored: DataFrame, part: str, end: Column, name: str) -> DataFrame:
    """``stored`` with a column ``name``: the total of all earlier parts, ``end`` being largest in a part's last row."""
    totals = sorted(stored.groupBy(part).agg(F.max(end)).collect())
    sums = accumulate((n for _, n in totals), initial=0)
    # One row for each part that a task wrote, whatever the number of rows.
    before = stored.sparkSession.createDataFrame([(p, n) for (p, _), n in zip(totals, sums)], f"{part} int, {name} long")
    return stored.join(F.broadcast(before), part)
