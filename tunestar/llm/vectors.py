"""What searches over a table of vectors have in common.

Queries go to the vectors in blocks of bounded size: each block is broadcast and
meets every row once, and each task returns its best matches for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.session import fresh_folder

#: Queries in a block, and vectors that a task looks at together.
QUERIES, VECTORS = 4_096, 16_384


def matrix(ids: pa.Array, vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in double precision, by id.

    Rows without an id, without a vector, with a component that is null or not
    finite, or of another width than ``width`` (by default the commonest) are left out.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    if width is None:
        width = int(np.bincount(sizes[sizes > 0]).argmax()) if (sizes > 0).any() else 0
    rows = np.flatnonzero((sizes == width) & ids.is_valid().to_numpy(zero_copy_only=False) & (width > 0))
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    found, own = flat.reshape(len(rows), width), ids.take(pa.array(rows)).cast(pa.int64()).to_numpy(zero_copy_only=False)
    finite = np.isfinite(found).all(axis=1)
    order = np.argsort(own[finite], kind="stable")
    return own[finite][order], found[finite][order]


def gathered(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A task's ``(id, vector)`` rows as matrices of about ``VECTORS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= VECTORS:
            whole, held = pa.Table.from_batches(held).combine_chunks(), []
            yield matrix(whole.column(0).combine_chunks(), whole.column(1).combine_chunks(), width)
    if held:
        whole = pa.Table.from_batches(held).combine_chunks()
        yield matrix(whole.column(0).combine_chunks(), whole.column(1).combine_chunks(), width)


class Best:
    """The ``k`` best matches of each query so far: lowest ``cost`` first, then the smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.query, self.cost, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, query: np.ndarray, cost: np.ndarray, ids: np.ndarray) -> None:
        query, cost, ids = (np.concatenate(x) for x in ((self.query, query), (self.cost, cost), (self.id, ids)))
        order = np.lexsort((ids, cost, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[place < self.k]
        self.query, self.cost, self.id = query[place < self.k], cost[order], ids[order]

    def bound(self, queries: int) -> np.ndarray:
        """The cost that a match of each query may have at most to be among its best."""
        most = np.full(queries, np.inf)
        count = np.bincount(self.query, minlength=queries)
        last = np.cumsum(count) - 1
        full = count == self.k
        most[full] = self.cost[last[full]]
        return most


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    prepare: Callable[[np.ndarray, np.ndarray], Any],
    look: Callable[[Any, np.ndarray, np.ndarray, Best], None],
) -> DataFrame:
    """The ``k`` best of ``vectors(id, vector)`` for each of ``queries(id, vector)``.

    ``prepare(ids, matrix)`` makes what is broadcast for a block of queries.
    ``look(prepared, ids, matrix, best)`` adds matches among some vectors, with
    queries by their place in the block.  Returns ``(query_id, rank, vec_id,
    cost)``.  Of queries that share an id one counts.
    """
    spark = vectors.sparkSession
    queries = queries.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    blocks = -(-queries.count() // (QUERIES * 3 // 4))  # hashing fills them unevenly
    folder, schema = fresh_folder(spark, "matches"), "query_id long, vec_id long, cost double"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids, found = matrix(own.column(0).combine_chunks(), own.column(1).combine_chunks())
        if not len(ids):
            continue
        held = spark.sparkContext.broadcast((ids, found.shape[1], prepare(ids, found)))

        def run(batches: Iterator[pa.RecordBatch], held: Any = held) -> Iterator[pa.RecordBatch]:
            ids, width, prepared = held.value
            best = Best(k)
            for own, rows in gathered(batches, width):
                if len(own):
                    look(prepared, own, rows, best)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[best.query]), pa.array(best.id), pa.array(best.cost)], names=["query_id", "vec_id", "cost"]
            )

        vectors.select("id", "vector").mapInArrow(run, schema).write.mode("append").parquet(folder)
        held.destroy()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    found = spark.read.schema(schema).parquet(folder).withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "cost")
