"""Packing documents into training sequences of a fixed length.

All token streams are laid end to end and cut every ``length`` tokens, so only
the very last sequence needs padding.  Two passes give each document its place
without ordering or gathering rows: tokenizing writes each document's place
within its partition, the partitions' totals are summed up (one number for each
partition), and a second pass cuts each document at the sequence borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.coder import Coder
from tunestar.llm.words import kept_in_worker, text_slices
from tunestar.session import fresh_folder

#: Rows of ids in a batch sent back to Spark.
BATCH = 2_000


def _tokenized(docs: DataFrame, tokenizer: Broadcast, end_id: int) -> DataFrame:
    """``(doc_id, ids, doc_tokens, part, at)``: each text's ids and its place in its partition's stream."""
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, total = kept_in_worker(tokenizer, Coder), TaskContext.get().partitionId(), 0
        for batch in batches:
            keys, row = batch.column(0), 0
            for texts in text_slices(batch.column(1)):
                flat, starts = coder.encode(texts)
                for a in range(0, len(texts), BATCH):
                    cuts = (starts[a : a + BATCH + 1].astype(np.int64) * 4).tolist()
                    data = flat[cuts[0] // 4 : cuts[-1] // 4].tobytes()
                    ids = [data[x - cuts[0] : y - cuts[0]] + end for x, y in zip(cuts, cuts[1:])]
                    sizes = np.diff(cuts) // 4 + 1
                    ends = total + np.cumsum(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(row, len(ids)), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()),
                         pa.array(np.full(len(ids), part, np.int32)), pa.array(ends - sizes, pa.int64())],
                        names=["doc_id", "ids", "doc_tokens", "part", "at"],
                    )
                    total, row = int(ends[-1]), row + len(ids)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary, doc_tokens long, part int, at long"
    )


def pack(docs: DataFrame, tokenizer: Broadcast, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of ``length`` tokens.

    Each text is followed by ``end_id``; a null text counts as an empty one, so
    every row takes at least one token.  Returns the pieces ``(doc_id, start,
    length, ids, doc_tokens, sequence_id, offset)``: ``start`` is the piece's
    place in its document, ``offset`` its place in the sequence, ``ids`` its
    tokens as little-endian unsigned 32-bit integers.  Equal rows are packed one
    by one; other columns are ignored; no rows give no pieces.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "tokens")
    _tokenized(docs, tokenizer, end_id).write.parquet(folder)
    tokens = spark.read.parquet(folder)

    totals = sorted(tokens.groupBy("part").agg(F.max(F.col("at") + F.col("doc_tokens"))).collect())
    sums = accumulate((n for _, n in totals), initial=0)
    # One row for each partition, whatever the size of the corpus.
    before = spark.createDataFrame([(part, first) for (part, _), first in zip(totals, sums)], "part int, before long")
    placed = tokens.join(F.broadcast(before), "part").withColumn("first", F.col("before") + F.col("at"))
    cut = placed.select(
        "doc_id", "ids", "doc_tokens", "first",
        F.explode(F.expr(f"sequence(first div {length}, (first + doc_tokens - 1) div {length})")).alias("sequence_id"),
    )
    border = F.col("sequence_id") * length
    start = F.greatest(border - F.col("first"), F.lit(0))
    size = F.least(border + length - F.col("first"), "doc_tokens") - start
    return cut.select(
        "doc_id", start.alias("start"), size.alias("length"),
        F.substring("ids", (4 * start + 1).cast("int"), (4 * size).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", F.greatest(F.col("first") - border, F.lit(0)).alias("offset"),
    )
