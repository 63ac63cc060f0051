"""Exact search for the largest inner products, by buckets of vectors of like length.

An inner product is at most the product of both lengths.  Each task groups its
vectors by length, longest first.  For a query whose k-th best product so far is
``t``, a bucket can only help if some vector in it has a cosine of at least ``t`` over
both lengths.  If that is over 1, the bucket is skipped.  If it is high,
single coordinates already rule out most vectors: the coordinate in which the query is largest
must lie in a known range.  Otherwise only lengths are compared.  What remains is
verified by its full product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.vectors import Best, matrix, search

#: Vectors in a bucket, and of the longest ones whose products give the first bounds.
BUCKET, LONGEST = 2_048, 2_048
#: From this cosine on, a coordinate's range is worth looking at.
STEEP = 0.8
#: Doubles hold all whole numbers up to here.
EXACT = 2.0**53


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exactly."""
    most = np.sqrt((a**2).sum(axis=1).max(initial=0) * (b**2).sum(axis=1).max(initial=0))
    if most < EXACT:
        return a @ b.T
    return (a.astype(np.int64) @ b.astype(np.int64).T).astype(np.float64)


def largest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of ``vectors(id, vector)`` with each of ``queries(id, vector)``.

    Components are whole numbers, stored as doubles; scores are exact up to
    2**53.  Returns ``(query_id, rank, vec_id, score)``, ties by the smaller id.  A
    query's own id is no match.  Rows with a null id or vector, or a component that
    is null or not finite, take no part; zero vectors do.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda sum, x: sum + x * x)
    sound = vectors.where(F.col("id").isNotNull() & ~F.isnan(length) & (length < float("inf")))
    long = sound.orderBy(length.desc(), "id").limit(LONGEST).toArrow().combine_chunks()
    long_ids, longest = matrix(long.column("id").combine_chunks(), long.column("vector").combine_chunks())

    def prepare(ids: np.ndarray, found: np.ndarray) -> tuple:
        # The k-th best product with the longest vectors: no worse one can be among the best of all.
        score = np.full((len(ids), max(k, len(long_ids))), -np.inf)
        if len(long_ids) and longest.shape[1] == found.shape[1]:
            score[:, : len(long_ids)] = np.where(long_ids == ids[:, None], -np.inf, products(found, longest))
        return ids, found, -np.partition(-score, k - 1, axis=1)[:, k - 1]

    def look(prepared: tuple, ids: np.ndarray, rows: np.ndarray, best: Best) -> None:
        query_ids, found, least = prepared
        size, query_size = np.sqrt((rows**2).sum(axis=1)), np.sqrt((found**2).sum(axis=1))
        order = np.argsort(-size, kind="stable")
        for at in range(0, len(order), BUCKET):
            own = order[at : at + BUCKET]
            bound = np.maximum(least, -best.bound(len(found)))
            reach = query_size * size[own[0]] * (1 + 1e-9)
            asks = np.flatnonzero(bound <= reach)
            cosine = np.where(reach[asks] > 0, bound[asks] / np.maximum(reach[asks], 1e-300), -1)
            steep = cosine >= STEEP
            for some, by_coordinate in ((asks[~steep], False), *((asks[steep][i : i + 1], True) for i in range(steep.sum()))):
                if not len(some):
                    continue
                mine = own
                if by_coordinate:
                    query, need = found[some[0]] / query_size[some[0]], bound[some[0]] / reach[some[0]]
                    axis = np.abs(query).argmax()
                    middle, wide = query[axis] * need, np.sqrt(max(0, (1 - need**2) * (1 - query[axis] ** 2))) + 1e-6
                    there = rows[own, axis] / np.maximum(size[own], 1e-300)
                    # Beyond the range towards the query's own direction the cosine can still be higher.
                    fits = there >= middle - wide if query[axis] > 0 else there <= middle + wide
                    mine = own[fits]
                score = products(found[some], rows[mine])
                q, v = np.nonzero((score >= bound[some, None]) & (ids[mine] != query_ids[some, None]))
                best.add(some[q], -score[q, v], ids[mine[v]])

    found = search(sound, queries, k, prepare, look)
    return found.select("query_id", "rank", "vec_id", (-F.col("cost")).cast("long").alias("score"))
