"""Approximate nearest neighbours through the order in which vectors see a few pivots.

Vectors that lie close together see the same pivots nearby, in nearly the same
order.  Each vector is posted, with the pivot's place in its order, in the lists of its
nearest pivots.  A query walks the lists of its own nearest pivots and adds up
how well the places agree, which gives Spearman's footrule distance between the
orders.  The vectors with the least distance are compared exactly; those with the
same order count as one when the cut is made, and get in together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.vectors import Best, matrix, search

#: Pivots, and how many of them a vector is posted with.
PIVOTS, NEAREST = 128, 64
#: Compared exactly: the vectors of this share of a task's different orders, and of at least so many.
SHARE, LEAST = 0.1, 500


def orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's nearest pivots, nearest first."""
    # By differences: products would lose the distances within a tight group to rounding.
    apart = np.empty((len(vectors), len(pivots)))
    for at, pivot in enumerate(pivots):
        apart[:, at] = ((vectors - pivot) ** 2).sum(axis=1)
    return np.argsort(apart, axis=1, kind="stable")[:, :NEAREST]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest found of ``vectors(id, vector)`` for each of ``queries(id, vector)``.

    Returns ``(query_id, rank, vec_id, score)``: the Euclidean distance in double
    precision, nearest first, ties by the smaller id.  A query's own id is no match.
    Rows with a null id, a null or zero vector, or a component that is null or not finite
    take no part.  The pivots are a sample of ``PIVOTS`` vectors; all vectors are indexed.
    """
    some = vectors.where(F.exists("vector", lambda x: x != 0))
    sample = some.orderBy(F.xxhash64("id"), "id").limit(4 * PIVOTS).toArrow().combine_chunks()
    _, pivots = matrix(sample.column("id").combine_chunks(), sample.column("vector").combine_chunks())
    pivots = np.unique(pivots, axis=0)
    pivots = pivots[np.random.default_rng(7).permutation(len(pivots))[:PIVOTS]]
    taken = min(NEAREST, len(pivots))

    def prepare(ids: np.ndarray, found: np.ndarray) -> tuple:
        return ids, found, pivots, orders(found, pivots)

    def look(prepared: tuple, ids: np.ndarray, rows: np.ndarray, best: Best) -> None:
        query_ids, found, pivots, wanted = prepared
        seen, numbers = orders(rows, pivots), {}
        kind = np.array([numbers.setdefault(order.tobytes(), len(numbers)) for order in seen])
        seen, size = seen[np.unique(kind, return_index=True)[1]], len(numbers)
        by_pivot = np.argsort(seen, axis=None, kind="stable")
        ends = np.cumsum(np.bincount(seen.ravel(), minlength=len(pivots)))
        posted, place = (x.astype(np.int32) for x in np.divmod(by_pivot, taken))
        lists = [(posted[a:b], place[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
        compared = min(size, max(LEAST, int(SHARE * size)))
        for q, (own, query, order) in enumerate(zip(query_ids, found, wanted)):
            # The footrule is a constant less twice this sum over the pivots that both see.
            agree = np.zeros(size, np.int64)
            for at, pivot in enumerate(order):
                with_pivot, there = lists[pivot]
                agree[with_pivot] += taken - np.maximum(there, at)
            least = np.partition(agree, size - compared)[size - compared]
            near = np.flatnonzero((agree >= least)[kind])
            near = near[ids[near] != own]
            apart = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
            first = np.lexsort((ids[near], apart))[: best.k]
            best.add(np.full(len(first), q), apart[first], ids[near[first]])

    some_queries = queries.where(F.exists("vector", lambda x: x != 0))
    return search(some, some_queries, k, prepare, look).withColumnRenamed("cost", "score")
