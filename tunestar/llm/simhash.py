"""Near-duplicate documents by SimHash, found through unequal thresholds on groups of bits.

A fingerprint's 64 bits are dealt into groups of correlated bits.  If two
fingerprints differ in at most ``distance`` bits, then for any thresholds that
add up to ``distance - groups + 1`` they differ in some group by at most that
group's threshold.  Each fingerprint picks its own thresholds: from the
corpus's counts of group values it estimates how many candidates each choice
would bring, and dynamic programming finds the cheapest choice.  It then probes
all values within each threshold, and candidates are verified on all bits.

Equal fingerprints are one node from the start, so groups of copies cost
nothing; only linked fingerprints, never documents, are joined with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.components import connected
from tunestar.llm.words import text_slices
from tunestar.session import fresh_folder

#: Counts of a group's values are kept for parts of 16 bits: 65,536 numbers each.
HALF = 16
#: A join's work for one probe, in units of one verified candidate.
PROBE_COST = 1.0


def fingerprint_of(text: bytes, words: int) -> int:
    """The SimHash of a text's runs of ``words`` words, repeats included."""
    split = text.lower().split()  # bytes: only A-Z and ASCII white space
    if not split:
        return 0
    joined, size = b" ".join(split), np.fromiter(map(len, split), np.int64, len(split))
    ends = np.cumsum(size + 1) - 1
    runs = max(1, len(split) - words + 1)
    starts = (ends - size)[:runs].tolist()
    stops = ends[min(words, len(split)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in zip(starts, stops)]), np.uint8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 << 12):  # sums of up to 4,096 runs fit in 16 bits
        ones += np.unpackbits(hashes[at : at + (8 << 12)].reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > runs).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = 3) -> Column:
    """The 64-bit SimHash of a text column as a signed long.

    Letters A-Z are lower-cased; words are what stands between ASCII white
    space.  A text of fewer words is one run; one without words, or null, has
    fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_of(text.encode(), words) for part in text_slices(texts) for text in part.to_pylist()], pa.int64()
        )

    return simhash(text)


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each fingerprint, the lowest bit first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _arranged(values: np.ndarray, order: list[int]) -> np.ndarray:
    """Fingerprints with their bits in another order, as unsigned 64-bit integers."""
    bits = np.ascontiguousarray(_bits(values)[:, order])
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()


def bit_groups(nodes: DataFrame, groups: int) -> list[int]:
    """An order of the 64 bits in which each run of ``64 / groups`` bits is strongly correlated.

    The sums behind the correlations are 4,096 numbers, whatever the corpus.
    """

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((64, 64))
        for frame in frames:
            signs = 2.0 * _bits(frame["fingerprint"].to_numpy()) - 1
            total += signs.T @ signs
        yield pd.DataFrame({"cell": np.arange(4096), "n": total.ravel().astype(np.int64)})

    added = nodes.select("fingerprint").mapInPandas(sums, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(4096)
    for cell, n in added.collect():
        together[cell] = abs(n)
    together = together.reshape(64, 64)
    np.fill_diagonal(together, 0)
    left, order = set(range(64)), []
    for _ in range(groups):
        own = [min(left, key=lambda b: (-together[b, list(left)].max(), b))]
        left -= set(own)
        while len(own) < 64 // groups:
            own.append(min(left, key=lambda b: (-together[b, own].sum(), b)))
            left.discard(own[-1])
        order += own
    return order


def value_counts(nodes: DataFrame, order: list[int]) -> np.ndarray:
    """How many fingerprints have each value in each 16 arranged bits: 4 x 65,536 numbers, whatever the corpus."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(4 << HALF, np.int64)
        for frame in frames:
            parts = _arranged(frame["fingerprint"].to_numpy(), order).view(np.uint16).reshape(-1, 4).astype(np.int64)
            total += np.bincount((parts + (np.arange(4) << HALF)).ravel(), minlength=4 << HALF)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    found = nodes.select("fingerprint").mapInPandas(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    total = np.zeros(4 << HALF)
    frame = found.toPandas()
    total[frame["cell"].to_numpy(np.int64)] = frame["n"].to_numpy()
    return total.reshape(4, 1 << HALF)


def neighbours(counts: np.ndarray, distance: int) -> np.ndarray:
    """``[part, d, value]``: how many fingerprints have a value at exactly ``d`` bits from this one in a part."""
    near = np.zeros((distance + 1, *counts.shape))
    near[0] = counts
    values = np.arange(counts.shape[1])
    for bit in range(HALF):  # each bit is either kept or flipped
        for d in range(distance, 0, -1):
            near[d] += near[d - 1][:, values ^ (1 << bit)]
    return near.transpose(1, 0, 2)


def thresholds(parts: np.ndarray, near: np.ndarray, groups: int, distance: int, total: int) -> np.ndarray:
    """The cheapest thresholds of each fingerprint, -1 for a group that isn't probed.

    ``parts`` holds each fingerprint's four 16-bit values.  A group's candidates
    at a threshold are estimated as if its parts were independent.
    """
    rows, per = len(parts), 4 // groups
    sum_of = distance - groups + 1
    costs = np.full((groups, distance + 2, rows), 0.0)  # at threshold t - 1
    for g in range(groups):
        spread = np.zeros((distance + 1, rows))
        spread[0] = total
        for p in range(g * per, (g + 1) * per):
            own = near[p][:, parts[:, p]] / max(1, total)
            spread = np.array([sum(spread[a] * own[d - a] for a in range(d + 1)) for d in range(distance + 1)])
        probes = np.array([len(flips(64 // groups, t)) for t in range(distance + 1)])
        costs[g, 1:] = np.cumsum(spread, axis=0) + PROBE_COST * probes[:, None]
    # best[s]: the lowest cost of the groups so far with thresholds that add up to s, counted from -1 each.
    best = [np.zeros(rows)] + [np.full(rows, np.inf)] * (sum_of + groups)
    taken = []
    for g in range(groups):
        options = np.array(
            [[best[s - t] + costs[g, t] if 0 <= s - t else np.full(rows, np.inf) for t in range(distance + 2)]
             for s in range(sum_of + groups + 1)]
        )
        taken.append(options.argmin(axis=1))
        best = list(options.min(axis=1))
    chosen, left = np.zeros((rows, groups), np.int64), np.full(rows, sum_of + groups)
    for g in range(groups - 1, -1, -1):
        chosen[:, g] = taken[g][left, np.arange(rows)]
        left = left - chosen[:, g]
    return chosen - 1


def flips(bits: int, threshold: int) -> np.ndarray:
    """All masks of at most ``threshold`` of ``bits`` bits."""
    return np.array(
        [reduce(lambda m, b: m | 1 << b, chosen, 0) for n in range(threshold + 1) for chosen in combinations(range(bits), n)],
        np.uint64,
    )


def links(nodes: DataFrame, distance: int = 3, groups: int = 2) -> DataFrame:
    """All pairs ``(a, b)`` of different fingerprints at most ``distance`` bits apart.

    ``nodes(fingerprint)`` holds each fingerprint once.  ``groups`` is 1, 2 or 4
    and at most ``distance + 1``: more groups need fewer probes, fewer groups
    bring fewer candidates.
    """
    order = bit_groups(nodes, groups)
    counts = value_counts(nodes, order)
    total = int(counts[0].sum())
    known = nodes.sparkSession.sparkContext.broadcast(neighbours(counts, distance))
    width = 64 // groups
    masks = {t: flips(width, t) for t in range(distance + 1)}

    def values(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = frame["fingerprint"].to_numpy()
        arranged = _arranged(own, order)
        shifts = np.arange(groups, dtype=np.uint64) * np.uint64(width)
        return own, arranged, (arranged[:, None] >> shifts) & np.uint64((1 << width) - 1 if width < 64 else -1 % 2**64)

    def key(value: np.ndarray, group: int) -> np.ndarray:
        # Groups have keys of their own: their number stands above the value, or nothing does.
        return (value | np.uint64(group << width if width < 64 else 0)).view(np.int64)

    def posted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own, _, split = values(frame)
            for g in range(groups):
                yield pd.DataFrame({"key": key(split[:, g].copy(), g), "a": own})

    def probed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own, arranged, split = values(frame)
            chosen = thresholds(arranged.view(np.uint16).reshape(-1, 4), known.value, groups, distance, total)
            for g in range(groups):
                for t, mask in masks.items():
                    rows = np.flatnonzero(chosen[:, g] == t)
                    for at in range(0, len(rows), 2_000):
                        some = rows[at : at + 2_000]
                        found = (split[some, g][:, None] ^ mask).ravel()
                        yield pd.DataFrame({"key": key(found, g), "b": np.repeat(own[some], len(mask))})

    postings = nodes.select("fingerprint").mapInPandas(posted, "key long, a long")
    probes = nodes.select("fingerprint").mapInPandas(probed, "key long, b long")
    # Each fingerprint's own probes find all its partners, so one direction will do.
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return probes.join(postings, (probes["key"] == postings["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def _grouped(marked: DataFrame, order: Column, distance: int) -> DataFrame:
    """``(fingerprint, first)`` for each fingerprint: the least ``order`` in its group of linked ones."""
    spark = marked.sparkSession
    folder = fresh_folder(spark, "nodes")
    marked.groupBy("fingerprint").agg(F.min(order).alias("own")).write.parquet(folder)
    nodes = spark.read.parquet(folder)
    # Only linked fingerprints are in this table.
    linked = connected(links(nodes, distance)).withColumnRenamed("node", "fingerprint")
    firsts = nodes.join(linked, "fingerprint").groupBy("component").agg(F.min("own").alias("of_group"))
    of_linked = linked.join(firsts, "component").select("fingerprint", "of_group")
    groups = nodes.join(of_linked, "fingerprint", "left").select("fingerprint", F.coalesce("of_group", "own").alias("first"))
    # Stored, so that Spark can split a fingerprint with very many documents when they are joined with this.
    folder = fresh_folder(spark, "groups")
    groups.write.parquet(folder)
    return spark.read.parquet(folder)


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose fingerprints are linked, directly or through others.

    Returns ``(doc_id, fingerprint, component_id)`` for each row: the fingerprint
    as a signed long, and the smallest id in the group.  Texts without words are
    linked with each other.  Rows without an id belong to groups too; a group of
    such rows only has no id.  Other columns are ignored.
    """
    folder = fresh_folder(docs.sparkSession, "fingerprints")
    docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), words).alias("fingerprint")).write.parquet(folder)
    marked = docs.sparkSession.read.parquet(folder)
    groups = _grouped(marked, F.struct(F.col("doc_id").isNull().alias("none"), "doc_id"), distance)
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def first_of_groups(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs(doc_id, text, ...)`` for each group of near duplicates, with all its columns.

    It is the one with the smallest id; of rows that share it, or if none has
    an id, the one read first.
    """
    mark, row = "_simhash", "_row"  # lengthened until no column has these names
    while {mark, row} & set(docs.columns):
        mark, row = mark + "_", row + "_"
    folder = fresh_folder(docs.sparkSession, "numbered")
    numbered = docs.withColumns({mark: fingerprint(F.col("text"), words), row: F.monotonically_increasing_id()})
    numbered.write.parquet(folder)
    numbered = docs.sparkSession.read.parquet(folder)
    marked = numbered.select(F.col(mark).alias("fingerprint"), "doc_id", F.col(row).alias("row"))
    groups = _grouped(marked, F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"), distance)
    kept = groups.select(F.col("first.row").alias(row)).distinct()
    return numbered.join(kept, row, "left_semi").select(*docs.columns)
