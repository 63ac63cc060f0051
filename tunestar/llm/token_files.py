"""Token files: the token ids of a corpus, compressed, in the order of its documents.

Ids are coded by a range asymmetric numeral system with static frequencies.  A
file's rows are chunks of whole documents; a chunk's blocks share one table of
frequencies, and each can be decoded on its own.  A block deals its ids in turn to many
lanes with a state each, so that a step codes one id of every lane at once.  At
checkpoints it notes the states and a checksum of the ids up to the next one:
readers can begin at any checkpoint, and damage is found.

Files are Parquet tables with the columns ``part``, ``at`` (ids before the chunk in its
part), ``size``, ``doc_ids``, ``sizes`` (ids of each document), ``table`` and ``blocks``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.coder import SLICE_BYTES, Coder
from tunestar.llm.ordering import after_parts
from tunestar.llm.words import kept_in_worker, text_slices

#: Frequencies add up to 2 to this power.
SCALE = 20
#: States lie from here to 2**63, so that none overflows; a state that would gives off its lower 32 bits.
LOW = np.uint64(1 << 31)
#: Ids in a block, lanes of a long block, and steps between checkpoints.
BLOCK, LANES, STEPS = 1 << 19, 2_048, 128
#: A chunk ends with the document that fills it.
CHUNK = 4 * BLOCK
CHUNKS = "part int, at long, size long, doc_ids array<long>, sizes array<long>, table binary, blocks array<binary>"
SCHEMA = pa.schema([
    ("part", pa.int32()), ("at", pa.int64()), ("size", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("table", pa.binary()), ("blocks", pa.list_(pa.binary())),
])
#: Documents in a batch sent back to Spark.
ROWS = 2_000
HALF, FULL = np.uint64(32), np.uint64(0xFFFFFFFF)


class Frequencies:
    """How often each id occurs, scaled to a sum of ``2**SCALE``; ids that occur keep at least 1."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids, self.shares = ids.astype(np.uint32), shares.astype(np.uint32)

    @classmethod
    def of(cls, tokens: np.ndarray) -> Frequencies:
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        if len(ids) > 1 << (SCALE - 1):
            raise ValueError(f"{len(ids)} different ids are too many")
        shares = np.maximum(1, (counts[ids] * ((1 << SCALE) / len(tokens))).astype(np.int64))
        # What rounding leaves over goes to the most frequent ids, or comes from them.
        over, order = int(shares.sum()) - (1 << SCALE), np.argsort(-shares, kind="stable")
        for at in order:
            taken = min(over, int(shares[at]) - 1) if over > 0 else over
            shares[at] -= taken
            over -= taken
            if not over:
                break
        return cls(ids, shares)

    def to_bytes(self) -> bytes:
        steps = np.diff(self.ids, prepend=np.uint32(0)).astype("<u4")
        return zlib.compress(np.stack([steps, self.shares.astype("<u4")]).view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1).tobytes(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> Frequencies:
        planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(2, 4, -1)
        steps, shares = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0]
        return cls(np.cumsum(steps, dtype=np.uint32), shares)

    @cached_property
    def firsts(self) -> np.ndarray:
        """Where each id's range of slots begins."""
        return np.cumsum(self.shares, dtype=np.uint64) - self.shares

    @cached_property
    def by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Share and first slot by id."""
        table = np.zeros((2, int(self.ids[-1]) + 1), np.uint64)
        table[0, self.ids], table[1, self.ids] = self.shares, self.firsts
        return table[0], table[1]

    @cached_property
    def by_slot(self) -> np.ndarray:
        """The place in ``ids`` of each slot's id."""
        return np.repeat(np.arange(len(self.ids), dtype=np.uint32), self.shares)


def encoded(tokens: np.ndarray, table: Frequencies) -> bytes:
    """A block of ids: header, states and checksum at each checkpoint, then the 32-bit words given off."""
    n = len(tokens)
    lanes = max(1, min(LANES, n // 64))
    steps = -(-n // lanes)
    grid = np.full(steps * lanes, table.ids[np.argmax(table.shares)], np.uint32)
    grid[:n] = tokens
    grid = grid.reshape(steps, lanes)
    shares, firsts = table.by_id
    state, words, notes = np.full(lanes, LOW), [], []
    given = 0
    scale, room = np.uint64(SCALE), np.uint64(63 - SCALE)
    # From the last id to the first, since a state gives back first what it took in last.
    for step in range(steps - 1, -1, -1):
        share = shares[grid[step]]
        full = state >= share << room
        if full.any():
            out = state[full]
            words.append((out & FULL).astype("<u4"))
            given += len(out)
            state[full] = out >> HALF
        whole = state // share
        state = (whole << scale) + (state - whole * share) + firsts[grid[step]]
        if step % STEPS == 0:
            check = zlib.crc32(tokens[step * lanes : (step + STEPS) * lanes].astype("<u4").tobytes())
            notes.append(np.array([given, check], "<u4").tobytes() + state.astype("<u8").tobytes())
    return np.array([n, lanes], "<u4").tobytes() + b"".join(reversed(notes)) + b"".join(w.tobytes() for w in words)


def decoded(block: bytes, table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from ``first`` up to ``last`` of a block, read from the last checkpoint before them."""
    n, lanes = np.frombuffer(block, "<u4", 2).tolist()
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    steps = -(-n // lanes)
    note, notes = 8 + 8 * lanes, -(-steps // STEPS)
    words = np.frombuffer(block, "<u4", offset=8 + notes * note)
    share_of, first_of, by_slot = table.shares.astype(np.uint64), table.firsts, table.by_slot
    scale, mask = np.uint64(SCALE), np.uint64((1 << SCALE) - 1)
    start = first // (lanes * STEPS)
    end = -(-last // (lanes * STEPS))
    out = np.empty((min(steps, end * STEPS) - start * STEPS, lanes), np.uint32)
    at, check = np.frombuffer(block, "<u4", 2, 8 + start * note).tolist()
    state = np.frombuffer(block, "<u8", lanes, 16 + start * note).astype(np.uint64)
    for step in range(len(out)):
        slot = state & mask
        found = by_slot[slot]
        out[step] = found
        state = share_of[found] * (state >> scale) + slot - first_of[found]
        low = np.flatnonzero(state < LOW)
        if len(low):
            state[low] = state[low] << HALF | words[at - len(low) : at]
            at -= len(low)
    ids = table.ids[out.ravel()][: n - start * STEPS * lanes]
    for number in range(start, end):
        check = np.frombuffer(block, "<u4", 2, 8 + number * note)[1]
        own = ids[(number - start) * STEPS * lanes : (number - start + 1) * STEPS * lanes]
        if zlib.crc32(own.astype("<u4").tobytes()) != check:
            raise ValueError(f"damaged token block: checksum {number} differs")
    return ids[first - start * STEPS * lanes : last - start * STEPS * lanes]


def write(docs: DataFrame, tokenizer: Broadcast, folder: str, end_id: int) -> None:
    """Write ``docs(doc_id, text)`` to token files in ``folder``, a new one, in the order of their ids.

    Each text is followed by ``end_id``; a null text counts as an empty one.  Null
    ids come first, and each of several equal ids keeps its own text.  Texts of any length are
    stored whole; other columns are left out; no rows give an empty table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, at = kept_in_worker(tokenizer, Coder), TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        sizes: list[np.ndarray] = []
        held: list[np.ndarray] = []

        def chunk() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            table = Frequencies.of(tokens)
            blocks = [encoded(tokens[i : i + BLOCK], table) for i in range(0, len(tokens), BLOCK)]
            row = {"part": part, "at": at, "size": len(tokens), "doc_ids": keys, "sizes": np.concatenate(sizes).tolist(),
                   "table": table.to_bytes(), "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        filled = 0
        for batch in batches:
            ids, row = batch.column(0).to_pylist(), 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                flat, starts = coder.encode(texts)
                own = np.insert(flat, starts[1:], end_id)
                keys += ids[row : row + len(texts)]
                sizes.append(np.diff(starts) + 1)
                held.append(own)
                row, filled = row + len(texts), filled + len(own)
                if filled >= CHUNK:
                    yield chunk()
                    at, filled, keys, sizes, held = at + filled, 0, [], [], []
        if filled:
            yield chunk()

    # Equal ids may be very many, so texts take part in the order.
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("tie"))
    in_order = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    in_order.select("doc_id", "text").mapInArrow(run, CHUNKS).write.parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of all documents in token files; ``start`` counts the ids of all documents before.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, keys, sizes, table, blocks = (column[row] for column in batch.columns)
                frequencies = Frequencies.from_bytes(table.as_py())
                tokens = np.concatenate([decoded(block.as_py(), frequencies) for block in blocks])
                ends = np.cumsum(sizes.values.to_numpy())
                data, starts = tokens.astype("<u4").tobytes(), np.concatenate([[0], ends[:-1]])
                for i in range(0, len(ends), ROWS):
                    ids = [data[4 * a : 4 * b] for a, b in zip(starts[i : i + ROWS].tolist(), ends[i : i + ROWS].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [keys.values.slice(i, len(ids)), pa.array(first.as_py() + starts[i : i + ROWS]), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "ids"],
                    )

    placed = after_parts(spark.read.schema(CHUNKS).parquet(folder), "part", F.col("at") + F.col("size"), "before")
    chunks = placed.select(F.col("before") + F.col("at"), "doc_ids", "sizes", "table", "blocks")
    return chunks.mapInArrow(run, "doc_id long, start long, ids binary")
