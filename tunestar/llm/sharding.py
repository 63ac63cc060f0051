"""Dealing records into shards of near equal size through fixed virtual slots.

Records hash into a few thousand slots, whose number never changes.  A stored
map says which shard holds each slot.  To rebalance, or to add shards, the bytes
in each slot are summed up and the map is edited: it moves as few slots as
bring the shards close together, and all other records stay where they are.
Each edit is a new version; older versions stay readable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.session import fresh_folder

SLOTS = 8_192


@dataclass(frozen=True)
class SlotMap:
    """The shard of each slot."""

    version: int
    shard_of: tuple[int, ...]

    @classmethod
    def first(cls, shards: int, slots: int = SLOTS) -> SlotMap:
        """Slots dealt round."""
        return cls(1, tuple(slot % shards for slot in range(slots)))

    def store(self, spark: SparkSession, folder: str) -> None:
        """Add this version to a folder of versions."""
        rows = [(self.version, slot, shard) for slot, shard in enumerate(self.shard_of)]
        table = spark.createDataFrame(rows, "version int, slot int, shard int").coalesce(1)
        table.write.mode("error").parquet(f"{folder}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
        """A stored version, the latest by default."""
        stored = spark.read.option("recursiveFileLookup", "true").parquet(folder)
        version = version or stored.agg(F.max("version")).first()[0]
        rows = stored.where(F.col("version") == version).orderBy("slot").select("shard").collect()
        return cls(version, tuple(shard for (shard,) in rows))

    def rebalanced(self, sizes: dict[int, int], shards: int) -> SlotMap:
        """The next version for ``shards`` shards, given the bytes in each slot.

        The fullest shard gives the emptiest one the slot that comes closest to
        half their difference, until no move brings them closer.  Slots of
        shards that no longer exist go to the emptiest ones first.
        """
        size = np.array([sizes.get(slot, 0) for slot in range(len(self.shard_of))], np.int64)
        shard_of = np.array(self.shard_of)
        load = np.bincount(shard_of, size, minlength=shards)[:shards].astype(np.int64)
        gone = np.flatnonzero(shard_of >= shards)
        for slot in gone[np.argsort(-size[gone], kind="stable")]:
            shard_of[slot] = load.argmin()
            load[shard_of[slot]] += size[slot]
        while True:
            full, free = load.argmax(), load.argmin()
            apart = load[full] - load[free]
            own = np.flatnonzero((shard_of == full) & (size > 0) & (size < apart))
            if not len(own):
                return SlotMap(self.version + 1, tuple(shard_of.tolist()))
            slot = own[np.abs(2 * size[own] - apart).argmin()]
            shard_of[slot] = free
            load[full] -= size[slot]
            load[free] += size[slot]


def shard(docs: DataFrame, shards: int, maps: str | None = None, slots: int = SLOTS) -> DataFrame:
    """Deal ``docs(doc_id, text)`` into shards 0 to ``shards - 1`` of near equal bytes.

    ``maps`` is a folder with versions of the slot map: the latest is edited and
    the result is stored there as the next one.  Without it, a new map begins in
    the shared work folder.

    Returns ``(doc_id, size, text_crc32, virtual_slot, shard, place,
    map_version)`` for each row: ``size`` is the text's UTF-8 bytes plus 1 (a null
    text has none, and the checksum of an empty one), ``place`` its place in the
    shard from 0.  A row's slot depends on its id alone, unless rows that share
    an id, or have none, outgrow a slot: these are spread over all slots.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "records")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("read_at"),
    ).write.parquet(folder)
    records = spark.read.parquet(folder)

    total = records.agg(F.sum("size")).first()[0] or 0
    by_id = records.groupBy("doc_id").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    # Each of these holds more than a slot's share of all bytes, so there are fewer of them than slots.
    large = by_id.where((F.col("rows") > 1) & (F.col("bytes") > total / slots)).select(F.col("doc_id").alias("large_id"))
    spread = F.when(F.col("is_large"), F.col("read_at")).otherwise(0)
    slotted = (
        records.join(F.broadcast(large.withColumn("is_large", F.lit(True))), F.col("doc_id").eqNullSafe(F.col("large_id")), "left")
        .withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", spread), F.lit(slots)).cast("int"))
        .drop("large_id", "is_large")
    )
    filled = {r[0]: (r[1], r[2]) for r in slotted.groupBy("virtual_slot").agg(F.sum("size"), F.count(F.lit(1))).collect()}

    if maps is None:
        maps = fresh_folder(spark, "slot-maps")
        SlotMap.first(shards, slots).store(spark, maps)
    now = SlotMap.load(spark, maps).rebalanced({slot: size for slot, (size, _) in filled.items()}, shards)
    now.store(spark, maps)

    places, starts = [0] * shards, []
    for slot, (_, rows) in sorted(filled.items()):
        own = now.shard_of[slot]
        starts.append((slot, own, places[own]))
        places[own] += rows
    slot_table = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("read_at")) - 1
    return slotted.withColumn("in_slot", in_slot).join(F.broadcast(slot_table), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard",
        (F.col("start") + F.col("in_slot")).alias("place"), F.lit(now.version).alias("map_version"),
    )
