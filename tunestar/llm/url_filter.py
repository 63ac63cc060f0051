"""Allow and block rules for URLs, looked up in cascades of Bloom filters.

A Bloom filter holds a list's keys in a few bits each but also lets some others
pass.  Those others are known here, since all keys that the corpus can ask for are
known: the next filter holds them, the one after it the listed keys that this
one lets pass, and so on, until a filter lets no wrong key pass.  For the keys
of the corpus the cascade then answers exactly, without a join with the list.

All of it is DataFrame functions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.session import fresh_folder

#: Filter bits for each key, and how many of them a key sets.
BITS, HASHES = 10, 5
#: The largest filter that is sent to every task, in bits.
MOST_BITS = 1 << 30


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Bloom:
    """One filter: its bits in words of 64, as a JSON list that Spark reads once for each query."""

    level: int
    bits: int
    words: str

    @staticmethod
    def places(key: Column, level: int, bits: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]

    @classmethod
    def of(cls, keys: DataFrame, level: int, count: int) -> Bloom:
        """A filter that holds ``count`` keys."""
        bits = -(-max(64, BITS * count) // 64) * 64
        if bits > MOST_BITS:
            raise ValueError(f"a filter of {count} keys is too large to send to every task")
        place = keys.select(F.explode(F.array(*cls.places(F.col("key"), level, bits))).alias("place"))
        bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
        found = place.groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
        words = [0] * (bits // 64)
        for word, value in found:
            words[word] = value
        return cls(level, bits, json.dumps(words))

    def passes(self, key: Column) -> Column:
        words = F.from_json(F.lit(self.words), "array<bigint>")
        return reduce(
            Column.__and__,
            (F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
             for p in self.places(key, self.level, self.bits)),
        )


@dataclass(frozen=True)
class Cascade:
    """Exact membership in a list, for all keys of a known universe."""

    filters: tuple[Bloom, ...]

    @classmethod
    def of(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """``listed(key)`` and ``universe(key)`` may overlap and repeat keys; null keys are left out."""
        listed = listed.where(F.col("key").isNotNull()).distinct()
        holds, others = listed, universe.where(F.col("key").isNotNull())
        filters: list[Bloom] = []
        while count := holds.count():
            now = Bloom.of(holds, len(filters), count)
            filters.append(now)
            # What this filter wrongly lets pass is what the next one holds.
            wrong = others.where(now.passes(F.col("key"))).distinct()
            if len(filters) == 1:
                wrong = wrong.join(listed, "key", "left_anti")
            folder = fresh_folder(listed.sparkSession, "passed")
            wrong.write.parquet(folder)
            holds, others = listed.sparkSession.read.parquet(folder), holds
        return cls(tuple(filters))

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first filter that stops it decides."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for now in reversed(self.filters):
            answer = F.when(now.passes(key), answer).otherwise(F.lit(now.level % 2 == 1))
        return answer


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Judge ``pages(page_id, url)`` by rules ``(host, path, "allow" or "block")``.

    A rule fits its host and all its subdomains where the URL's path starts with
    the rule's; of several, the longest decides.  Returns ``(page_id, host, path,
    rule, verdict)`` for each row; without a fitting rule, ``rule`` is null and the
    verdict is ``default``.  A null URL, or one without ``://``, has an empty host and
    path and fits no rule.
    """
    spark = pages.sparkSession
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = sorted({host.count(".") + 1 for host, _, _ in rules})
    lengths = sorted({len(path) for _, path, _ in rules})
    # All that a rule could be for this URL: ends of its host with beginnings of its path.
    keys = F.array_distinct(F.array(*(
        F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, size)) for n in labels for size in lengths
    )))
    folder = fresh_folder(spark, "url-keys")
    parsed.select(F.explode(keys).alias("key")).distinct().write.parquet(folder)
    universe = spark.read.parquet(folder)

    def longest(verdict: str) -> Column:
        listed = [(host + path,) for host, path, own in rules if own == verdict]
        cascade = Cascade.of(spark.createDataFrame(listed, "key string"), universe)
        fitting = F.filter("keys", cascade.contains)
        return F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("size"), k.alias("rule"))))

    found = parsed.withColumn("keys", keys).select(
        "page_id", "host", "path", longest("allow").alias("allow"), longest("block").alias("block")
    )
    blocks = F.coalesce(F.col("block.size"), F.lit(0)) > F.coalesce(F.col("allow.size"), F.lit(0))
    return found.select(
        "page_id", "host", "path",
        F.when(blocks, F.col("block.rule")).otherwise(F.col("allow.rule")).alias("rule"),
        F.when(blocks, "block").when(F.col("allow").isNotNull(), "allow").otherwise(default).alias("verdict"),
    )
