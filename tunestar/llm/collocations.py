"""Phrases whose words occur together far more often than chance has it.

Phrases are counted in suffix trees that reach five words deep, built in parts.
Two passes count words and pairs; a phrase with a rare pair in it is rare itself, so
suffixes end there.  The rest are divided by their first words: beginnings with
more suffixes than a task may hold are told apart by further words, and small ones are
put together, so each group fits into memory and its subtree is built on its own.
The total of a node's leaves is its phrase's count.

Words travel as 64-bit hashes of language and word.  All words are checked to have
different ones; otherwise they are hashed anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tunestar.llm.ordering import with_running_total
from tunestar.llm.words import text_slices
from tunestar.session import fresh_folder

#: Words in the longest phrases.
LONGEST = 5
#: Different suffixes in a group; one may hold up to twice as many.
BUDGET = 1 << 19
#: Bits that tell frequent words and pairs: 8 MB, whatever the corpus.  A rare one that is taken for frequent is counted in vain.
BITS = 1 << 26
#: Text handled at once.
SLICE_BYTES = 16 << 20
#: Lower-case letters for ASCII capitals, and one border for all characters that end a piece.
BORDERS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(bytes(range(65, 91)) + BORDERS, bytes(range(97, 123)) + b"." * len(BORDERS))
SUFFIX = [f"w{i}" for i in range(1, LONGEST + 1)]


def _runs(batches: Iterator[pa.RecordBatch], salt: int) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """Texts as ``(language, distinct words, their hashes, positions)``; the hash of a border between pieces is 0."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(1), SLICE_BYTES):
            langs = batch.column(0).slice(at, len(texts))
            at += len(texts)
            for lang in langs.unique().to_pylist():
                own = texts.filter(pc.equal(langs, lang)).cast(pa.binary()).to_pylist()
                text = b"\n".join(own).translate(PLAIN).replace(b".", b" . ")
                coded = pc.ascii_split_whitespace(pa.array([text], pa.string())).flatten().dictionary_encode()
                words = coded.dictionary.cast(pa.binary()).to_pylist()
                start = lang.encode() + b"\t"
                hashes = np.array([0 if w in (b"", b".") else xxh64_intdigest(start + w, salt) for w in words], np.uint64)
                yield lang, words, hashes.view(np.int64), coded.indices.to_numpy()


def _word_counts(texts: DataFrame, salt: int) -> DataFrame:
    """``(lang, word, w, n)``: how often each word occurs in its language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, hashes, codes in _runs(batches, salt):
            real = np.array([w not in (b"", b".") for w in words], bool)
            n = np.bincount(codes, minlength=len(words))
            kept = pa.array(words, pa.binary()).cast(pa.string()).filter(pa.array(real))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(kept), pa.string()), kept, pa.array(hashes[real]), pa.array(n[real])], names=["lang", "word", "w", "n"]
            )

    return texts.mapInArrow(run, "lang string, word string, w long, n long").groupBy("lang", "word", "w").agg(F.sum("n").alias("n"))


def _slot(first: np.ndarray | Column, second: np.ndarray | Column) -> np.ndarray | Column:
    """The bit of a pair of words."""
    if isinstance(first, np.ndarray):
        return (first ^ (second.view(np.uint64) >> np.uint64(7)).view(np.int64)) & (BITS - 1)
    return first.bitwiseXOR(F.shiftrightunsigned(second, 7)).bitwiseAND(F.lit(BITS - 1))


def _marked(slots: DataFrame) -> Broadcast:
    """Broadcast a table of bits, set at the positions in the only column of ``slots``."""
    slot = F.col(slots.columns[0]) + 1
    parts = slots.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros(BITS // 8, np.uint8)
    for part, bits in parts.collect():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return slots.sparkSession.sparkContext.broadcast(table)


def _is_marked(table: Broadcast, slots: np.ndarray) -> np.ndarray:
    return (table.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _frequent_runs(batches: Iterator[pa.RecordBatch], salt: int, words: Broadcast) -> Iterator[np.ndarray]:
    """Hashes of consecutive words, 0 for borders and rare words."""
    for _, _, hashes, codes in _runs(batches, salt):
        yield np.where(_is_marked(words, hashes & (BITS - 1)), hashes, 0)[codes]


def _pair_counts(texts: DataFrame, salt: int, words: Broadcast) -> DataFrame:
    """``(w1, w2, n)`` for pairs of frequent words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _frequent_runs(batches, salt, words):
            both = np.flatnonzero((found[:-1] != 0) & (found[1:] != 0))
            yield pa.RecordBatch.from_arrays([pa.array(found[both]), pa.array(found[both + 1])], names=["w1", "w2"])

    return texts.mapInArrow(run, "w1 long, w2 long").groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"))


def _suffix_counts(texts: DataFrame, salt: int, words: Broadcast, pairs: Broadcast) -> DataFrame:
    """``(w1 to w5, n)``: suffixes of three words and more, ending before the first rare pair; zeros fill them up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _frequent_runs(batches, salt, words):
            found = np.append(found, np.zeros(LONGEST, np.int64))
            joined = (found[:-1] != 0) & (found[1:] != 0)
            at = np.flatnonzero(joined)
            joined[at] = _is_marked(pairs, _slot(found[at], found[at + 1]))
            at = np.flatnonzero(joined[:-1] & joined[1:])
            columns, going = [found[at], found[at + 1], found[at + 2]], np.ones(len(at), bool)
            for i in range(3, LONGEST):
                going = going & joined[at + i - 1]
                columns.append(np.where(going, found[np.where(going, at + i, 0)], 0))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=SUFFIX)

    return texts.mapInArrow(run, ", ".join(f"{w} long" for w in SUFFIX)).groupBy(*SUFFIX).agg(F.count(F.lit(1)).alias("n"))


def _stored(df: DataFrame, label: str) -> DataFrame:
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _grouped(suffixes: DataFrame, budget: int) -> DataFrame:
    """``suffixes`` with the length of the beginning that tells their group, and its ``group``."""

    def beginning(length: int) -> Column:
        return F.array(*SUFFIX[:length])

    parts, left = None, suffixes
    for length in range(2, LONGEST + 1):
        sizes = _stored(left.groupBy(beginning(length).alias("start")).agg(F.count(F.lit(1)).alias("size")), "beginnings")
        fitting = sizes.where((F.col("size") <= budget) | F.lit(length == LONGEST))
        parts = parts.union(fitting) if parts else fitting
        large = sizes.where(F.col("size") > budget)
        if length == LONGEST or large.isEmpty():
            break
        left = left.join(large.select("start"), beginning(length) == F.col("start"), "left_semi")
    groups = with_running_total(parts, ["start"], F.col("size"), "before").select("start", F.expr(f"before div {budget}").alias("group"))
    starts = suffixes.withColumn("start", F.explode(F.array(*[beginning(n) for n in range(2, length + 1)])))
    return starts.join(groups, "start").select(*SUFFIX, "n", F.size("start").alias("told_by"), "group")


def _subtree_counts(grouped: DataFrame, least: int) -> DataFrame:
    """``(words, n)`` for phrases of three words and more."""

    def run(group: pa.Table) -> pa.Table:
        words = np.stack([group[w].to_numpy() for w in SUFFIX])
        order = np.lexsort(words[::-1])
        words, n, told_by = words[:, order], group["n"].to_numpy()[order], group["told_by"].to_numpy()[order]
        # A node begins where any word down to its depth differs from the suffix before.
        begins = np.ones(len(n), bool)
        begins[1:] = (words[:2, 1:] != words[:2, :-1]).any(axis=0)
        phrases, totals = [], []
        for depth in range(3, LONGEST + 1):
            begins[1:] |= words[depth - 1, 1:] != words[depth - 1, :-1]
            nodes = np.flatnonzero(begins)
            total = np.add.reduceat(n, nodes)
            # Nodes above a group's beginning may have leaves in other groups, too.
            kept = (words[depth - 1, nodes] != 0) & ((total >= least) | (depth < told_by[nodes]))
            phrases.append(pa.ListArray.from_arrays(
                np.arange(kept.sum() + 1, dtype=np.int32) * depth, pa.array(words[:depth, nodes[kept]].T.ravel())))
            totals.append(total[kept])
        return pa.table([pa.concat_arrays(phrases), pa.array(np.concatenate(totals))], names=["words", "n"])

    return grouped.groupBy("group").applyInArrow(run, "words array<long>, n long").groupBy("words").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int = 100, budget: int = BUDGET) -> tuple[DataFrame, DataFrame]:
    """``(lang, word, w, n)`` of all words, and ``(words, n)`` of phrases that occur ``least`` times or more."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce(F.col("text").cast("string"), F.lit("")))
    for salt in count():
        words = _stored(_word_counts(texts, salt), "words")
        if words.groupBy("w").count().where("count > 1 or w = 0").isEmpty():
            break
    frequent = words.where(F.col("n") >= least)
    known = _marked(frequent.select(F.col("w").bitwiseAND(F.lit(BITS - 1))))
    pairs = _stored(_pair_counts(texts, salt, known).where(F.col("n") >= least), "pairs")
    together = _marked(pairs.select(_slot(F.col("w1"), F.col("w2"))))
    suffixes = _stored(_suffix_counts(texts, salt, known, together), "suffixes")
    longer = _subtree_counts(_grouped(suffixes, budget), least).where(F.col("n") >= least)
    phrases = frequent.select(F.array("w").alias("words"), "n").union(pairs.select(F.array("w1", "w2"), "n")).union(longer)
    return words, _stored(phrases, "phrases")


def collocations(docs: DataFrame, least: int = 100, first: int = 2_000, budget: int = BUDGET) -> DataFrame:
    """The ``first`` phrases of each language of ``docs(lang, text)`` by how much closer their words stand than by chance.

    Words are separated by blanks and tabs, and pieces of text, which phrases don't
    cross, by line ends and ``.,;:!?``.  Capitals of ASCII count as small letters.  A phrase of two to five
    words counts if it occurs ``least`` times or more, and no longer one holds all of
    its occurrences.  Its score is ``1000 * a * n / (l * r)``, rounded down, at the cut
    that makes it smallest: ``a``, ``l`` and ``r`` count the phrase and the parts left and right of
    the cut, and ``n`` all words of the language.  Ties go to the more frequent phrase, then to the
    first by byte order.

    A null language is ``und``, a null text an empty one.  Repeated rows count
    each time, texts of any length as a whole; other columns are ignored; no rows give no phrases.
    """
    words, phrases = phrase_counts(docs, least, budget)
    size = F.size("words")
    shorter = phrases.where(size > 2).select(
        F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "n")
    whole = phrases.where(size > 1).join(shorter, ["words", "n"], "left_anti")

    names = words.where(F.col("n") >= least).select("w", "word", "lang")
    named = whole.select("words", F.col("n").alias("a"), F.posexplode("words").alias("at", "w")).join(names, "w").groupBy("words", "a").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    named = named.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")

    cuts = named.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, size - F.col("k")))
    cuts = cuts.join(phrases.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(phrases.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    # Products of counts may pass 64 bits.
    score = F.expr("(cast(1000 as decimal(4, 0)) * cast(a as decimal(15, 0)) * cast(n as decimal(18, 0)))"
                   " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
