"""The operators applied to whole corpus tables, with their production parameters.

Each function takes ``(spark, data_dir)`` and returns one row for each row of
its table, or for each match, in a compact form: checksums stand for texts and
token ids.
"""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import (
    bpe,
    collocations,
    inner_product,
    language,
    merkle,
    packing,
    page_text,
    permutation_index,
    quality,
    sharding,
    simhash,
    token_files,
    url_filter,
)
from tunestar.session import fresh_folder

#: The tokenizer's file in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
#: The vocabulary whose pieces tell languages apart.
PIECES = "piece_bpe_32k.model"
#: Documents from this score on count as good.
GOOD = 0.7
#: Which sites to crawl: host, beginning of the path, verdict.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """Every fourth document, by a hash of its id: models are never fitted to these."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def language_model(documents: DataFrame) -> Broadcast:
    """A language model fitted to the documents that aren't held out."""
    return language.train(documents.where(~_held_out()), language.letter_pieces(_vocabulary(PIECES)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select(
        "doc_id", _held_out().alias("held_out"), language.identify(language_model(docs))(F.col("text")).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_model(documents: DataFrame, labels: DataFrame) -> Broadcast:
    """A quality model fitted to the labelled documents that aren't held out."""
    return quality.train(documents, labels.where(~_held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document: the probability that it is good, and whether it counts as good."""
    docs = _table(spark, data_dir, "documents")
    model = quality_model(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality.score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint of three-word runs, and its group at up to three differing bits."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), words=3, distance=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: number of tokens and checksums of ids and text."""
    tokenizer = bpe.load(spark, _vocabulary(TOKENIZER))
    coded = _table(spark, data_dir, "documents").select("doc_id", bpe.encode(tokenizer)(F.col("text")).alias("ids"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(tokenizer)(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4096 tokens; each piece has its ids and their checksum."""
    pieces = packing.pack(docs, bpe.load(docs.sparkSession, _vocabulary(TOKENIZER)))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents: one row for each piece of a document in a sequence; a checksum stands for its ids."""
    return packed_pieces(_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards of near equal bytes."""
    dealt = sharding.shard(_table(spark, data_dir, "documents"), shards=8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge(_table(spark, data_dir, "pages"), SITE_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return permutation_index.nearest(vectors, vectors.where("id % 100 = 0"), k=10)


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector, over components in whole 64ths."""

    def whole(x: Column) -> Column:
        # Doubles from 2**53 on are whole already; NaN and infinities must stay what they are, to be left out.
        x = 64 * x.cast("double")
        return F.when(F.abs(x) < inner_product.EXACT, F.floor(x).cast("double")).otherwise(x)

    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.transform("embedding", whole).alias("vector"))
    return inner_product.largest(vectors, vectors.where("id % 20 = 0"), k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def proved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether a copy without line ends of half the documents passes its check."""
    docs = _table(spark, data_dir, "documents")
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    copied = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "source", merkle.row_digest(*others, F.col("text")).alias("leaf"), merkle.row_digest(*others, copied).alias("copy")
    )
    proved = merkle.manifest(leaves).withColumn("folded_root", merkle.folded(F.col("copy"), F.col("proof")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, among those that occur 100 times or more."""
    return collocations.collocations(_table(spark, data_dir, "documents"), least=100, first=2_000)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read them back: each one's place, number of tokens and their checksum."""
    folder = fresh_folder(spark, "token-files")
    token_files.write(_table(spark, data_dir, "documents"), bpe.load(spark, _vocabulary(TOKENIZER)), folder, end_id=2)
    return token_files.read(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
