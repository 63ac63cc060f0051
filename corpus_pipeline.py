"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before it kept.  ``run`` writes every
stage's result as Parquet to the shared work folder, so a lost executor never
costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import language, quality, queries, simhash
from tunestar.session import fresh_folder


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without letters go."""
    model = queries.language_model(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return docs.where(language.identify(model)(F.col("text"))["lang"] != language.UNKNOWN)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that read like those labelled as good."""
    model = queries.quality_model(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    return docs.where(quality.score(model)(F.col("text")) >= queries.GOOD)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the first row with its smallest id."""
    return simhash.first_of_groups(docs, words=3, distance=3)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens: one row, with its token ids, for each piece of a document."""
    return queries.packed_pieces(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
