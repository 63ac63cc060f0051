"""Readers for raw JSON feeds as they are delivered: folder trees of text files.

Paths are URIs of any file system that Spark reaches.  Folders are searched at
every depth.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.sources.json_text import check_paths, is_blank


def log_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Every line of the log files below ``uri``, with its file and its position there.

    Spark splits large files: ``_file`` is where a split begins in its file, and
    ``_row`` grows with the lines of a split.
    """
    return spark.read.option("recursiveFileLookup", "true").text(uri).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_file"),
        F.monotonically_increasing_id().alias("_row"),
    )


def with_line_number(rejected: DataFrame, lines: DataFrame) -> DataFrame:
    """Fill ``line_number``, a line's 1-based position in its file, from where each part of a file begins.

    ``rejected`` carries the position columns of ``lines`` as ``_raw__file`` and ``_raw__row``.
    """
    parts = lines.groupBy("source_file", "_file").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("source_file").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_file", F.col("_file").alias("_raw__file"), "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_raw__row") - F.col("_first") + 1
    return rejected.join(parts, ["source_file", "_raw__file"]).withColumn("line_number", number)


def song_files(spark: SparkSession, uri: str) -> DataFrame:
    """Every catalogue record below ``uri``: the file's ``path`` and the record's text as ``body``.

    A file holds one record on each line, or a single one that may take several
    lines.  In the first case every line that isn't blank begins with a brace.
    """
    files = spark.read.option("recursiveFileLookup", "true")
    path = F.col("_metadata.file_path").alias("path")
    lines = files.text(uri).select(path, F.col("value").alias("body")).where(~is_blank(F.col("body")))
    by_line = lines.groupBy("path").agg(F.bool_and(F.ltrim("body").startswith("{")).alias("by_line"))
    records = lines.join(by_line.where("by_line"), "path").select("path", "body")
    whole = files.text(uri, wholetext=True).select(path, F.col("value").alias("body"))
    return records.union(whole.join(by_line.where("not by_line"), "path").select("path", "body"))


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder exists."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path)


def json_paths(spark: SparkSession, uri: str) -> list[str]:
    """The log's path list, a file ``{"jsonpaths": [...]}`` with one path for each staging column."""
    listed = json.loads(spark.read.text(uri, wholetext=True).first()[0])["jsonpaths"]
    return check_paths(list(enumerate(listed)), len(schemas.STAGING_EVENTS))
