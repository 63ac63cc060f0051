"""Readers for the raw feeds stored as Parquet tables in one data folder.

Each feed is ``<data_dir>/<name>.parquet``.  Reads are lazy, so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded listening-log records, one row per log record."""
    return read_table(spark, data_dir, "listen_log")


def song_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded catalogue records, one row per catalogue record."""
    return read_table(spark, data_dir, "song_data")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log text, one row per line, with its position in the stored table.

    ``_file`` and ``_row`` (the Parquet file and the row's index in it) give the
    table order without a global sort; lines of one log file keep their order.
    """
    return read_table(spark, data_dir, "log_lines").select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue files: ``path`` and whole ``body`` text."""
    return read_table(spark, data_dir, "song_files")


def json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's ordered JSON path list (``position``, ``path``, ``target_column``)."""
    return read_table(spark, data_dir, "jsonpaths")
