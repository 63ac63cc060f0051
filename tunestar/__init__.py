"""tunestar: a Spark-native ETL that turns a music-streaming listening log and a
song catalogue into a star schema (songplay fact; users, songs, artists and
time dimensions), plus the audits, dimension maintenance, streaming and
analytics jobs a data team runs around it.

Sub-packages:

- ``sources``   readers for the raw feeds (decoded tables, raw JSON text, file trees)
- ``functions`` column expressions: epoch-millisecond times, calendar parts,
                typed conversion with rejection reasons, text helpers
- ``operators`` DataFrame -> DataFrame building blocks (staging, star
                transforms, dense ids, constraints, dedup, sessions, graphs, ML)
- ``sinks``     the path-based warehouse the jobs write to
- ``plans``     end-to-end jobs and reports, each a function of
                ``(spark, data_dir)`` returning a DataFrame
- ``streaming`` Structured Streaming versions of the staging and fact jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
