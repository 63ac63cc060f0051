"""The star schema in named tables: reset, load and build, and erase listeners.

Each feed is converted straight into its table, and rejected records into a
quarantine beside it, so no other copy of a record exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.operators import constraints, star
from tunestar.operators.staging import REASON, StagingResult
from tunestar.plans.etl import QUARANTINE_EVENTS, quarantine_columns
from tunestar.sinks.named import NamedTables
from tunestar.sources import json_folders, json_text

REJECTS = {"staging_events_rejects": QUARANTINE_EVENTS, "staging_songs_rejects": QUARANTINE_EVENTS}
#: The seven tables and the two quarantines.
TABLES = schemas.STAR_TABLES | REJECTS


def reset(tables: NamedTables) -> None:
    """Remove every table with its data, and create all anew, empty and typed."""
    for name in TABLES:
        tables.drop(name)
    for name, schema in TABLES.items():
        tables.create(name, schema)


def stage(tables: NamedTables, table: str, result: StagingResult, record: tuple | None = None) -> None:
    """Add a feed's accepted records to ``table`` and the others to its quarantine.

    ``record`` names the carried columns with a rejected record's file, line number and text.
    """
    tables.append(table, result.accepted)
    tables.append(f"{table}_rejects", rejected(result, record))


def rejected(result: StagingResult, record: tuple | None = None) -> DataFrame:
    """A feed's rejected records as rows of its quarantine."""
    columns = [c.alias(name) for name, c in quarantine_columns(result.annotated, record)]
    return result.annotated.where(F.col(REASON).isNotNull()).select(*columns)


def build(tables: NamedTables) -> None:
    """Add the star that the staged tables make to the five star tables."""
    events, catalogue = tables.read("staging_events"), tables.read("staging_songs")
    fact = star.numbered_songplay(events, catalogue, tables.read("songplay").count())
    fact = constraints.guard_not_null(fact, "songplay", schemas.required(schemas.SONGPLAY))
    tables.append("songplay", fact)
    tables.append("users", star.users(events).sortWithinPartitions("level"))
    tables.append("songs", constraints.guard_not_null(star.songs(catalogue), "songs", ["artist_id"]))
    tables.append("artists", star.artists(catalogue))
    tables.append("time", star.time(tables.read("songplay")))


def load_folders(spark: SparkSession, log: str, json_paths: str, songs: str, target: str, database: str = "star") -> DataFrame:
    """Whole job from folders of JSON files into named tables that are stored below ``target``.

    ``log`` and ``songs`` are folders, searched at every depth, and ``json_paths`` is the log's path
    list.  The seven tables and the quarantines of rejected records become tables of
    ``database``, a new one, each in the folder ``<target>/<name>``.  Fails before any work if one of these
    folders exists.  Returns each table's number of rows.
    """
    if taken := [name for name in TABLES if json_folders.exists(spark, f"{target}/{name}")]:
        raise FileExistsError(f"{target} already holds {', '.join(taken)}")
    paths = json_folders.json_paths(spark, json_paths)
    tables = NamedTables.at(spark, target, database)
    reset(tables)
    lines = json_folders.log_lines(spark, log)
    result = json_text.stage_log_lines(lines.where(~json_text.is_blank(F.col("line"))), paths)
    tables.append("staging_events", result.accepted)
    # Only rejected lines are numbered, from the place of each part of a file: no other line is moved.
    failed = result.annotated.where(F.col(REASON).isNotNull())
    quarantined = failed.select("_raw__file", "_raw__row", *[c.alias(name) for name, c in quarantine_columns(result.annotated, ("source_file", None, "line"))])
    tables.append("staging_events_rejects", json_folders.with_line_number(quarantined, lines))
    stage(tables, "staging_songs", json_text.stage_song_files(json_folders.song_files(spark, songs)), ("path", None, "body"))
    build(tables)
    return row_counts(tables, TABLES)


def row_counts(tables: NamedTables, names) -> DataFrame:
    rows = [(name, tables.read(name).count()) for name in names]
    return tables.spark.createDataFrame(rows, "table_name string, row_count bigint")


def erase_listeners(tables: NamedTables, listeners: DataFrame) -> DataFrame:
    """Remove all records of ``listeners(user_id)`` from staging, star and quarantine.

    Tables that hold any are stored anew and their old files deleted, so no
    earlier version keeps the rows; the others aren't touched.  ``time`` loses one row
    for each erased fact row.  Erasing the same listeners again erases nothing.
    Returns ``(table_name, rows_before, rows_erased, rows_after)`` of the seven tables.
    """
    ids = listeners.select(F.col("user_id").cast("int").alias("_erased")).where("_erased is not null").distinct()
    # Also found in lines that are cut off or otherwise no valid JSON.
    quoted = F.regexp_extract("record", r'"userId"\s*:\s*"?\s*([0-9]+)', 1).try_cast("int")
    owner = {"staging_events": F.col("userId"), "songplay": F.col("user_id"), "users": F.col("user_id"), "staging_events_rejects": quoted}
    rows = []
    for name in ("staging_events", "staging_songs", "time", "songplay", "users", "songs", "artists", "staging_events_rejects"):
        stored = tables.read(name)
        before = stored.count()
        if name == "time":  # before the fact rows that tell which ones are gone
            fact = tables.read("songplay")
            gone = star.time(fact.join(ids, fact["user_id"] == ids["_erased"], "left_semi"))
            erased, kept = gone.count(), stored.exceptAll(gone)
        elif name in owner:
            erased = stored.join(ids, owner[name] == ids["_erased"], "left_semi").count()
            kept = stored.join(ids, owner[name] == ids["_erased"], "left_anti")
        else:
            erased = 0
        if erased:
            sort_key = next((f.name for f in TABLES[name].fields if f.metadata.get("sort_key")), None)
            if sort_key == "start_time":
                kept = kept.repartitionByRange(sort_key)
            tables.replace(name, kept.sortWithinPartitions(sort_key) if sort_key else kept)
        rows.append((name, before, erased, tables.read(name).count()))
    return tables.spark.createDataFrame(
        [row for row in rows if row[0] in schemas.STAR_TABLES], "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
