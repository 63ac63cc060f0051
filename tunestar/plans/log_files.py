"""A star whose rows know their log file, so that a corrected file replaces only what it had brought.

The staged log, its quarantine and the three star tables that come from the log are
stored by ``source_file``.  Replacing files reads and writes no other file's rows.
This suits logs of a file for each hour or day; each file takes a folder in every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar import schemas
from tunestar.operators import constraints, identity, star
from tunestar.operators.staging import StagingResult, accepted_with
from tunestar.plans import named_star
from tunestar.sinks.named import NamedTables

FILE = "source_file"
#: Tables stored by log file, each with the column that orders its rows within a file.
BY_FILE = {"staging_events": "ts", "staging_events_rejects": "line_number", "songplay": "start_time", "users": "level", "time": "start_time"}


def reset(tables: NamedTables) -> None:
    """Remove every table with its data, and create all anew and empty, those from the log by file."""
    for name, schema in named_star.TABLES.items():
        tables.drop(name)
        if name not in BY_FILE:
            tables.create(name, schema)
        else:
            tables.create(name, schema if FILE in schema.names else T.StructType([*schema.fields, T.StructField(FILE, T.StringType())]), FILE)


def load_catalogue(tables: NamedTables, songs: StagingResult) -> None:
    """Stage catalogue records and add the songs and artists that they make."""
    named_star.stage(tables, "staging_songs", songs)
    catalogue = tables.read("staging_songs")
    tables.append("songs", constraints.guard_not_null(star.songs(catalogue), "songs", ["artist_id"]))
    tables.append("artists", star.artists(catalogue))


def _add(tables: NamedTables, name: str, rows: DataFrame) -> None:
    """Add rows so that a file's rows lie together; Spark splits large files and joins small ones."""
    tables.append(name, rows.hint("rebalance", F.col(FILE)).sortWithinPartitions(FILE, BY_FILE[name]))


def load_files(tables: NamedTables, log: StagingResult, files: list[str] | None = None) -> None:
    """Stage log records, which carry ``source_file``, and add the plays, users and times that they make.

    ``files`` names the files in ``log``, none of which may be loaded yet; without it, the tables must be empty.
    New plays get ids above all earlier ones.
    """
    first_id = identity.next_id_after(tables.read("songplay"), "songplay_id")
    _add(tables, "staging_events", accepted_with(log, FILE))
    _add(tables, "staging_events_rejects", named_star.rejected(log))
    events, carried = tables.read("staging_events"), (FILE,)
    if files is not None:
        events = events.where(F.col(FILE).isin(files))
    fact = star.numbered_songplay(events, tables.read("staging_songs"), first_id, carried=carried)
    _add(tables, "songplay", constraints.guard_not_null(fact, "songplay", schemas.required(schemas.SONGPLAY)))
    _add(tables, "users", star.users(events, carried))
    _add(tables, "time", star.time(tables.read("songplay").where(F.col("songplay_id") >= first_id), carried))


def _counts(tables: NamedTables, name: str, files: list[str]) -> dict[str, int]:
    found = tables.read(name).where(F.col(FILE).isin(files)).groupBy(FILE).count()
    return {r[0]: r[1] for r in found.collect()}


def replace_files(tables: NamedTables, log: StagingResult, files: list[str] | None = None) -> DataFrame:
    """Put new deliveries of log files in the place of all that these files had brought.

    ``files`` names them, by default those that ``log`` has records of; one without
    records loses its rows.  Rows of other files stay as they are, ids included.  The
    old rows go first: after a stop, deliver the same files again.  Only the files' names and
    counts pass through the driver.  Returns ``(source_file, staged_before, staged_after,
    facts_before, facts_after)`` for each file.
    """
    if files is None:
        files = [r[0] for r in log.annotated.select(f"_raw_{FILE}").where(f"_raw_{FILE} is not null").distinct().collect()]
    before = [_counts(tables, name, files) for name in ("staging_events", "songplay")]
    for name in BY_FILE:
        tables.drop_partitions(name, FILE, files)
    load_files(tables, log, files)
    after = [_counts(tables, name, files) for name in ("staging_events", "songplay")]
    rows = [(f, before[0].get(f, 0), after[0].get(f, 0), before[1].get(f, 0), after[1].get(f, 0)) for f in sorted(files)]
    return tables.spark.createDataFrame(
        rows, "source_file string, staged_before bigint, staged_after bigint, facts_before bigint, facts_after bigint")
