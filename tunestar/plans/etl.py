"""The load-and-build job: raw feeds -> staging tables -> star schema.

Steps, each a separate table write (as in any warehouse without cross-table
transactions):

1. reset: the seven tables are dropped and re-created empty;
2. stage: the log, then the catalogue, each from decoded records and/or raw
   JSON text; rejected records go to quarantine tables with a reason;
3. build: ``songplay``, ``users``, ``songs``, ``artists``, ``time`` in that
   order; ``time`` is read back from the stored fact.

Every write is a *load* of a table (see :class:`~tunestar.sinks.warehouse.Warehouse`)
with a deterministic id derived from the run id and step name.  A completed
write is recorded durably; a restarted run skips recorded writes and redoes an
interrupted one from scratch, which replaces any half-written load.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar import schemas
from tunestar.operators import constraints, staging, star
from tunestar.sinks.warehouse import Warehouse
from tunestar.sources import json_text

STAGING = ("staging_events", "staging_songs")
STAR = ("songplay", "users", "songs", "artists", "time")

QUARANTINE_EVENTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("record", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("column_name", T.StringType()),
])
QUARANTINE_SONGS = QUARANTINE_EVENTS


@dataclass
class Sources:
    """Raw feeds of one run.  Any of them may be absent."""

    listen_log: DataFrame | None = None      # decoded log records
    log_lines: DataFrame | None = None       # raw log text (with _file/_row order columns)
    json_paths: list[str] | None = None      # ordered JSON paths for log_lines
    song_data: DataFrame | None = None       # decoded catalogue records
    song_files: DataFrame | None = None      # raw catalogue files (path, body)


@dataclass
class RunReport:
    added: dict[str, int] = field(default_factory=dict)
    rejected: dict[str, int] = field(default_factory=dict)


StepHook = Callable[[str, str], None]


class StarJob:
    """The load-and-build job over one warehouse folder."""

    def __init__(self, warehouse: Warehouse, run_id: str = "run1", hook: StepHook | None = None,
                 fault: Callable[[str], Column | None] | None = None):
        """``hook(phase, step)`` is called before and after each table write;
        ``fault(step)`` may return a condition that makes the write's tasks fail
        on matching rows.  Both let operators rehearse crashes and restarts."""
        self.wh = warehouse
        self.spark = warehouse.spark
        self.run_id = run_id
        self.hook = hook or (lambda phase, step: None)
        self.fault = fault or (lambda step: None)
        self._done: set[tuple[str, str]] | None = None

    # -- bookkeeping -------------------------------------------------------
    def step_key(self, step: str) -> str:
        return f"{self.run_id}-{step}"

    def done(self, table: str, step: str) -> bool:
        return self.wh.step_rows(table, self.step_key(step)) is not None

    def _write(self, df: DataFrame, table: str, step: str, **layout) -> int:
        """Write one load unless its step is already logged; returns rows of the load."""
        key = self.step_key(step)
        logged = self.wh.step_rows(table, key)
        if logged is not None:
            return logged
        self.hook("before", f"{table}:{step}")
        failing = self.fault(f"{table}:{step}")
        if failing is not None:
            first = df.columns[0]
            df = df.withColumn(first, F.when(failing, F.raise_error(F.lit(f"stopped during {table}")))
                               .otherwise(F.col(first)))
        rows = self.wh.append(df, table, key, **layout)
        self.hook("after", f"{table}:{step}")
        return rows

    def table(self, name: str) -> DataFrame:
        return self.wh.read(name, schemas.STAR_TABLES[name])

    # -- reset -------------------------------------------------------------
    def reset(self) -> None:
        """Drop and re-create the seven tables (and quarantines) empty: a new generation."""
        self.wh.reset(self.step_key("reset"))

    # -- staging -----------------------------------------------------------
    def stage(self, sources: Sources, report: RunReport | None = None, step_suffix: str = "") -> RunReport:
        """Stage the log, then the catalogue, from every feed present."""
        report = report or RunReport()
        if sources.listen_log is not None:
            res = staging.stage_listen_log(sources.listen_log)
            self._stage_feed(res, "staging_events", "log" + step_suffix, report, record_cols=None)
        if sources.log_lines is not None:
            paths = sources.json_paths
            lines = sources.log_lines
            numbered = number_lines(lines)
            nonblank = numbered.where(~json_text.is_blank(F.col("line")))
            res = json_text.stage_log_lines(nonblank, paths)
            self._stage_feed(res, "staging_events", "log_text" + step_suffix, report,
                             record_cols=("source_file", "line_number", "line"))
        if sources.song_data is not None:
            res = staging.stage_song_data(sources.song_data)
            self._stage_feed(res, "staging_songs", "song" + step_suffix, report, record_cols=None)
        if sources.song_files is not None:
            res = json_text.stage_song_files(sources.song_files)
            self._stage_feed(res, "staging_songs", "song_text" + step_suffix, report,
                             record_cols=("path", None, "body"))
        return report

    def _stage_feed(self, res: staging.StagingResult, table: str, step: str, report: RunReport,
                    record_cols) -> None:
        """Write accepted rows and their quarantine in one pass over the feed."""
        key = self.step_key(step)
        logged = self.wh.step_rows(table, key)
        if logged is not None:
            report.added[f"{table}:{step}"] = logged
            report.rejected[f"{table}:{step}"] = self.wh.step_rows(f"{table}_rejects", key) or 0
            return
        self.hook("before", f"{table}:{step}")
        ok = F.col(staging.REASON).isNull()
        quarantine = quarantine_columns(res.annotated, record_cols)
        combined = res.annotated.select(
            *[F.when(ok, F.col(c)).alias(c) for c in res.columns],
            *[F.when(~ok, q).alias(q_name) for q_name, q in quarantine],
            F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("load_part"),
        )
        counts = self.wh.append_split(combined, "load_part", {
            "accepted": (table, res.columns),
            "rejected": (f"{table}_rejects", [n for n, _ in quarantine]),
        }, key)
        self.hook("after", f"{table}:{step}")
        report.added[f"{table}:{step}"] = counts["accepted"]
        report.rejected[f"{table}:{step}"] = counts["rejected"]

    # -- star --------------------------------------------------------------
    def build(self, step: str = "build", events: DataFrame | None = None,
              catalogue: DataFrame | None = None, parts: tuple[str, ...] = STAR,
              time_from_whole_fact: bool = True, trim_trailing_blanks: bool = False) -> dict[str, int]:
        """Append the star tables built from ``events``/``catalogue`` (default: whole staging).

        ``time`` is derived from the stored fact: the whole table by default (so
        a rerun without reset re-derives time for every stored fact row), or
        only this step's fact rows for incremental loads.
        """
        events = events if events is not None else self.table("staging_events")
        catalogue = catalogue if catalogue is not None else self.table("staging_songs")
        added: dict[str, int] = {}
        if "songplay" in parts:
            added["songplay"] = self.build_songplay(events, catalogue, step, trim_trailing_blanks)
        if "users" in parts:
            added["users"] = self._write(star.users(events), "users", step, sort_by=["level"])
        if "songs" in parts:
            songs = constraints.guard_not_null(star.songs(catalogue), "songs", ["artist_id"])
            added["songs"] = self._write(songs, "songs", step)
        if "artists" in parts:
            added["artists"] = self._write(star.artists(catalogue), "artists", step)
        if "time" in parts:
            fact = (self.table("songplay") if time_from_whole_fact
                    else self.wh.read_step("songplay", schemas.SONGPLAY, self.step_key(step)))
            added["time"] = self._write(star.time(fact), "time", step)
        return added

    def build_songplay(self, events: DataFrame, catalogue: DataFrame, step: str,
                       trim_trailing_blanks: bool = False) -> int:
        if self.done("songplay", step):
            return self.wh.step_rows("songplay", self.step_key(step))
        # Every load holds dense ids from its start, so the next id is the
        # number of rows already logged: no scan of the stored fact.
        start = self.wh.total_rows("songplay")
        # Numbering the rows also puts them in the table's order.
        fact = star.numbered_songplay(events, catalogue, start, trim_trailing_blanks)
        fact = constraints.guard_not_null(fact, "songplay", schemas.required(schemas.SONGPLAY))
        return self._write(fact, "songplay", step)

    def counts(self) -> DataFrame:
        """Row count of each of the seven tables, summed from the load log (no data read)."""
        self.wh.refresh()
        rows = [(name, sum(r for _, _, r in self.wh.loads(name))) for name in schemas.STAR_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


def number_lines(lines: DataFrame, block: int = 100_000) -> DataFrame:
    """Add ``line_number``: 1-based position of each line among its file's lines.

    Table order is (Parquet file, row index).  To keep a file that holds a third
    of all lines from landing in one task, lines are cut into blocks of
    ``block`` consecutive rows: block sizes are counted (a table of n/block
    rows), turned into per-file running offsets, and each block is numbered
    on its own.
    """
    b = lines.withColumn("_block", F.floor(F.col("_row") / block))
    sizes = b.groupBy("source_file", "_file", "_block").agg(F.count(F.lit(1)).alias("_size"))
    from pyspark.sql import Window

    w = Window.partitionBy("source_file").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("source_file").alias("_in"), F.col("_file").alias("_part"), F.col("_block").alias("_at"),
        F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"),
    )
    inner = Window.partitionBy("source_file", "_file", "_block").orderBy("_row")
    # Lines of an unnamed file count too, so the join must match null names.
    same = F.col("source_file").eqNullSafe(F.col("_in")) & (F.col("_file") == F.col("_part")) & (F.col("_block") == F.col("_at"))
    numbered = b.join(offsets, same).withColumn("line_number", F.col("_offset") + F.row_number().over(inner))
    return numbered.drop("_block", "_offset", "_in", "_part", "_at")


def quarantine_columns(annotated: DataFrame, record_cols) -> list[tuple[str, Column]]:
    """Quarantine columns (name, expression) of a staging feed's rejected records."""
    if record_cols is None:
        # Decoded records: keep the whole record as JSON text.
        raw = [c for c in annotated.columns if c.startswith("_raw_")]
        record = F.to_json(F.struct(*[F.col(c).alias(c[len("_raw_"):]) for c in raw]))
        file_col = F.col("_raw_source_file") if "_raw_source_file" in raw else F.lit(None).cast("string")
        line_col = F.lit(None).cast("bigint")
    else:
        file_name, number_name, text_name = record_cols
        file_col = F.col(f"_raw_{file_name}")
        line_col = F.col(f"_raw_{number_name}") if number_name else F.lit(None).cast("bigint")
        record = F.col(f"_raw_{text_name}")
    return [
        ("source_file", file_col),
        ("line_number", line_col.cast("bigint")),
        ("record", record),
        ("reason", F.col(staging.REASON)),
        ("column_name", F.col(staging.FAILED_COLUMN)),
    ]


def new_job(spark: SparkSession, root: str, run_id: str = "run1", hook: StepHook | None = None,
            fault: Callable[[str], Column | None] | None = None) -> StarJob:
    return StarJob(Warehouse(spark, root), run_id, hook, fault)


def stage_rows(job: StarJob, df: DataFrame, table: str, step: str) -> int:
    """Append rows already in a staging table's layout (no conversion needed)."""
    schema = schemas.STAR_TABLES[table]
    return job._write(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), table, step)
