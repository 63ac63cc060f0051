"""A folder of Parquet tables whose contents are defined by a load log.

Each table is a folder; every append writes a new sub-folder ``load=<id>``
(a fresh id per attempt).  A small log, ``_loads``, lists the loads that
completed, and only those are read.  This gives, without deleting anything:

- atomic appends: a write that crashed part way, or finished without being
  logged, is never read; a restart simply writes a new attempt;
- idempotent steps: each load carries a step key (e.g. ``run1-build``); a step
  already logged is skipped on restart or replay;
- cheap resets: a reset is one log entry that starts a new generation;
  tables show only the loads of the current generation.

Row counts of each load are read from the written files' Parquet footers
(no pass over the data).  Log entries are small JSON files
written through Hadoop's file system API and published by an atomic rename,
so logging needs no Spark job.  A *split* append writes rows of
two tables (e.g. accepted rows and their quarantine) in one job, as the parts
``load_part=<part>`` of one load, and logs each part under its own table.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD = "load"
_LOG = "_loads"
_RESET = "_reset"


class Warehouse:
    """Path-based tables under ``root``; each reader supplies the table's schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list[tuple] | None = None
        self._known: dict[str, list[tuple]] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """Whether anything is stored under the table's name."""
        fs, folder = self._fs(self.path(table))
        return fs.exists(folder)

    # -- the load log --------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _log(self) -> list[tuple]:
        """All log entries (a small list: one entry per completed write).

        Log files never change once published, so a refresh lists the folder
        and reads only files it has not read before.
        """
        if self._entries is None:
            fs, folder = self._fs(f"{self.root}/{_LOG}")
            entries = list(self._known.values()) if self._known else []
            entries = [e for batch in entries for e in batch]
            if fs.exists(folder):
                io = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils
                for status in fs.listStatus(folder):
                    name = status.getPath().getName()
                    if not name.endswith(".json") or name.startswith((".", "_")) or name in self._known:
                        continue
                    stream = fs.open(status.getPath())
                    try:
                        text = io.toString(stream, "UTF-8")
                    finally:
                        stream.close()
                    batch = [tuple(json.loads(line)) for line in text.splitlines() if line.strip()]
                    self._known[name] = batch
                    entries += batch
            self._entries = entries
        return self._entries

    def _append_log(self, table: str, step: str, location: str, generation: int, rows: int) -> None:
        self._append_logs([(table, step, location, generation, rows)])

    def _append_logs(self, entries: list[tuple]) -> None:
        """Log several entries in one small file, published by an atomic rename."""
        now = time.time_ns()
        stamped = [(*e, now) for e in entries]
        body = "".join(json.dumps(list(e)) + "\n" for e in stamped)
        name = f"{now:020d}-{uuid.uuid4().hex[:8]}.json"
        fs, tmp = self._fs(f"{self.root}/{_LOG}/.{name}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        _, final = self._fs(f"{self.root}/{_LOG}/{name}")
        if not fs.rename(tmp, final):
            raise OSError(f"could not publish log entry {name}")
        self._log().extend(stamped)
        self._known[name] = stamped

    @property
    def generation(self) -> int:
        gens = [e[3] for e in self._log() if e[0] == _RESET]
        return max(gens) if gens else 0

    def loads(self, table: str) -> list[tuple[str, str, int]]:
        """(step, location, rows) of the table's logged loads in this generation, in log order."""
        gen = self.generation
        entries = sorted((e for e in self._log() if e[0] == table and e[3] == gen), key=lambda e: e[5])
        return [(e[1], e[2], e[4]) for e in entries]

    def step_rows(self, table: str, step: str) -> int | None:
        """Rows of a logged step of ``table`` (None when the step has not completed)."""
        for s, _, rows in self.loads(table):
            if s == step:
                return rows
        return None

    def total_rows(self, table: str) -> int:
        """Rows of all logged loads of ``table`` in this generation (from the log alone)."""
        self.refresh()
        return sum(rows for _, _, rows in self.loads(table))

    def reset(self, step: str = "reset") -> bool:
        """Start a new generation: every table reads as empty.  Once per step key."""
        if any(e[0] == _RESET and e[1] == step for e in self._log()):
            return False
        self._append_log(_RESET, step, "", self.generation + 1, 0)
        return True

    # -- writes ---------------------------------------------------------------
    def append(self, df: DataFrame, table: str, step: str, sort_by: list[str] | None = None,
               range_by: str | None = None, files: int | None = None) -> int:
        """Write ``df`` as a new load of ``table`` and log it under ``step``; returns its rows.

        ``range_by`` range-partitions rows so files cover disjoint, ascending
        key ranges; ``sort_by`` orders rows inside each file.
        """
        out = df
        if range_by is not None:
            out = out.repartitionByRange(files, range_by) if files else out.repartitionByRange(range_by)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        location = f"{table}/{LOAD}={step}-{uuid.uuid4().hex[:8]}"
        out.write.mode("append").parquet(f"{self.root}/{location}")
        rows = self._rows_at(location)
        self._append_log(table, step, location if rows else "", self.generation, rows)
        return rows

    def _rows_at(self, location: str, recursive: bool = False) -> int:
        """Rows of a written folder, from its Parquet footers (0 when it holds no data file).

        With ``recursive`` only whether any data file exists below is checked (1 or 0).
        """
        fs, folder = self._fs(f"{self.root}/{location}")
        if not fs.exists(folder):
            return 0
        if recursive:
            files = fs.listFiles(folder, True)
            while files.hasNext():
                if files.next().getPath().getName().endswith(".parquet"):
                    return 1
            return 0
        files = [st for st in fs.listStatus(folder) if st.getPath().getName().endswith(".parquet")]
        if not files:
            return 0
        return self.spark.read.parquet(f"{self.root}/{location}").count()

    def append_split(self, df: DataFrame, part_col: str, parts: dict[str, tuple[str, list[str]]],
                     step: str) -> dict[str, int]:
        """Write rows of several tables in one job and log each part as a load of its table.

        ``parts`` maps a value of ``part_col`` to (table, columns of that table).
        Every column not of a row's own part should be null there; nulls cost
        next to nothing in Parquet.  A task keeps a file open for each part, so that
        it needn't sort its rows by part in memory.
        """
        folder = f"{next(iter(parts.values()))[0]}/{LOAD}={step}-{uuid.uuid4().hex[:8]}"
        conf, open_files = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
        before = conf.get(open_files)
        conf.set(open_files, max(int(before), len(parts)))
        try:
            df.write.mode("append").partitionBy(part_col).parquet(f"{self.root}/{folder}")
        finally:
            conf.set(open_files, before)
        written = {}
        if self._rows_at(folder, recursive=True):
            # One footer-count job for all parts.
            per_part = self.spark.read.parquet(f"{self.root}/{folder}").groupBy(part_col).count().collect()
            written = {str(r[part_col]): int(r["count"]) for r in per_part}
        entries = []
        counts = {}
        for value, (table, _) in parts.items():
            rows = written.get(value, 0)
            counts[value] = rows
            entries.append((table, step, f"{folder}/{part_col}={value}" if rows else "", self.generation, rows))
        self._append_logs(entries)
        return counts

    def write_snapshot(self, df: DataFrame, table: str, sort_by: list[str] | None = None,
                       step: str | None = None) -> str:
        """Store ``df`` as the next version of a snapshot table; returns the version step.

        With ``step`` (e.g. a stream batch id) the version is written at most
        once: the logged snapshot itself records that the step was applied.
        """
        version = step or f"v{len(self.loads(table)) + 1:06d}"
        if step is None or self.step_rows(table, step) is None:
            self.append(df, table, version, sort_by=sort_by)
        return version

    # -- reads ----------------------------------------------------------------
    def _read_loads(self, table: str, schema: T.StructType, locations: list[str]) -> DataFrame:
        paths = [f"{self.root}/{loc}" for loc in locations if loc]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def refresh(self) -> None:
        """Forget the cached log so loads logged by other writers become visible."""
        self._entries = None

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """All logged loads of ``table`` in the current generation (log re-read first)."""
        self.refresh()
        return self._read_loads(table, schema, [load for _, load, _ in self.loads(table)])

    def read_step(self, table: str, schema: T.StructType, step: str) -> DataFrame:
        """The load written by one step."""
        return self._read_loads(table, schema, [load for s, load, _ in self.loads(table) if s == step])

    def read_except(self, table: str, schema: T.StructType, step: str) -> DataFrame:
        """Every load but the one of ``step``."""
        return self._read_loads(table, schema, [load for s, load, _ in self.loads(table) if s != step])

    def read_latest(self, table: str, schema: T.StructType) -> DataFrame:
        """The newest load (for snapshot tables)."""
        loads = self.loads(table)
        return self._read_loads(table, schema, [loads[-1][1]] if loads else [])

    def applied(self, marker: str, batch_id: str) -> bool:
        """Whether a batch has been recorded under ``marker`` in this generation."""
        return any(s == batch_id for s, _, _ in self.loads(marker))

    def mark_applied(self, marker: str, batch_id: str) -> None:
        self._append_log(marker, batch_id, "", self.generation, 0)
