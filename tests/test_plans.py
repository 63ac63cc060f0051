"""Plan and layout properties: pushdown, pruning, no Python in the core, sorted files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tunestar.operators import identity
from tunestar.plans import star_jobs
from tunestar.plans.inputs import fact_rows
from tunestar.sinks.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_pushes_filters_and_prunes_columns(spark, odd_dir):
    plan = _plan(fact_rows(spark, odd_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert "IsNotNull(artist)" in plan and "IsNotNull(song)" in plan
    # Every staged column is checked on load, so all are read; the file name is not.
    scan = next(line for line in plan.splitlines() if "FileScan parquet [artist#" in line)
    read = scan.split("FileScan parquet [", 1)[1].split("]", 1)[0]
    assert "source_file#" not in read and "userAgent#" in read


def test_core_build_runs_without_python(spark, odd_dir):
    plan = _plan(fact_rows(spark, odd_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_sorted_fact_files_hold_disjoint_ranges(spark, small_dir):
    fact = star_jobs.build_songplay_fact(spark, small_dir)
    per_file = (
        fact.select("start_time", F.col("_metadata.file_name").alias("f"))
        .groupBy("f").agg(F.min("start_time").alias("lo"), F.max("start_time").alias("hi"),
                          F.count(F.lit(1)).alias("n"))
        .orderBy("f").collect()
    )
    assert sum(r.n for r in per_file) == fact.count()
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi <= b.lo
    # Within a file rows ascend.
    first = fact.where(F.col("_metadata.file_name") == per_file[0].f).select("start_time").collect()
    times = [r.start_time for r in first]
    assert times == sorted(times)


def _moves_of(df, *columns: str) -> int:
    """Shuffles in the plan of ``df`` whose rows hold one of ``columns``."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    moved = [part for part in text.split("\n\n") if ") Exchange" in part.strip().split("\n")[0]]
    return sum(any(f"{c}#" in part.split("Arguments:")[0] for c in columns) for part in moved)


@pytest.fixture
def written(spark, monkeypatch):
    """Tables written, by name, while no table is small enough to broadcast and ranges are short."""
    found, append = {}, Warehouse.append

    def noted(self, df, table, *args, **layout):
        found[table] = df
        return append(self, df, table, *args, **layout)

    monkeypatch.setattr(Warehouse, "append", noted)
    monkeypatch.setattr(identity, "RANGE_ROWS", 3000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield found
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_plays_move_once_beside_a_large_catalogue(spark, small_dir, written):
    fact = star_jobs.build_songplay_fact(spark, small_dir)
    assert _moves_of(written["songplay"], "userAgent", "user_agent") == 1
    ids = [r.songplay_id for r in fact.orderBy("start_time", "songplay_id").collect()]
    assert ids == list(range(len(ids)))
    want, got = fact_rows(spark, small_dir), fact.drop("songplay_id")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_fact_rows_move_once_to_be_enriched(spark, small_dir, written):
    wide = star_jobs.songplay_enriched(spark, small_dir)
    assert _moves_of(written["songplay_enriched"], "songplay_id") == 1
    ids = [r.songplay_id for r in wide.select("songplay_id").orderBy("songplay_id").collect()]
    assert ids == list(range(written["songplay"].count()))
    files = wide.groupBy(F.col("_metadata.file_name").alias("f")).agg(F.min("start_time").alias("lo"), F.max("start_time").alias("hi")).orderBy("f").collect()
    assert len(files) > 1 and all(a.hi <= b.lo for a, b in zip(files, files[1:]))
