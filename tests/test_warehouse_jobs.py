"""Load-log semantics: failed writes add nothing; restarts and increments equal one run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.plans import recovery, star_jobs
from tunestar.session import fresh_folder
from tunestar.sinks.warehouse import Warehouse

SCHEMA = T.StructType([T.StructField("x", T.LongType())])


def test_failed_write_adds_nothing(spark):
    wh = Warehouse(spark, fresh_folder(spark, "wh-fail"))
    wh.append(spark.range(3).toDF("x"), "t", "first")
    bad = spark.range(10).toDF("x").withColumn("x", F.when(F.col("x") == 7, F.raise_error(F.lit("boom")))
                                                .otherwise(F.col("x")))
    with pytest.raises(Exception):
        wh.append(bad, "t", "second")
    assert wh.read("t", SCHEMA).count() == 3
    # A new warehouse object reads the same log.
    assert Warehouse(spark, wh.root).read("t", SCHEMA).count() == 3


def test_reset_and_logged_steps(spark):
    wh = Warehouse(spark, fresh_folder(spark, "wh-reset"))
    wh.append(spark.range(4).toDF("x"), "t", "s1")
    assert wh.step_rows("t", "s1") == 4
    assert wh.reset("r1")
    assert wh.read("t", SCHEMA).count() == 0
    assert not wh.reset("r1")
    wh.append(spark.range(2).toDF("x"), "t", "s1")
    assert wh.read("t", SCHEMA).count() == 2


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=lambda t: tuple(map(str, t)))


def _straight(spark, data_dir):
    job = star_jobs._staged(spark, data_dir, "straight")
    job.build()
    return job


def test_resume_equals_uninterrupted_run(spark, odd_dir):
    resumed = recovery.run_with_stops(spark, odd_dir)
    straight = _straight(spark, odd_dir)
    for table in ("staging_events", "staging_songs", "users", "songs", "artists", "time"):
        assert _rows(resumed.table(table)) == _rows(straight.table(table)), table
    fact = resumed.table("songplay")
    assert sorted(r.songplay_id for r in fact.collect()) == list(range(fact.count()))
    assert _rows(fact, ["songplay_id"]) == _rows(straight.table("songplay"), ["songplay_id"])


def test_incremental_equals_single_run(spark, odd_dir):
    job = recovery.run_incremental(spark, odd_dir)
    loaded = job.wh.read("loaded_files", recovery.LOADED_FILES)
    log = spark.read.parquet(f"{odd_dir}/listen_log.parquet")
    assert loaded.count() == log.select("source_file").distinct().count()
    straight = _straight(spark, odd_dir)
    for table in ("staging_events", "users", "songs", "artists", "time"):
        assert _rows(job.table(table)) == _rows(straight.table(table)), table
    fact = job.table("songplay")
    assert sorted(r.songplay_id for r in fact.collect()) == list(range(fact.count()))
    assert _rows(fact, ["songplay_id"]) == _rows(straight.table("songplay"), ["songplay_id"])



def test_keyed_dimension_deltas_compaction_and_replay(spark, odd_dir):
    from tunestar.operators import dims
    from tunestar.plans.dimensions import KeyedDimension, merge_users
    from tunestar import schemas

    log = spark.read.parquet(f"{odd_dir}/listen_log.parquet")
    files = sorted(r.source_file for r in log.select("source_file").distinct().collect())
    wh = Warehouse(spark, fresh_folder(spark, "keyed"))
    dim = KeyedDimension(wh, "users_current", schemas.USERS_CURRENT, ["user_id"], merge_users, compact_every=3)
    step = max(1, len(files) // 7)
    for i in range(0, len(files), step):
        batch = log.where(F.col("source_file").isin(files[i:i + step]))
        assert dim.apply(dims.users_current(batch), f"b{i}")
        assert not dim.apply(dims.users_current(batch), f"b{i}")  # a replay changes nothing
    assert any(s.startswith("base-") for s, _, _ in wh.loads("users_current"))
    assert _rows(dim.current()) == _rows(dims.users_current(log))


def test_split_load_needs_no_sort(spark, tmp_path):
    from tunestar.sinks.warehouse import Warehouse

    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "0")
    try:
        rows = spark.range(100).selectExpr("id", "if(id % 7 = 0, 'bad', 'good') as part")
        counts = Warehouse(spark, str(tmp_path)).append_split(rows, "part", {"good": ("kept", ["id"]), "bad": ("left", ["id"])}, "one")
        assert counts == {"good": 85, "bad": 15} and spark.conf.get(setting) == "0"
    finally:
        spark.conf.set(setting, before)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    assert "Sort" not in next(p for p in reversed(plans) if str(tmp_path) in p and "InsertIntoHadoopFsRelationCommand" in p)
