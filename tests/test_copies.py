"""Repeated log records are looked for after they were brought together."""

from __future__ import annotations

from tunestar.plans import listening, quality


def test_looking_for_copies_moves_records_first(spark, small_dir):
    for report in (quality.duplicate_log_records, listening.level_transitions, listening.user_inactivity_gaps, listening.song_transitions):
        plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        # Below the exchange of whole records there is only the scan: no task gathers what it has read.
        below = [part.split("FileScan")[0] for part in plan.split("Exchange") if "REPARTITION_BY_COL" in part]
        assert below and all("HashAggregate" not in part for part in below), report.__name__


def test_a_longer_log_is_compared_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    rows = spark.range(2_000).selectExpr("id % 1000 as ts", "if(id % 2 = 0, null, 'x') as artist")
    rows.write.parquet(str(tmp_path / "listen_log.parquet"))
    clean = quality.dedup_listen_log(spark, str(tmp_path))
    assert clean.count() == clean.distinct().count() == 1_000
    assert len(clean.inputFiles()) == 21
