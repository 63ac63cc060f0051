"""Dense surrogate ids: exactly 0..n-1, stable across runs and partitionings."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunestar.operators import identity
from tunestar.operators.identity import dense_id


def _rows():
    # Repeated rows, a hot group of copies, and nulls in the key columns.
    rows = [("a", 1), ("a", 1), ("b", None), (None, 2), (None, None)]
    rows += [("hot", 7)] * 25
    rows += [(f"k{i}", i) for i in range(40)]
    return rows


def test_ids_are_dense_and_unique(spark):
    df = spark.createDataFrame(_rows(), "k string, v int")
    out = dense_id(df, "id", start=5, chunk=4).collect()
    assert sorted(r.id for r in out) == list(range(5, 5 + len(_rows())))
    assert sorted((r.k or "", r.v or -1) for r in out) == sorted((k or "", v or -1) for k, v in _rows())


def test_assignment_is_deterministic(spark):
    df = spark.createDataFrame(_rows(), "k string, v int")
    first = {(r.k, r.v, r.id) for r in dense_id(df.repartition(7), "id", chunk=4).collect()}
    second = {(r.k, r.v, r.id) for r in dense_id(df.repartition(3, "v"), "id", chunk=4).collect()}
    # Identical rows may swap ids; as sets of (row, id) the runs agree.
    assert first == second


def test_ids_keep_64_bit_range(spark):
    df = spark.createDataFrame([("x",), ("y",)], "k string")
    out = dense_id(df, "id", start=F.lit(2**40)).collect()
    assert sorted(r.id for r in out) == [2**40, 2**40 + 1]


def _moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("- Exchange ")


def test_ordered_ids_follow_the_column_and_move_rows_once(spark, monkeypatch):
    monkeypatch.setattr(identity, "RANGE_ROWS", 10)
    df = spark.createDataFrame(_rows(), "k string, v int")
    found = []
    for rows in (df.repartition(7), df.repartition(3, "v").sort("k")):
        cuts = identity.cut_points(rows, "v")
        assert len(cuts) > 2
        out = identity.ordered_id(rows, "id", "v", cuts, start=5)
        assert _moves(out) == _moves(rows) + 1
        found.append([(r.id, r.k, r.v) for r in out.collect()])
    # Rows come out in order, whatever the cuts and the order they came in.
    assert found[0] == found[1] == sorted(found[0])
    assert [r[0] for r in found[0]] == list(range(5, 5 + len(_rows())))
    assert [r[2] or -1 for r in found[0]] == sorted(v or -1 for _, v in _rows())
