"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tunestar.llm import inner_product, permutation_index, queries

ODD = [(None, [1.0] * 16), (9_001, None), (9_002, [float("nan")] * 16), (9_003, [None] * 16), (9_004, [0.0] * 16)]


def table(spark, rows):
    return spark.createDataFrame([(i, list(map(float, v)), "x") for i, v in rows], "id long, vector array<double>, score string").union(
        spark.createDataFrame([(i, v, None) for i, v in ODD], "id long, vector array<double>, score string")
    )


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(6_000, 16)) + 2 * draw.normal(size=(20, 16))[draw.integers(0, 20, 6_000)]
    rows[50:90] = rows[7]  # equal vectors tie
    vectors = table(spark, enumerate(rows))
    got = permutation_index.nearest(vectors, vectors.where("id % 100 = 0 and id < 9000"), k=10).collect()
    assert len(got) == 600
    hits = 0
    for query in range(0, 6_000, 100):
        apart = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        want = np.lexsort((np.arange(len(rows)), apart))[:10]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(r.score == pytest.approx(apart[r.vec_id], abs=1e-12) for r in own)
        assert own == sorted(own, key=lambda r: (r.score, r.vec_id))
        hits += len({r.vec_id for r in own} & set(want.tolist()))
    assert hits >= 0.95 * 600


@pytest.mark.parametrize("apart", [0.0, 1e-9, 1e-3])
def test_nearest_vectors_with_a_third_in_one_group(spark, apart):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(6_000, 16))
    group = np.arange(0, 6_000, 3)
    rows[group] = 0.3 * rows[0] + apart * draw.normal(size=(len(group), 16))  # in the middle, near to all
    vectors = table(spark, enumerate(rows)).coalesce(1)
    got = permutation_index.nearest(vectors, vectors.where("id % 100 = 0 and id < 9000"), k=10).collect()
    inside = outside = 0
    for query in range(0, 6_000, 100):
        far = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        want = np.lexsort((np.arange(len(rows)), far))[:10]
        hits = len({r.vec_id for r in got if r.query_id == query} & set(want.tolist()))
        inside, outside = (inside + hits, outside) if query % 3 == 0 else (inside, outside + hits)
    assert inside >= 0.95 * 200 and outside >= 0.95 * 400


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_largest_products(spark, spread):
    draw = np.random.default_rng(2)
    rows = np.floor(20 * draw.normal(size=(5_000, 16)) * np.exp(spread * draw.normal(size=(5_000, 1))))
    rows[100:160] = rows[3]
    vectors = table(spark, enumerate(rows))
    got = inner_product.largest(vectors, vectors.where("id % 50 = 0 and id < 9000"), k=20).collect()
    for query in range(0, 5_000, 50):
        score = np.append(rows @ rows[query], [-np.inf] * 4_005)
        score[query], score[9_004] = -np.inf, 0
        want = np.lexsort((np.arange(len(score)), -score))[:20]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert own == [(i + 1, v, int(score[v])) for i, v in enumerate(want.tolist())]


def test_copies_do_not_push_out_nearer_vectors(spark):
    draw = np.random.default_rng(4)

    def steps(*shape: int) -> np.ndarray:
        step = draw.normal(size=(*shape, 16))
        return step / np.linalg.norm(step, axis=-1, keepdims=True)

    copies = np.ones((2_000, 16))
    asked = copies[:40] + 1.3 * steps(40)
    near = (asked[:, None] + 1.2 * steps(40, 10)).reshape(-1, 16)
    rows = np.concatenate([copies, asked, near, 3 * draw.normal(size=(3_560, 16))])
    vectors = table(spark, enumerate(rows)).coalesce(1)
    got = permutation_index.nearest(vectors, vectors.where("id >= 2000 and id < 2040"), k=10).collect()
    hits = 0
    for query in range(2_000, 2_040):
        far = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        want = np.lexsort((np.arange(len(rows)), far))[:10]
        hits += len({r.vec_id for r in got if r.query_id == query} & set(want.tolist()))
    assert hits >= 0.95 * 400


def test_products_leave_out_vectors_that_are_not_finite(spark, tmp_path):
    odd = [float("nan"), float("inf"), float("-inf"), None]
    rows = [(i, [i / 64, 1.0]) for i in range(1, 25)] + [(40 + 20 * i, [x, 1.0]) for i, x in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.largest_products(spark, str(tmp_path)).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(20, n + 1, i, 20 * i + 64 * 64) for n, i in enumerate([24, 23, 22, 21, *range(19, 3, -1)])]


def test_few_or_no_vectors(spark):
    few = table(spark, [(1, [1.0] * 16), (2, [2.0] * 16)])
    assert [tuple(r)[:3] for r in permutation_index.nearest(few, few.where("id = 1")).collect()] == [(1, 1, 2)]
    assert inner_product.largest(few, few.where("id = 1")).count() == 2
    none = few.where("false")
    assert permutation_index.nearest(none, none).count() == 0
    assert inner_product.largest(none, none).count() == 0
