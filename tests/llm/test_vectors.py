"""Vector searches against brute force over vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from strandline.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, shard int, score string"


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(8, 6))
    values = (centres[draw.integers(0, 8, 700)] + 0.3 * draw.normal(size=(700, 6))).astype(np.float32)
    values[100:140] = values[100]
    data = [(i, v.tolist(), 0, "x") for i, v in enumerate(values)]
    odd = [(1000, None, 0, "x"), (1002, [], 0, "x"), (1003, [float("nan")] * 6, 0, "x"), (1004, [None] * 6, 0, "x"), (1005, [float("inf")] * 6, 0, "x"), (1006, [1.0, 2.0], 0, "x")]
    return values.astype(float), spark.createDataFrame(data + odd, SCHEMA)


def test_exact_search_equals_brute_force(rows, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 300)
    values, table = rows
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vectors.nearest(table, table.where("vec_id % 20 = 0"), 5, 1.0).collect()}
    for query in range(0, 700, 20):
        distance = np.sqrt(((values - values[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(700), distance)) if i != query][:5]
        for rank, i in enumerate(best, 1):
            assert got[query, rank][0] == i and abs(got[query, rank][1] - distance[i]) < 1e-12
    assert len(got) == 35 * 5


def test_relaxed_search_finds_nine_in_ten(rows):
    _, table = rows
    queries = table.where("vec_id % 20 = 0")
    exact, relaxed = ({(r["query_id"], r["vec_id"]) for r in vectors.nearest(table, queries, 5, s).collect()} for s in (1.0, 0.5))
    assert len(exact & relaxed) >= 0.9 * len(exact)


def test_products_equal_brute_force(rows, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 200)
    values, table = rows
    whole = np.floor(values * 256)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vectors.best_products(table, table.where("vec_id % 20 = 0")).collect()}
    for query in range(0, 700, 20):
        score = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(700), -score)) if i != query][:5]
        assert [got[query, rank] for rank in range(1, 6)] == [(i, score[i]) for i in best]


def test_few_and_no_candidates(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0], 0, "x"), (2, [0.0, 0.0], 0, "x"), (3, [0.5, 0.5], 0, "x")], SCHEMA)
    assert [(r["query_id"], r["vec_id"]) for r in vectors.nearest(two, two.where("vec_id = 1")).collect()] == [(1, 3)]
    assert [(r["vec_id"], r["score"]) for r in vectors.best_products(two, two.where("vec_id = 1")).orderBy("rank").collect()] == [(3, 128 * 256), (2, 0)]
    none = two.where("vec_id > 9")
    assert vectors.nearest(none, none).count() == 0 and vectors.best_products(none, none).count() == 0
