"""Top-k search against scoring every pair."""

from __future__ import annotations

import numpy as np

from mrrlens.llm import exact_top_k
from mrrlens.llm.exact_top_k import top_k


def test_results_equal_scoring_every_pair(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(0, 0.2, (900, 16)), 1)  # rounded, so that scores tie
    vectors[5] = vectors[6] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9050, [None] * 16), (9100, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in top_k(table, table.filter("vec_id % 50 = 0")).collect()} == expected
    assert top_k(table.limit(0), table).count() == 0
    few = table.filter("vec_id < 3")
    assert top_k(few, few).count() == 6


def test_blocks_of_vectors_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(exact_top_k, "BLOCK", 40)
    monkeypatch.setattr(exact_top_k, "QUERIES", 8)
    rows = [(i, [i / 256, 1.0]) for i in range(400)]  # made-up vectors; the largest ids score best
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = top_k(table, table.filter("vec_id % 10 = 5"), k=2)
    assert {(r.query_id, r.rank, r.vec_id) for r in found.collect()} == {(q, rank, 400 - rank) for q in range(5, 395, 10) for rank in (1, 2)} | {
        (395, 1, 399), (395, 2, 398)}
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
