"""Vector search against comparing all rows, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, leaf int, score string"


def brute_force(rows, query, k):
    own = [(-float((np.array(query[1]) * np.array(v)).sum()), vec_id) for vec_id, v in rows if vec_id != query[0]]
    return sorted(own)[:k]


@pytest.mark.parametrize("tile_rows", [30, 1000])
def test_search_reaches_recall_and_ranks_exactly(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vector_search, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 40)
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(25, 16))
    values = centres[chance.integers(25, size=1500)] * chance.uniform(0.5, 3, (1500, 1)) + chance.normal(size=(1500, 16)) * 0.4
    values[200:600] = values[200]
    rows = [(k, v.tolist()) for k, v in enumerate(values.astype(np.float32))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [9.0, 9.0]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows] + [(2000 + 20 * k, v, 1, "x") for k, v in enumerate(odd)] + [(None, rows[0][1], 1, "x")], SCHEMA)
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=12).collect()
    hits, queries = 0, [r for r in rows if r[0] % 20 == 0]
    by_query = {}
    for row in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(row.query_id, []).append(row)
    assert set(by_query) == {q for q, _ in queries}
    for query in queries:
        own = by_query[query[0]]
        assert [r.rank for r in own] == list(range(1, 13))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        for r in own:
            assert r.score == pytest.approx(float(np.dot(query[1], rows[r.vec_id][1])), rel=1e-12)
        want = brute_force(rows, query, 12)
        hits += len({v for _, v in want} & {r.vec_id for r in own})
    assert hits >= 0.9 * 12 * len(queries)


def test_few_rows_return_all_candidates(spark):
    def search(rows):
        return {tuple(r) for r in vector_search.nearest_vectors(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA), F.col("vec_id") % 20 == 0).collect()}

    assert search([]) == search([(0, None)]) == search([(0, [1.0])]) == set()
    assert search([(0, [1.0, 0.0]), (3, [2.0, 1.0]), (2, [2.0, 5.0]), (7, [-1.0, 0.0])]) == {(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 7, -1.0)}
