"""Vector searches against brute force, with null, non-finite, zero and repeated vectors."""

import numpy as np
import pytest

from tavola.llm import neighbours, top_products

SCHEMA = "vec_id long, embedding array<float>"


def vectors(spark):
    draw = np.random.Generator(np.random.PCG64(2))
    rows = draw.normal(size=(600, 16)).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[100:140] = rows[100]
    odd = [(700, None), (720, [1.0, None]), (740, [float("nan")] * 16), (760, [0.0] * 16), (780, [float("inf")] * 16)]
    return rows.astype(float), spark.createDataFrame([*enumerate(rows.tolist()), *odd], SCHEMA)


def brute_force(values, query, ids):
    scores = values @ values[query]
    order = np.lexsort((ids, -scores))
    return [(int(ids[i]), scores[i]) for i in order if i != query][:20]


def test_integer_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 150)
    values, table = vectors(spark)
    whole = np.vstack([np.floor(64 * values), np.zeros(16)]).astype(int)
    ids = np.r_[np.arange(600), 760]
    got = {}
    for r in sorted(top_products.search(table, table.filter("vec_id % 20 = 0")).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {int(ids[q]): brute_force(whole, q, ids) for q in np.flatnonzero(ids % 20 == 0)}
    assert top_products.search(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_reach_their_recall(spark):
    values, table = vectors(spark)
    got = {}
    for r in neighbours.search(table, table.filter("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(got) == set(range(0, 600, 20)) and all(len(x) == 20 for x in got.values())
    wanted = {q: {i for i, _ in brute_force(values, q, np.arange(600))} for q in got}
    assert sum(len(got[q] & wanted[q]) for q in got) >= 0.9 * 20 * len(got)
    assert neighbours.search(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_in_small_tables_are_all_found(spark):
    """Four distinct vectors, and a group of two far from the others."""
    far = [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0]]
    for vectors in (far, [*far, [0.7, 0.7], [0.7, 0.71]], [[1.0, 0.0]] * 3):
        table = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
        got = [(r.rank, r.vec_id) for r in neighbours.search(table, table.filter("vec_id = 0"), 5).collect()]
        assert sorted(vec_id for _, vec_id in got) == list(range(1, len(vectors)))
        assert sorted(rank for rank, _ in got) == list(range(1, len(vectors)))


def test_products_of_large_components_are_exact(spark):
    vectors = {1: [1.0, 0.0], 2: [1e6, 3.0], 3: [2e6, -1.0], 4: [-4e6, 2.0], 5: [2e6, 1.0]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products.search(table, table, 4).collect()}
    for query, own in vectors.items():
        products = [(-sum(int(64 * a) * int(64 * b) for a, b in zip(own, other)), i) for i, other in vectors.items() if i != query]
        assert [got[query, rank] for rank in range(1, 5)] == [(i, -worse) for worse, i in sorted(products)]
    huge = spark.createDataFrame([(1, [1e12]), (2, [1e12])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="OverflowError"):
        top_products.search(huge, huge).collect()
