"""Nearest vectors by the inverted multi-index against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventrisk.llm import multi_index
from eventrisk.llm.multi_index import MultiIndex, nearest_vectors

ROWS = "vec_id long, embedding array<double>, label int, tile string, vector int"


def nearest_of_all(rows, queries, top):
    """(query, rank, id, score) over all rows, ties by id."""
    found = {}
    for q, vector in rows:
        if q in queries:
            pairs = sorted({(-float(np.dot(v, vector)), i) for i, v in rows if i != q})[:top]
            found[q] = [(i, -far) for far, i in pairs]
    return found


def search(spark, rows, top=20, **kw):
    table = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], ROWS).repartition(4)
    found = {}
    for r in sorted(map(tuple, nearest_vectors(table, F.col("id") % 20 == 0, top, **kw).collect())):
        assert r[1] == len(found.setdefault(r[0], [])) + 1
        found[r[0]].append((r[2], r[3]))
    return found


@pytest.mark.parametrize("tile", [8192, 100])
def test_recall_on_clustered_vectors(spark, monkeypatch, tile):
    monkeypatch.setattr(multi_index, "_TILE", tile)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 12))
    rows = [(i, (centres[i % 30] + 0.4 * rng.normal(size=12)).tolist()) for i in range(3000)]
    expected = nearest_of_all(rows, set(range(0, 3000, 20)), 20)
    found = search(spark, rows)
    assert found.keys() == expected.keys() and all(len(x) == 20 for x in found.values())
    true = dict(rows)
    for q, near in found.items():
        assert all(score == pytest.approx(np.dot(true[q], true[i]), abs=1e-12) for i, score in near)
        assert [x[1] for x in near] == sorted((x[1] for x in near), reverse=True)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * 20 * len(expected)


def test_copies_ties_and_unusable_vectors(spark):
    one, other = [1.0, 0.0, 2.0], [0.0, 1.0, 0.0]
    rows = [(i, one) for i in range(60)] + [(i, other) for i in range(60, 70)] + [(3, one), (3, one)]
    odd = [(100, None), (120, []), (140, [0.0] * 3), (160, [float("nan"), 1.0, 1.0]), (180, [None, 1.0, 1.0]), (200, [1.0]), (None, one), (220, [float("inf"), 0.0, 1.0])]
    found = search(spark, rows + odd)
    assert found.keys() == {0, 20, 40, 60}
    assert found[0] == [(i, 5.0) for i in range(1, 21)]
    assert found[20] == [(i, 5.0) for i in range(20)]
    assert found[60] == [(i, 1.0) for i in range(61, 70)] + [(i, 0.0) for i in range(11)]


def test_few_or_no_candidates(spark):
    assert search(spark, []) == {} == search(spark, [(1, [1.0, 2.0])])
    assert search(spark, [(0, [1.0, 2.0])]) == {}
    assert search(spark, [(0, [1.0, 2.0]), (1, [1.0, -1.0]), (2, [3.0, 0.0])]) == {0: [(2, 3.0), (1, -1.0)]}


def test_cells_are_walked_in_order_of_distance():
    rng = np.random.default_rng(0)
    one, other = rng.normal(size=5), rng.normal(size=5)
    walked = list(MultiIndex(np.eye(5), np.eye(5), np.ones(25, int)).walk(one, other))
    sums = (one[:, None] + other).ravel()
    assert [c for _, c in walked] == np.argsort(sums).tolist()
    assert [far for far, _ in walked] == pytest.approx(np.sort(sums))
