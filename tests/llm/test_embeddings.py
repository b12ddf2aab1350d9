import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives
from shoplens.llm.hard_negatives import mine_hard_negatives, score_bounds
from shoplens.llm.vectors import fixed_point
from shoplens.llm.whitening import principal_directions, whiten


def test_fixed_point_drops_unusable_vectors(spark):
    rows = [[0.5, -0.3], None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [], [1e300, -1e300]]
    df = spark.createDataFrame([(x,) for x in rows], "v array<double>")
    found = [r[0] for r in df.select(fixed_point(F.col("v"), 10, 100)).collect()]
    assert found == [[105, 97], None, None, None, None, [], [(1 << 53) + 100, 100 - (1 << 53)]]


def _check_whitening(spark, x, components):
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(x)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>, component int"), components=components).collect()
    n, sums = len(x), x.sum(axis=0)
    covariance = (x - sums / n).T @ (x - sums / n) / n
    sizes, directions = np.linalg.eigh(covariance)
    varied = int((sizes > 1e-9 * sizes.sum()).sum())
    kept = min(components, varied)
    assert len(found) == n * kept
    assert max(r.identity_error for r in found) < 1e-9
    assert {r.vec_id: r.deviation for r in found} == dict(enumerate(((n * x - sums) ** 2).sum(axis=1).tolist()))
    whitened = np.array([r.whitened for r in sorted(found, key=lambda r: (r.vec_id, r.component))]).reshape(n, kept)
    explained = [r.explained for r in sorted(found, key=lambda r: (r.vec_id, r.component))[:kept]]
    assert np.allclose(explained, sizes[::-1][:kept] / sizes.sum(), rtol=1e-9)
    # Whatever the signs and the choice among equal components, the distances agree.
    if kept == varied:
        inverse = np.linalg.pinv(covariance, rcond=1e-9)
        assert np.allclose(whitened @ whitened.T, (x - sums / n) @ inverse @ (x - sums / n).T, atol=1e-7)
    else:
        expected = (x - sums / n) @ directions[:, ::-1][:, :kept] / np.sqrt(sizes[::-1][:kept])
        assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-7)


@pytest.mark.parametrize("components", [3, 12])
def test_whitening_equals_eigenvectors(spark, components):
    random = np.random.default_rng(components)
    x = np.floor(random.standard_normal((300, 12)) @ random.standard_normal((12, 12)) * 1000).astype(np.int64) + 100_000
    _check_whitening(spark, x, components)


def test_whitening_of_few_directions_and_equal_deviations(spark):
    corners = np.array([[a, b, c] for a in (0, 10) for b in (0, 10) for c in (0, 10)])
    _check_whitening(spark, np.hstack((corners, corners[:, :1] * 0 + 7)), 8)
    _check_whitening(spark, np.vstack((corners, corners)), 2 + 1)


def test_whitening_of_odd_rows(spark):
    schema = "vec_id long, embedding array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None), (2, []), (3, [])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], schema)).count() == 0
    rows = [(None, [1 << 53, 0]), (2, [-(1 << 53), 0]), (2, [-(1 << 53), 0]), (3, [1, 2, 3]), (4, None)]
    found = whiten(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, r.deviation) for r in found) == [(0, 1, 3, (1 << 63) - 1), (2, 1, 3, (1 << 63) - 1), (2, 1, 3, (1 << 63) - 1)]


def test_all_equal_singular_values_are_found():
    x = np.diag([5.0, 5.0, 5.0, 2.0, 1.0])
    squares, directions = principal_directions(lambda w: x.T @ (x @ w), 5, float(np.square(x).sum()), 4)
    assert np.allclose(squares, [25, 25, 25, 4])
    assert np.allclose(directions @ directions.T, np.eye(4))


def _brute_negatives(rows, anchors, count, percent):
    def score(a, b):
        return sum(x * y for x, y in zip(a, b, strict=False))

    out = []
    for i, label, x in anchors:
        others = sorted((-score(x, y), j, other) for j, other, y in rows if j != i)
        for positive, p in [(-s, j) for s, j, other in others if other == label][:count]:
            fitting = [(-s, j) for s, j, other in others if other != label and percent * positive <= -100 * s <= 100 * positive]
            out += [(i, p, rank + 1, j, positive, s) for rank, (s, j) in enumerate(fitting[:count])]
    return out


@pytest.mark.parametrize("portion", [8192, 3])
def test_negatives_equal_brute_force(spark, monkeypatch, portion):
    monkeypatch.setattr(hard_negatives, "PORTION_ROWS", portion)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 16)
    rng = random.Random(portion)
    centres = [[rng.gauss(0, 40) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(3), [int(c + rng.gauss(0, 6)) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(400 + i, i % 3, [30, 1, 1, 0, 0, 0]) for i in range(60)]  # ties
    rows += [(500, 0, [0] * 6), (501, 1, [3, 4]), (502, 1, [])]
    odd = [(None, 1, [1] * 6), (510, None, [1] * 6), (520, 1, None)]
    anchors = [r for r in rows if r[0] % 20 == 0]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<long>").withColumn("rank", F.lit("x"))
    found = mine_hard_negatives(df.repartition(5), F.col("vec_id") % 20 == 0, positives=4, negatives=4)
    assert sorted(map(tuple, found.collect())) == sorted(_brute_negatives(rows, anchors, 4, 80))


def test_negatives_of_large_components_and_empty_tables(spark):
    schema = "vec_id long, label int, embedding array<long>"
    assert mine_hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    big = 1 << 53
    df = spark.createDataFrame([(0, 1, [big, 1]), (1, 1, [1, 0]), (2, 2, [1, -1])], schema)
    found = mine_hard_negatives(df, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, big, big - 1)]


def test_score_bounds_hold():
    random = np.random.default_rng(1)
    references = np.linalg.qr(random.standard_normal((5, 5)))[0][:3]
    anchors, rows = random.integers(-50, 50, (40, 5)), random.integers(-9, 9, (3, 5)) + np.array([30, -20, 5, 0, 9])
    angles, norms = hard_negatives.reference_angles(anchors, references)
    own, own_norms = hard_negatives.reference_angles(rows, references)
    low, high = score_bounds(angles, norms, own.min(axis=0), own.max(axis=0), np.array([own_norms.min(), own_norms.max()]))
    scores = anchors @ rows.T
    assert (scores.min(axis=1) >= low).all() and (scores.max(axis=1) <= high).all()
    assert (high - low < 0.9 * 2 * norms * own_norms.max()).any()
