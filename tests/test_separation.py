"""Separability proofs and the slope rule on small tables whose answer a plain search can give."""

import random

import numpy as np
import pytest

from petrel.operators.separation import nearest_to_origin, separable_classes
from petrel.operators.train import fit_to_slope, likelihood_slope


def hull_meets(left, right):
    """Whether the convex hulls of two sets of points in the plane touch, by whole numbers alone.

    The widest gap between two hulls runs from corner to corner or at right angles to an edge, so one of
    these directions shows it.
    """
    points = [*left, *right]
    directions = {(b[1] - a[1], a[0] - b[0]) for a in points for b in points if a != b} | {
        (b[0] - a[0], b[1] - a[1]) for a in points for b in points if a != b}
    for x, y in directions | {(-x, -y) for x, y in directions}:
        if max(x * p[0] + y * p[1] for p in left) < min(x * p[0] + y * p[1] for p in right):
            return False
    return True


@pytest.mark.parametrize("seed", range(6))
def test_random_points(spark, seed):
    rng = random.Random(seed)
    spot = lambda x: (x + rng.randint(0, 6), rng.randint(0, 6))
    left, middle = {spot(0) for _ in range(6)}, {spot(4 + seed) for _ in range(6)}
    middle -= left
    rows = [(0.0, *p) for p in left] + [(1.0, *p) for p in middle] + [(2.0, 90, 3), (2.0, 90, 3), (None, 1, 1)]
    table = spark.createDataFrame([(c, float(x), float(y)) for c, x, y in rows], "label double, x double, y double")
    got = separable_classes(table, ["x", "y"], [0.0, 1.0, 2.0])
    far = {(90, 3)}
    assert got == {0.0: not hull_meets(left, middle | far), 1.0: not hull_meets(middle, left | far), 2.0: True}


@pytest.mark.parametrize("rows, apart", [
    ([(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0)], False),     # crossed
    ([(0, 0, 0), (0, 2, 2), (1, 1, 1)], False),                # between
    ([(0, 0, 0), (1, 0, 0)], False),                           # the same place
    ([(0, 0, 0), (0, 1, 0), (1, 1, 0), (1, 2, 0)], False),     # touching
    ([(0, 0, 0), (0, 1, 5), (1, 2, 0), (1, 1.5, 9)], True),
    ([(1, 3, 3)], True), ([], True)])
def test_known_cases(spark, rows, apart):
    table = spark.createDataFrame([tuple(map(float, r)) for r in rows], "label double, x double, y double")
    assert separable_classes(table, ["x", "y"], [0.0]) == {0.0: apart}


def test_nearest_point():
    square = np.array([[1.0, 1], [1, -1], [3, 1], [3, -1]])
    assert np.allclose(nearest_to_origin(square), [1, 0])
    assert np.allclose(nearest_to_origin(square - [2, 0]), [0, 0])


def test_fit_ends_flat_when_separable(spark):
    rows = [(float(k % 3), float(k % 3) * 10 + k % 7, float(k % 5)) for k in range(200)]
    table = spark.createDataFrame(rows, "label double, x double, y double")
    model = fit_to_slope(table, ["x", "y"], 1e-4)
    assert likelihood_slope(model, table, ["x", "y"]) <= 1e-4
