"""Calibrated probabilities against plain pooling of neighbours."""

import math

import numpy as np
import pytest

from petrel.functions.keys import fold_of
from petrel.operators.calibration import with_calibrated
from petrel.plans.scored import post_probability_calibration
from petrel.sources.tables import read_table


def pooled(scores, labels):
    """Corners of the never-falling step function nearest to the labels."""
    blocks = []
    for s in sorted(set(scores)):
        own = [y for x, y in zip(scores, labels) if x == s]
        blocks.append([sum(own), len(own), [s]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + xs]
    return [x for b in blocks for x in b[2]], [b[0] / b[1] for b in blocks for _ in b[2]]


def check(rows):
    for run in {r.run_id for r in rows}:
        for fold in range(3):
            fit = [(r.probability, r.label) for r in rows if r.run_id == run and r.fold != fold
                   and r.label in (0.0, 1.0) and r.probability is not None and math.isfinite(r.probability)]
            for r in rows:
                if (r.run_id, r.fold) != (run, fold):
                    continue
                if not fit or r.probability is None or not math.isfinite(r.probability):
                    assert r.calibrated is None
                else:
                    assert r.calibrated == pytest.approx(np.interp(r.probability, *pooled(*zip(*fit))), abs=1e-9)


def test_stored_runs(spark, tiny_dir, scratch):
    got = post_probability_calibration(spark, tiny_dir, scratch)
    assert got.columns == ["run_id", "post_id", "label", "probability", "calibrated"]
    assert got.count() == read_table(spark, tiny_dir, "scored_posts").count()
    check(got.withColumn("fold", fold_of(got.post_id)).collect())
    report = spark.read.parquet(f"{scratch}/reliability").collect()
    assert {r.score for r in report} == {"probability", "calibrated"}
    after = [r for r in report if r.score == "calibrated" and r.n >= 100]
    assert all(abs(r.mean_probability - r.positive_share) < 0.15 for r in after)


def test_odd_rows(spark):
    rows = [("a", 0, 1.0, 0.5), ("a", 1, 0.0, 0.5), ("a", 2, 5.0, 0.1), ("a", 2, None, None), ("a", 1, 1.0, 0.2),
            ("a", 0, 0.0, float("nan")), ("a", 0, 1.0, float("inf")), ("a", 2, 0.0, 0.9), ("b", 0, 1.0, 0.3)]
    schema = "run_id string, fold int, label double, probability double"
    check(with_calibrated(spark.createDataFrame(rows, schema)).collect())
    assert with_calibrated(spark.createDataFrame([], schema)).count() == 0
