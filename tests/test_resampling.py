"""The accuracy interval against redrawing posts one by one."""

import numpy as np

from petrel.operators.resampling import accuracy_difference

SCHEMA = "run_id string, post_id long, label double, prediction double"


def test_equals_plain_resampling(spark):
    rng = np.random.default_rng(2)
    rows = []
    for post in range(400):
        label = float(rng.integers(2))
        for run, share in (("old", 0.7), ("new", 0.76)):
            guess = label if rng.random() < share else 1 - label
            rows += [(run, post, label, guess)] * int(rng.integers(0, 3))
    rows += [("old", 1, None, 1.0), ("new", 1, 1.0, None), ("other", 1, 1.0, 1.0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = accuracy_difference(table, "old", "new").first()
    counts = np.zeros((400, 4))
    for run, post, label, guess in rows:
        if run != "other" and label is not None and guess is not None:
            counts[post, 2 * (run == "new")] += 1
            counts[post, 2 * (run == "new") + 1] += label == guess
    counts = counts[counts.sum(axis=1) > 0]
    redrawn = rng.multinomial(len(counts), np.ones(len(counts)) / len(counts), 20_000) @ counts
    lower, upper = np.percentile(redrawn[:, 3] / redrawn[:, 2] - redrawn[:, 1] / redrawn[:, 0], [2.5, 97.5])
    total = counts.sum(axis=0)
    assert got.n_keys == len(counts) and abs(got.difference - (total[3] / total[2] - total[1] / total[0])) < 1e-12
    assert max(abs(got.lower - lower), abs(got.upper - upper)) < 0.05 * (upper - lower)
    assert accuracy_difference(table.repartition(7), "old", "new").first() == got


def test_a_run_without_rows(spark):
    table = spark.createDataFrame([("old", 1, 1.0, 1.0)], SCHEMA)
    assert tuple(accuracy_difference(table, "old", "new").first()) == (1, None, None, None)
    assert tuple(accuracy_difference(table.limit(0), "old", "new").first()) == (0, None, None, None)
