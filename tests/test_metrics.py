import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from petrel.operators.metrics import (accuracy_table, confusion_counts, micro_metrics,
                                      pairs_across, roc_auc, roc_auc_binned)


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def scored(spark, rows):
    return spark.createDataFrame(rows, "run_id string, probability double, label double")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]),
                          st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.9, 1.0, 1.5, -0.5]),
                          st.sampled_from([0.0, 1.0, 1.0, 2.0, None])), max_size=40))
def test_exact_auc_matches_all_pairs(spark, rows):
    rows = [(r, s, y) for r, s, y in rows]
    df = scored(spark, rows) if rows else spark.createDataFrame(
        [], "run_id string, probability double, label double")
    got = {r.run_id: r for r in roc_auc(df, by=["run_id"], coarse_buckets=4).collect()}
    for run in {r for r, _, _ in rows}:
        sub = [(s, y) for r, s, y in rows if r == run and y in (0.0, 1.0)]
        want = brute_auc(sub)
        if not sub:
            assert (got[run].n_pos, got[run].n_neg, got[run].auc) == (0, 0, None)
            continue
        assert got[run].n_pos == sum(1 for _, y in sub if y == 1.0)
        assert got[run].n_neg == sum(1 for _, y in sub if y == 0.0)
        if want is None:
            assert got[run].auc is None
        else:
            assert got[run].auc == pytest.approx(want, abs=1e-12)


def test_binned_auc_close_to_exact(spark):
    rng = random.Random(3)
    rows = []
    for i in range(20000):
        y = 1.0 if rng.random() < 0.3 else 0.0
        s = min(1.0, max(0.0, rng.gauss(0.6 if y else 0.4, 0.15)))
        rows.append(("r", round(s, 2) if i % 3 == 0 else s, y))
    df = scored(spark, rows)
    exact = roc_auc(df, by=["run_id"]).collect()[0]
    approx = roc_auc_binned(df, by=["run_id"]).collect()[0]
    assert (exact.n_pos, exact.n_neg) == (approx.n_pos, approx.n_neg)
    assert abs(exact.auc - approx.auc) <= 0.01
    assert exact.auc == pytest.approx(brute_auc([(s, y) for _, s, y in rows[:3000]]), abs=0.05)


def test_auc_is_invariant_under_increasing_transform(spark):
    rng = random.Random(5)
    rows = [("r", rng.random(), float(rng.random() < 0.5)) for _ in range(500)]
    a = roc_auc(scored(spark, rows), by=["run_id"]).collect()[0].auc
    b = roc_auc(scored(spark, [(r, s ** 3, y) for r, s, y in rows]), by=["run_id"]).collect()[0].auc
    assert a == pytest.approx(b, abs=1e-12)


def test_exact_auc_with_scores_crowded_near_one(spark):
    # Saturated probabilities: most distinct scores lie within 1e-6 of 1, with ties and a
    # second run whose scores cover the whole range.
    rng = random.Random(11)
    rows = [("hot", 1.0 - rng.random() * 1e-6, float(rng.random() < 0.6)) for _ in range(1500)]
    rows += [("hot", 1.0, float(i % 2)) for i in range(40)]
    rows += [("hot", rng.random(), float(rng.random() < 0.2)) for _ in range(100)]
    rows += [("wide", rng.random(), float(rng.random() < 0.5)) for _ in range(300)]
    got = {r.run_id: r.auc for r in roc_auc(scored(spark, rows), by=["run_id"],
                                             coarse_buckets=16).collect()}
    for run in ("hot", "wide"):
        want = brute_auc([(s, y) for r, s, y in rows if r == run])
        assert got[run] == pytest.approx(want, abs=1e-12)


def test_confusion_includes_only_predicted_class_and_zero_cells(spark):
    df = spark.createDataFrame([("r", 0.0, 0.0), ("r", 0.0, 1.0), ("r", 1.0, 2.0),
                                ("r", 1.0, 1.0), ("s", 1.0, 1.0)],
                               "run_id string, label double, prediction double")
    cells = confusion_counts(df, by=["run_id"]).collect()
    r = {(c.actual, c.predicted): c.n for c in cells if c.run_id == "r"}
    assert len(r) == 9 and sum(r.values()) == 4 and r[(1.0, 2.0)] == 1 and r[(2.0, 2.0)] == 0
    assert [(c.actual, c.predicted, c.n) for c in cells if c.run_id == "s"] == [(1.0, 1.0, 1)]
    fixed = confusion_counts(df.where("run_id = 'r'"), classes=[0.0, 1.0]).collect()
    assert len(fixed) == 4 and sum(c.n for c in fixed) == 3


def test_accuracy_of_no_rows_is_null_and_stray_labels_are_wrong(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 1.0), ("a", None, 1.0)],
                               "run_id string, label double, prediction double")
    a = accuracy_table(df, by=["run_id"]).collect()[0]
    assert (a.n_correct, a.n_wrong, a.accuracy) == (1, 1, 0.5)
    empty = accuracy_table(df.where("false")).collect()[0]
    assert empty.accuracy is None
    m = micro_metrics(df.where("label is not null"), by=["run_id"]).collect()[0]
    assert m.accuracy == m.micro_precision == m.micro_recall == 0.5


def test_binned_auc_is_the_same_without_broadcasting_the_cuts(spark, monkeypatch):
    from petrel.operators import metrics

    rng = random.Random(13)
    rows = [(f"r{i % 3}", rng.random(), float(rng.random() < 0.4)) for i in range(3000)]
    df = scored(spark, rows)
    broadcast = {r.run_id: r for r in roc_auc_binned(df, by=["run_id"]).collect()}
    monkeypatch.setattr(metrics, "MAX_BROADCAST_CUT_BYTES", 0)
    # Spark's own size-based broadcast is switched off too, so the join really shuffles.
    names = ["spark.sql.autoBroadcastJoinThreshold",
             "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n, None) for n in names}
    try:
        for n in names:
            spark.conf.set(n, "-1")
        shuffled = roc_auc_binned(df, by=["run_id"])
        got = {r.run_id: r for r in shuffled.collect()}
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        for n, v in before.items():
            if v is None:
                spark.conf.unset(n)
            else:
                spark.conf.set(n, v)
    assert "BroadcastExchange" not in plan
    assert got == broadcast


def test_binned_auc_with_a_heavy_tie_just_above_the_positives(spark):
    rows = [("r", 0.499, 1.0)] * 400 + [("r", 0.5, 0.0)] * 200 + [("r", 0.1, 0.0)] * 200
    got = roc_auc_binned(scored(spark, rows), by=["run_id"]).first()
    assert (got.n_pos, got.n_neg) == (400, 400) and abs(got.auc - 0.5) <= 0.01


def test_runs_without_usable_rows_stay(spark):
    rows = [("a", None, 1.0), ("b", 0.5, None), ("b", 0.5, 2.0), ("c", 0.5, 1.0)]
    df = scored(spark, rows)
    for found in (roc_auc(df, by=["run_id"]), roc_auc_binned(df, by=["run_id"])):
        assert {tuple(r) for r in found.collect()} == {
            ("a", 0, 0, None), ("b", 0, 0, None), ("c", 1, 0, None)}
    unlabelled = accuracy_table(df.selectExpr("run_id", "label", "cast(null as double) prediction"),
                                by=["run_id"])
    assert {tuple(r) for r in unlabelled.collect()} == {(r, 0, 0, None) for r in "abc"}


def test_pairs_across_score_buckets_beyond_a_64_bit_count(spark):
    totals = spark.createDataFrame([("r", 0.0, 0, 4 * 10**9), ("r", 1.0, 4 * 10**9, 0)],
                                   "run_id string, _cb double, _pb bigint, _qb bigint")
    got = pairs_across(totals, ["run_id"]).first()
    assert (got.n_pos, got.n_neg, got._cross) == (4 * 10**9, 4 * 10**9, 1.6e19)
