"""Stored flower models, reduced features, and ranking quality by model and by source."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from petrel.plans import backtest, flowers, scored
from petrel.sources.measure_lines import parse
from petrel.streaming.jobs import topic_sentiment_stream


def test_flower_model_predicts_the_same_after_loading(spark, data_dir, scratch):
    rows = flowers.flower_saved_model_scores(spark, data_dir, scratch).collect()
    assert all(r.prediction == r.fitted_prediction and r.prediction in (0.0, 1.0, 2.0) for r in rows)
    assert sum(r.prediction == r.label for r in rows) >= 0.85 * len(rows)
    with pytest.raises(FileExistsError):
        flowers.flower_saved_model_scores(spark, data_dir, scratch)


def test_reduced_features_keep_most_of_the_accuracy(spark, data_dir):
    rows = {r.features: r for r in flowers.reduced_flower_classification(spark, data_dir).collect()}
    assert (rows["measurements"].n_features, rows["components"].n_features) == (4, 2)
    assert rows["measurements"].n_test == rows["components"].n_test > 0
    assert rows["measurements"].accuracy >= 0.85 and rows["components"].accuracy >= 0.8


def test_auc_by_source_against_all_pairs(spark, tmp_path):
    # Made-up posts and scores for the test.
    posts = [(1, " App "), (1, "app"), (1, "web"), (2, None), (3, "APP"), (4, "app"), (6, "")]
    runs = [("r", 1, 1.0, 0.9), ("r", 1, 1.0, 0.9), ("r", 2, 0.0, 0.4), ("r", 3, 0.0, 0.9),
            ("r", 4, 0.0, 0.1), ("r", 5, 1.0, 0.4), ("r", 6, 1.0, float("nan")), ("r", 4, 2.0, 0.5)]
    spark.createDataFrame(posts, "post_id long, source string").write.parquet(
        f"{tmp_path}/posts.parquet")
    spark.createDataFrame(runs, "run_id string, post_id long, label double, probability double"
                          ).write.parquet(f"{tmp_path}/scored_posts.parquet")
    got = {tuple(r) for r in scored.post_roc_auc_by_source(spark, str(tmp_path)).collect()}
    assert got == {("r", "app", 2, 2, 0.75), ("r", "web", 2, 0, None), ("r", None, 1, 1, 0.5),
                   ("r", "", 0, 0, None)}


def test_numbers_with_line_ends_inside_are_rejected(spark):
    # Made-up measurement lines with stray line ends.
    lines = [f"1.0,2.0,3.0,{n},Aster-minor" for n in ("4.0", "4.0\r", "4.0\x85", "4.0\u2028")]
    table = spark.createDataFrame([("landing/measures/a.csv", i, x) for i, x in enumerate(lines)],
                                  "file_name string, line_no long, line string")
    got = Counter(r.reason for r in parse(table).collect())
    assert got == {None: 1, "bad_number": 3}
    assert parse(table).where(F.col("petal_width").isNotNull()).count() == 1


def test_monthly_backtest(spark, data_dir):
    rows = backtest.post_monthly_backtest(spark, data_dir).orderBy("month").collect()
    usable = spark.read.parquet(f"{data_dir}/posts.parquet").where(
        "label in (0.0, 1.0) and text is not null and created_at is not null")
    posts = [tuple(r) for r in usable.select(F.trunc("created_at", "month"), "label").collect()]
    months = Counter(m for m, _ in posts)
    assert [r.month for r in rows] == [
        m for m in sorted(months) if {label for x, label in posts if x < m} == {0.0, 1.0}]
    for r in rows:
        assert r.n_test == months[r.month]
        assert r.n_train == sum(n for m, n in months.items() if m < r.month)
        if r.n_train >= 2000 and r.n_test >= 500:
            assert r.auc >= 0.65


def test_topic_totals(spark, tiny_dir, scratch):
    posts = spark.read.parquet(f"{tiny_dir}/posts.parquet").where("text is not null").collect()
    want = Counter()
    for p in posts:
        topics = {m[0] for t in re.split("[ \t\n\x0b\f\r]", p.text.lower())
                  if (m := re.match(r"#\w+", t))}
        want.update((p.created_at and p.created_at.date(), t) for t in topics)
    rows = topic_sentiment_stream(spark, tiny_dir, scratch).collect()
    assert {(r.day, r.topic): r.n_posts for r in rows} == want
    assert all(0 <= r.n_positive <= r.n_posts and 0 < r.mean_probability < 1 for r in rows)
    again = topic_sentiment_stream(spark, tiny_dir, scratch).collect()
    assert sorted(again, key=repr) == sorted(rows, key=repr)
