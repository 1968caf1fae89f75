"""Hashtag totals against a plain count, and against the totals of the topic stream."""

from collections import Counter

from pyspark.sql import functions as F

from petrel.functions.text import hashtags, tokens
from petrel.plans.posts import post_hashtag_label_share, posts
from petrel.streaming.jobs import topic_sentiment_stream


def test_hashtags(spark):
    # Made-up posts with hashtags in odd places.
    texts = {"#One #one, x#two ##three # #": ["#one"], "#ÉTÉ! #a_1-b": ["#été", "#a_1"], "": [], None: None}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    got = table.select("text", hashtags(tokens(F.col("text"))).alias("found")).collect()
    assert {r.text: r.found for r in got} == texts


def test_totals(spark, tiny_dir):
    got = {r.topic: r for r in post_hashtag_label_share(spark, tiny_dir).collect()}
    labels = [(t, r.label) for r in posts(spark, tiny_dir).where("text is not null").select(
        "label", hashtags(tokens(F.col("text"))).alias("found")).collect() for t in r.found]
    assert {t: r.n_posts for t, r in got.items()} == Counter(t for t, _ in labels)
    for want, name in (((0.0, 1.0), "n_labelled"), ((1.0,), "n_positive")):
        counts = Counter(t for t, label in labels if label in want)
        assert all(r[name] == counts[t] for t, r in got.items())
    stream = topic_sentiment_stream(spark, tiny_dir).groupBy("topic").agg(
        F.sum("n_posts").alias("n"), F.sum("n_positive").alias("positive")).collect()
    assert {(r.topic, r.n, r.positive) for r in stream} == {
        (r.topic, r.n_posts, r.n_predicted_positive) for r in got.values()}
    assert all(r.n_correct <= r.n_labelled <= r.n_posts for r in got.values())
