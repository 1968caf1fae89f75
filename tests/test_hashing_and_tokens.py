import os
from functools import cache

import pyarrow as pa
import pytest
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import functions as F
from petrel.functions.text import tokens, with_term_counts


def java_hash_reference(s: str) -> int:
    h = 0
    data = s.encode("utf-16-le")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "little")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@pytest.mark.parametrize("scheme, hello", [("murmur3", 889), ("java", 322)])
def test_term_counts_of_odd_token_lists(spark, scheme, hello):
    df = spark.createDataFrame([(["spark", "hello", "spark"],), (None,), ([],)], "t array<string>")
    got = [r.terms for r in with_term_counts(df, 1000, scheme, "t").select("terms").collect()]
    buckets = sorted([({"murmur3": 286, "java": 365}[scheme], 2.0), (hello, 1.0)])
    assert [tuple(t) for t in got[0]] == buckets
    assert not got[1] and got[2] == []


def test_current_hashing_stays_on_the_jvm(spark, tiny_dir):
    from petrel.plans import posts

    for job in (posts.post_term_counts, posts.post_scores_fixed, posts.bucket_collisions,
                posts.fold_auc_fixed_model):
        plan = job(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan


def test_a_long_run_of_white_space_takes_linear_time(spark):
    import time

    def seconds(text):
        df = spark.createDataFrame([(text,)] * 8, "text string").coalesce(1)
        df.select(F.size(tokens(F.col("text")))).collect()
        began = time.perf_counter()
        df.select(F.size(tokens(F.col("text")))).collect()
        return time.perf_counter() - began

    assert seconds("a" + " " * 40000 + "b") < 2 + 5 * seconds("a b " * 10000)


def test_tokenizer_edge_cases(spark):
    cases = {"A  b\tC! ": ["a", "", "b", "c!"], " a": ["", "a"], "": [""], "   ": [],
             "x\r\ny": ["x", "", "y"], "ÀB\u000bc": ["àb", "c"], "a b": ["a b"]}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "text string")
    got = {r.text: r.t for r in df.select("text", tokens(F.col("text")).alias("t")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_tokenizer_matches_spark_ml_on_posts(spark, tiny_dir):
    posts = spark.read.parquet(f"{tiny_dir}/posts.parquet").where(F.col("text").isNotNull())
    ml = Tokenizer(inputCol="text", outputCol="ml").transform(posts)
    diff = ml.where(~F.coalesce(tokens(F.col("text")) == F.col("ml"), F.lit(False)))
    assert diff.count() == 0


def test_term_counts_add_up_to_token_count(spark, tiny_dir):
    posts = spark.read.parquet(f"{tiny_dir}/posts.parquet").where(F.col("text").isNotNull())
    toks = posts.select(tokens(F.col("text")).alias("t"))
    counted = with_term_counts(toks, 1000, words="t").select(
        F.size("t").alias("n"), F.col("terms").alias("c"))
    sums = counted.select("n", F.aggregate("c", F.lit(0.0), lambda a, e: a + e["tf"]).alias("s"))
    assert sums.where(F.col("s") != F.col("n")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_post_term_counts_match_a_python_count(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    import re
    from collections import Counter

    from petrel.plans.posts import post_term_counts

    got = Counter((r.post_id, r.bucket, r.tf) for r in post_term_counts(spark, path).collect())
    want = Counter()
    bucket = cache(HashingTF(numFeatures=1000).indexOf)
    for r in spark.read.parquet(f"{path}/posts.parquet").where("text IS NOT NULL").collect():
        low = r.text.lower()
        parts = re.split(r"[ \t\n\x0b\f\r]", low)
        while len(parts) > 1 and parts[-1] == "":
            parts.pop()
        toks = [] if low and all(p == "" for p in parts) else parts
        for b, n in Counter(map(bucket, toks)).items():
            want[(r.post_id, b, float(n))] += 1
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bucket_collisions_match_hashing_tf_per_bucket(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    from collections import Counter

    from petrel.plans.posts import bucket_collisions

    df = spark.read.parquet(f"{data_dir}/posts.parquet").where(F.col("text").isNotNull())
    words = Tokenizer(inputCol="text", outputCol="w").transform(df)
    vocab = words.select(F.explode("w").alias("t")).distinct().select(F.array("t").alias("w"))
    expected = Counter()
    for width in (100, 500, 1000):
        tf = HashingTF(inputCol="w", outputCol="v", numFeatures=width).transform(vocab)
        expected.update((width, int(r.v.indices[0])) for r in tf.select("v").collect())
    got = {(r.width, r.bucket): r.n_tokens for r in bucket_collisions(spark, data_dir).collect()}
    assert got == dict(expected)
