"""Scoring with the stored models and the point PCA, checked against plain recomputations.

Tokens come from Spark ML's ``Tokenizer`` and murmur3 buckets from Spark ML's ``HashingTF``, both
independent of the library's own column expressions. String-hash-code buckets, the linear and
softmax arithmetic, the folds, the pairwise AUC and the eigendecomposition are recomputed here in
Python and NumPy from the same tables.
"""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import functions as F

from petrel.plans import flowers, posts, reduction

SPECIES = {"aster-minor": 0.0, "aster-media": 1.0, "aster-major": 2.0}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    """The regular tables, then the small copy with nulls, copies and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-le")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "little")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def stored_rows(data_dir: str, model_id: int) -> pd.DataFrame:
    w = pd.read_parquet(f"{data_dir}/model_weights.parquet")
    return w[w.model_id == model_id].drop_duplicates(["class_index", "feature_index"])


def binary_model(data_dir: str, model_id: int):
    w = stored_rows(data_dir, model_id)
    nf = int(w.num_features.iloc[0])
    intercept = float(w.loc[w.feature_index == -1, "weight"].iloc[0])
    body = w[w.feature_index >= 0]
    vec = np.zeros(nf)
    vec[body.feature_index.to_numpy()] = body.weight.to_numpy()
    return intercept, vec, nf, w.hashing.iloc[0]


def margins(spark, data_dir: str, where, model_id: int) -> pd.DataFrame:
    """``post_id, dataset, label, z`` of every selected post under one stored binary model."""
    intercept, vec, nf, hashing = binary_model(data_dir, model_id)
    df = spark.read.parquet(f"{data_dir}/posts.parquet").where(where)
    words = Tokenizer(inputCol="text", outputCol="words").transform(df)
    if hashing == "murmur3":
        tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=nf).transform(words)
        rows = tf.select("post_id", "dataset", "label", "tf").collect()
        z = [intercept + float(r.tf.dot(vec)) for r in rows]
    else:
        rows = words.select("post_id", "dataset", "label", "words").collect()
        z = [intercept + sum(vec[java_hash(t) % nf] for t in r.words) for r in rows]
    return pd.DataFrame({"post_id": [r.post_id for r in rows],
                         "dataset": [r.dataset for r in rows],
                         "label": [r.label for r in rows], "z": z})


def sigmoid(z: float) -> float:
    return 1.0 / (1.0 + math.exp(-z))


def assert_binary_scores(got: pd.DataFrame, expected: pd.DataFrame):
    expected = expected.assign(p=[sigmoid(z) for z in expected.z],
                               y=expected.label.fillna(-9).astype(float))
    got = got.assign(p=[float(v[1]) for v in got.probability],
                     y=got.label.fillna(-9).astype(float))
    assert len(got) == len(expected)
    # Repeated post ids may carry different labels, so the label is part of the order.
    order = ["post_id", "y", "p"]
    got = got.sort_values(order, kind="stable").reset_index(drop=True)
    expected = expected.sort_values(order, kind="stable").reset_index(drop=True)
    assert (got.post_id.to_numpy() == expected.post_id.to_numpy()).all()
    assert got.label.fillna(-9).tolist() == expected.label.fillna(-9).tolist()
    assert np.allclose(got.p, expected.p, rtol=0, atol=1e-12)
    assert np.allclose([v[0] for v in got.probability], 1.0 - expected.p, rtol=0, atol=1e-12)
    clear = expected.z.abs() > 1e-9
    want = np.where(expected.p > 0.5, 1.0, 0.0)
    assert (got.prediction.to_numpy()[clear] == want[clear]).all()


def held_out_with_text():
    return (F.col("dataset") == "test") & F.col("text").isNotNull()


def test_java_hash_scores_match_python(spark, data_dir):
    got = posts.post_scores_java_hash(spark, data_dir).toPandas()
    assert_binary_scores(got, margins(spark, data_dir, held_out_with_text(), 102))


def test_reloaded_model_scores_match_hashing_tf(spark, data_dir, scratch):
    got = posts.post_reload_and_score(spark, data_dir, f"{scratch}/scored").toPandas()
    assert list(got.columns) == ["post_id", "label", "text", "probability", "prediction"]
    assert_binary_scores(got, margins(spark, data_dir, held_out_with_text(), 101))
    # The scored rows were written as a table and read back.
    assert spark.read.parquet(f"{scratch}/scored").count() == len(got)


def test_stored_model_accuracy_matches_python(spark, data_dir):
    usable = F.col("text").isNotNull() & F.col("label").isin(0.0, 1.0)
    parts = []
    for model_id, name in ((101, "post_lr_murmur_1000"), (102, "post_lr_java_1000"),
                           (103, "post_lr_murmur_100")):
        m = margins(spark, data_dir, usable, model_id)
        m["correct"] = np.where(m.z > 0, 1.0, 0.0) == m.label
        g = m.groupby("dataset").agg(n=("correct", "size"), n_correct=("correct", "sum"))
        parts.append(g.reset_index().assign(model_name=name))
    expected = pd.concat(parts).set_index(["model_name", "dataset"]).sort_index()
    got = (posts.post_fixed_model_accuracy(spark, data_dir).toPandas()
           .set_index(["model_name", "dataset"]).sort_index())
    assert got.index.tolist() == expected.index.tolist()
    assert got.n.tolist() == expected.n.tolist()
    assert got.n_correct.tolist() == expected.n_correct.tolist()
    assert np.allclose(got.accuracy, expected.n_correct / expected.n)


def pairwise_auc(z: np.ndarray, label: np.ndarray):
    pos, neg = np.sort(z[label == 1.0]), np.sort(z[label == 0.0])
    if len(pos) == 0 or len(neg) == 0:
        return len(pos), len(neg), None
    below = np.searchsorted(neg, pos, side="left")
    equal = np.searchsorted(neg, pos, side="right") - below
    return len(pos), len(neg), float((below.sum() + 0.5 * equal.sum()) / (len(pos) * len(neg)))


def test_fold_auc_of_stored_models_matches_pair_count(spark, data_dir):
    usable = ((F.col("dataset") == "train") & F.col("text").isNotNull()
              & F.col("label").isin(0.0, 1.0))
    expected = {}
    for model_id in (101, 103):
        m = margins(spark, data_dir, usable, model_id)
        m["fold"] = [int(hashlib.md5(f"fold:{p}".encode()).hexdigest()[:8], 16) % 3
                     for p in m.post_id]
        for fold, g in m.groupby("fold"):
            expected[(model_id, fold)] = pairwise_auc(g.z.round(10).to_numpy(), g.label.to_numpy())
    got = {(r.model_id, r.fold): (r.n_pos, r.n_neg, r.auc)
           for r in posts.fold_auc_fixed_model(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for key, (n_pos, n_neg, auc) in expected.items():
        assert got[key][:2] == (n_pos, n_neg), key
        if auc is None:
            assert got[key][2] is None
        else:
            assert abs(got[key][2] - auc) < 1e-9, key


def test_stored_flower_model_matches_numpy_softmax(spark, data_dir):
    w = stored_rows(data_dir, 201)
    icp = np.array([w[(w.class_index == c) & (w.feature_index == -1)].weight.iloc[0]
                    for c in range(3)])
    coef = np.zeros((3, 4))
    for r in w[w.feature_index >= 0].itertuples():
        coef[r.class_index, r.feature_index] = r.weight
    df = pd.read_parquet(f"{data_dir}/flowers.parquet")
    cols = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    df = df[df[cols].notna().all(axis=1)].reset_index(drop=True)
    s = df[cols].to_numpy() @ coef.T + icp
    p = np.exp(s - s.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    expected = pd.DataFrame({
        "sample_id": df.sample_id,
        "label": [SPECIES.get(v.strip().lower()) if isinstance(v, str) else None
                  for v in df.species],
        "p0": p[:, 0], "p1": p[:, 1], "p2": p[:, 2],
        "prediction": np.argmax(s, axis=1).astype(float)})
    got = flowers.flower_predictions_fixed(spark, data_dir).toPandas()
    got = got.assign(p0=[v[0] for v in got.probability], p1=[v[1] for v in got.probability],
                     p2=[v[2] for v in got.probability])
    order = ["sample_id", "p0", "p1"]
    got = got.sort_values(order).reset_index(drop=True)
    expected = expected.sort_values(order).reset_index(drop=True)
    assert len(got) == len(expected)
    assert (got.sample_id.to_numpy() == expected.sample_id.to_numpy()).all()
    assert got.label.fillna(-9).tolist() == expected.label.fillna(-9).tolist()
    for c in ("p0", "p1", "p2"):
        assert np.allclose(got[c], expected[c], rtol=0, atol=1e-12)
    assert (got.prediction.to_numpy() == expected.prediction.to_numpy()).all()


def test_point_components_match_numpy_eigenvectors(spark, data_dir):
    pts = pd.read_parquet(f"{data_dir}/points.parquet")
    good = [np.asarray(v, dtype=float) for v in pts.features
            if v is not None and len(v) == 6
            and all(x is not None and math.isfinite(x) for x in v)]
    x = np.vstack(good)
    cov = np.cov(x, rowvar=False, ddof=1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:2]
    got = reduction.point_pca_components(spark, data_dir).toPandas()
    assert len(got) == 12
    for k, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        comp = got[got.component == k].sort_values("feature")
        assert comp.feature.tolist() == list(range(6))
        assert np.allclose(comp.loading, v, atol=1e-8)
        assert np.allclose(comp.variance_share, vals[idx] / np.trace(cov), atol=1e-10)


def test_terms_behind_the_weights(spark, data_dir):
    _, weights, width, _ = binary_model(data_dir, posts.MURMUR_1000_MODEL)
    df = spark.read.parquet(f"{data_dir}/posts.parquet").where("text is not null")
    words = [w for r in Tokenizer(inputCol="text", outputCol="words").transform(df).select("words").collect()
             for w in r.words]
    counts = pd.Series(words).value_counts()
    table = spark.createDataFrame([(t, [t]) for t in counts.index], "term string, words array<string>")
    buckets = {r.term: int(r.tf.indices[0]) for r in HashingTF(
        inputCol="words", outputCol="tf", numFeatures=width).transform(table).collect()}
    want = pd.DataFrame({"term": counts.index, "n": counts.to_numpy()})
    want["bucket"] = want.term.map(buckets)
    want["share"] = want.n / want.groupby("bucket").n.transform("sum")
    want["code"] = want.term.str.encode("utf-8")
    want = want.sort_values(["bucket", "n", "code"], ascending=[True, False, True])
    want["rank"] = want.groupby("bucket").cumcount() + 1
    got = {r.term: (r.bucket, r.n, r["rank"], round(r.share, 12), r.weight)
           for r in posts.post_weight_terms(spark, data_dir).collect()}
    assert got == {r.term: (r.bucket, r.n, r.rank, round(r.share, 12), weights[r.bucket])
                   for r in want.itertuples()}
