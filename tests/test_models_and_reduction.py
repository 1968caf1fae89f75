import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from petrel.functions.keys import fold_of, key_hash, split_part
from petrel.functions.labels import decode, encode
from petrel.operators.train import coefficient_table, fit_multiclass, load_model, save_model
from petrel.plans import flowers, models, posts, reduction


def md5_bucket(salt, key):
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16)


def test_key_hash_matches_md5_and_split_is_stable(spark, data_dir):
    ids = spark.read.parquet(f"{data_dir}/flowers.parquet").select("sample_id").distinct()
    got = {r.sample_id: (r.h, r.part, r.fold) for r in ids.select(
        "sample_id", key_hash(F.col("sample_id"), "11").alias("h"),
        split_part(F.col("sample_id")).alias("part"),
        fold_of(F.col("sample_id")).alias("fold")).collect()}
    for sid, (h, part, fold) in list(got.items())[:500]:
        assert h == md5_bucket("11", sid)
        assert part == ("train" if h % 100 < 70 else "test")
        assert fold == md5_bucket("fold", sid) % 3
    again = {r.sample_id: r.part for r in flowers.flower_split(spark, data_dir)
             .repartition(13).collect()}
    assert again == {k: v[1] for k, v in got.items()}
    share = sum(1 for v in got.values() if v[1] == "train") / len(got)
    assert 0.65 < share < 0.75


def test_encode_decode_round_trip(spark):
    names = [" Aster-minor", "ASTER-MEDIA ", "aster-major", "Aster-nova", None]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    rows = df.select(encode(F.col("s")).alias("c")).select(
        "c", decode(F.col("c")).alias("d")).collect()
    assert [r.c for r in rows] == [0.0, 1.0, 2.0, None, None]
    assert [r.d for r in rows] == ["Aster-minor", "Aster-media", "Aster-major", None, None]


def pca_numpy(x, k=2):
    cov = np.cov(x, rowvar=False, ddof=1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    vecs = vecs[:, order]
    for c in range(k):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] *= -1
    return vecs, vals[order], vals[order] / np.trace(cov)


def test_flower_components_match_numpy(spark, data_dir):
    table = flowers.complete(spark.read.parquet(f"{data_dir}/flowers.parquet"))
    x = np.array([list(r) for r in table.select(
        "sepal_length", "sepal_width", "petal_length", "petal_width").collect()])
    vecs, _, shares = pca_numpy(x)
    got = reduction.flower_pca_components(spark, data_dir).collect()
    names = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    for r in got:
        assert r.loading == pytest.approx(vecs[names.index(r.feature), r.component - 1], abs=1e-6)
        assert r.variance_share == pytest.approx(shares[r.component - 1], rel=1e-6)
    load = np.array([[r.loading for r in got if r.component == c] for c in (1, 2)])
    assert np.allclose(load @ load.T, np.eye(2), atol=1e-9)


def test_point_scores_and_embedding_variance_match_numpy(spark, data_dir):
    pts = reduction.point_vectors(spark, data_dir).collect()
    x = np.array([r.features for r in pts])
    vecs, _, _ = pca_numpy(x)
    scores = {r.point_id: (r.score1, r.score2) for r in
              reduction.point_pca_scores(spark, data_dir).collect()}
    for r in pts[:200]:
        want = np.array(r.features) @ vecs
        assert scores[r.point_id] == pytest.approx(tuple(want), abs=1e-6)
    emb = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    e = np.array([r.embedding for r in emb if r.embedding is not None
                  and len(r.embedding) == 64 and all(v is not None for v in r.embedding)],
                 dtype=float)
    _, vals, shares = pca_numpy(e)
    got = sorted(reduction.embedding_pca_variance(spark, data_dir).collect())
    for r in got:
        assert r.eigenvalue == pytest.approx(vals[r.component - 1], rel=1e-6)
        assert r.variance_share == pytest.approx(shares[r.component - 1], rel=1e-6)


def test_malformed_points_are_counted_by_kind(spark):
    from petrel.operators.pca import malformed_kinds, well_formed

    rows = [([1.0] * 6,), (None,), ([1.0] * 5,), ([1.0] * 5 + [None],),
            ([1.0] * 5 + [float("nan")],), ([1.0] * 5 + [float("inf")],)]
    df = spark.createDataFrame(rows, "x array<double>")
    got = df.select(well_formed(F.col("x"), 6).alias("ok"),
                    malformed_kinds(F.col("x"), 6).alias("k")).collect()
    assert [r.ok for r in got] == [True, False, False, False, False, False]
    assert [r.k for r in got] == [None, "null", "wrong_length", "null_element", "not_finite",
                                  "not_finite"]


def test_multiclass_fit_is_at_a_stationary_point(spark, data_dir):
    table = models.measurements(spark, data_dir)
    model = fit_multiclass(table, models.MEASUREMENT_FEATURES)
    coef = {(r.class_index, r.term): r.weight for r in
            coefficient_table(spark, model, models.MEASUREMENT_FEATURES).collect()}
    rows = table.collect()
    x = np.array([[1.0, r.f1, r.f2, r.f3, r.f4] for r in rows])
    y = np.array([int(r.label) for r in rows])
    terms = ["intercept"] + models.MEASUREMENT_FEATURES
    w = np.array([[coef[(c, t)] for t in terms] for c in range(3)])
    z = x @ w.T
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    grad = (p - np.eye(3)[y]).T @ x / len(y)
    assert np.abs(grad).max() < 1e-4


def test_text_model_beats_majority_and_survives_save(spark, data_dir, scratch):
    from petrel.operators.train import fit_text_classifier, score_text

    train = models.training_posts(spark, data_dir)
    model = fit_text_classifier(train)
    test = posts.usable_posts(posts.posts(spark, data_dir), "test")
    scored = score_text(model, test, ["post_id", "label"]).cache()
    acc = scored.where("label = prediction").count() / scored.count()
    share = test.where("label = 1.0").count() / test.count()
    assert acc > max(share, 1 - share)
    path = f"{scratch}/model"
    save_model(model, path)
    with pytest.raises(FileExistsError):
        save_model(model, path)
    save_model(model, path, overwrite=True)
    again = score_text(load_model(path), test, ["post_id", "label"])
    a = {r.post_id: r.probability for r in scored.collect()}
    b = {r.post_id: r.probability for r in again.collect()}
    assert a.keys() == b.keys() and all(a[k] == b[k] for k in a)


def test_fitting_rejects_unusable_rows(spark):
    from petrel.operators.train import fit_text_classifier

    # Made-up rows for the test.
    df = spark.createDataFrame([("a b", 1.0), ("c", 0.0), (None, 1.0), ("d", 2.0)],
                               "text string, label double")
    with pytest.raises(ValueError):
        fit_text_classifier(df)


def test_folds_fail_without_both_classes(spark):
    df = spark.createDataFrame([(0, 0.0, 5), (0, 1.0, 3), (1, 1.0, 2), (2, 0.0, 1), (2, 1.0, 1)],
                               "fold int, label double, n long")
    with pytest.raises(ValueError):
        posts.check_folds(df)


def test_stored_text_scores_match_python(spark, tiny_dir):
    import re

    from functools import cache

    from pyspark.ml.feature import HashingTF

    bucket = cache(HashingTF(numFeatures=1000).indexOf)
    got = {(r.post_id, r.text): r for r in posts.post_scores_fixed(spark, tiny_dir).collect()}
    w = {r.feature_index: r.weight for r in spark.read.parquet(
        f"{tiny_dir}/model_weights.parquet").where("model_id = 101").collect()}
    for (pid, text), r in list(got.items())[:300]:
        low = text.lower()
        parts = re.split(r"[ \t\n\x0b\f\r]", low)
        while len(parts) > 1 and parts[-1] == "":
            parts.pop()
        toks = [] if low and all(p == "" for p in parts) else parts
        z = w[-1] + sum(w[bucket(t)] for t in toks)
        p = 1 / (1 + np.exp(-z))
        assert r.probability[1] == pytest.approx(p, abs=1e-12)
        assert r.prediction == (1.0 if p > 0.5 else 0.0)


def test_species_strict_mode_fails_on_unknown_names(spark, tiny_dir):
    with pytest.raises(Exception):
        flowers.species_encoding(spark, tiny_dir, strict=True).collect()


def test_relative_export_subtracts_the_base_class(spark, data_dir):
    table = models.measurements(spark, data_dir)
    model = fit_multiclass(table, models.MEASUREMENT_FEATURES, max_iter=50)
    full = {(r.class_index, r.term): r.weight for r in
            coefficient_table(spark, model, models.MEASUREMENT_FEATURES).collect()}
    rel = {(r.class_index, r.term): r.weight for r in
           coefficient_table(spark, model, models.MEASUREMENT_FEATURES, relative_to=0).collect()}
    assert {c for c, _ in rel} == {1, 2}
    for (c, t), w in rel.items():
        assert w == pytest.approx(full[(c, t)] - full[(0, t)], abs=1e-12)
