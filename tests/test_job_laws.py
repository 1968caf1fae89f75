"""Properties every job result must have, checked on the sf0.01 tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from petrel.functions.text import tokens
from petrel.plans import ( lines, models, post_files, posts, scored,
                          )


def majority_share(rows):
    n = len(rows)
    pos = sum(1 for r in rows if r.label == 1.0)
    return max(pos, n - pos) / n


def test_binned_auc_is_within_a_hundredth_of_exact(spark, data_dir):
    exact = {r.run_id: r for r in scored.post_roc_auc(spark, data_dir).collect()}
    binned = {r.run_id: r for r in scored.post_roc_auc_binned(spark, data_dir).collect()}
    assert exact.keys() == binned.keys()
    for run, e in exact.items():
        b = binned[run]
        assert (b.n_pos, b.n_neg) == (e.n_pos, e.n_neg)
        assert abs(b.auc - e.auc) <= 0.01


def test_bucket_collisions_cover_the_vocabulary(spark, data_dir):
    bucket_rows = posts.bucket_collisions(spark, data_dir).collect()
    vocab = (posts.posts(spark, data_dir).where(F.col("text").isNotNull())
             .select(F.explode(tokens(F.col("text")))).distinct().count())
    for width in (100, 500, 1000):
        rows = [r for r in bucket_rows if r.width == width]
        assert sum(r.n_tokens for r in rows) == vocab
        assert all(0 <= r.bucket < width for r in rows)


def test_exported_weights_score_like_the_fitted_model(spark, data_dir):
    import re

    from functools import cache

    from pyspark.ml.feature import HashingTF

    bucket = cache(HashingTF(numFeatures=1000).indexOf)

    w = {r.feature_index: r.weight for r in models.post_model_fit(spark, data_dir).collect()}
    assert sorted(w) == list(range(-1, 1000))
    test = posts.usable_posts(posts.posts(spark, data_dir), "test").collect()
    right = 0
    for r in test:
        low = r.text.lower()
        parts = re.split(r"[ \t\n\x0b\f\r]", low)
        while len(parts) > 1 and parts[-1] == "":
            parts.pop()
        toks = [] if low and all(p == "" for p in parts) else parts
        z = w[-1] + sum(w[bucket(t)] for t in toks)
        right += (1.0 / (1.0 + np.exp(-z)) > 0.5) == (r.label == 1.0)
    assert right / len(test) >= majority_share(test) + 0.05


def test_numeric_classifiers_meet_their_floors(spark, data_dir):
    m = models.measurements_fixture_classifier(spark, data_dir).collect()[0]
    assert m.accuracy >= 0.65 and m.n_train > m.n_test > 0
    cells = models.lineitem_flag_classifier(spark, data_dir).collect()
    n = sum(c.n for c in cells)
    right = sum(c.n for c in cells if c.actual == c.predicted)
    top = max(sum(c.n for c in cells if c.actual == a) for a in {c.actual for c in cells})
    assert right / n >= top / n - 0.02


def test_ingest_rerun_adds_no_rows_and_strict_modes_fail(spark, data_dir, scratch):
    first = post_files.post_file_ingest(spark, data_dir, f"{scratch}/ingest").count()
    again = post_files.post_file_ingest(spark, data_dir, f"{scratch}/ingest").count()
    assert first == again > 0
    rejects = post_files.post_csv_rejects(spark, data_dir).count()
    records = first + rejects
    assert records > first
    with pytest.raises(Exception):
        lines.measure_field_cast(spark, data_dir, strict=True).collect()
