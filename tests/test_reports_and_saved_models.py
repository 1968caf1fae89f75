"""The readable prediction report and the stored text model, checked end to end."""

import math
import os
from collections import Counter

import pandas as pd
import pytest

from petrel.operators.train import load_model
from petrel.plans import models, scored


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    """The regular tables, then the small copy with nulls, copies and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def python_line(r) -> str:
    def num(x, digits):
        return "null" if x is None or (isinstance(x, float) and math.isnan(x)) \
            else f"{x:.{digits}f}"

    p = r.probability
    prob = "prob=null" if num(p, 6) == "null" else f"prob=[{num(1.0 - p, 6)},{num(p, 6)}]"
    return (f"({r.post_id}) --> {prob}, prediction={num(r.prediction, 1)}, "
            f"label={num(r.label, 1)}")


def test_report_lines_match_python_formatting(spark, data_dir, scratch):
    rows = pd.read_parquet(f"{data_dir}/scored_posts.parquet")
    rows = rows.astype(object).where(rows.notna(), None)
    expected = Counter((r.run_id, r.post_id, python_line(r)) for r in rows.itertuples())
    got = scored.predictions_report(spark, data_dir, f"{scratch}/report")
    assert got.columns == ["run_id", "post_id", "line"]
    assert Counter((r.run_id, r.post_id, r.line) for r in got.collect()) == expected
    # Both side outputs hold every input row: the scored table and the text lines.
    assert spark.read.parquet(f"{scratch}/report/scored").count() == len(rows)
    text = Counter(r.value for r in spark.read.text(f"{scratch}/report/lines").collect())
    assert text == Counter(line for _, _, line in expected.elements())


def test_saved_stages_load_and_rescore_identically(spark, tiny_dir, scratch):
    stages = models.post_model_save(spark, tiny_dir, f"{scratch}/model").collect()
    reloaded = load_model(f"{scratch}/model")
    assert [r.stage_type for r in stages] == [type(s).__name__ for s in reloaded.stages]
    assert [r.uid for r in stages] == [s.uid for s in reloaded.stages]
    diffs = models.saved_model_rescore(spark, tiny_dir, f"{scratch}/again")
    n_test = spark.read.parquet(f"{tiny_dir}/posts.parquet").where(
        "dataset = 'test' AND text IS NOT NULL").count()
    assert diffs.count() == n_test
    assert diffs.agg({"abs_diff": "max"}).first()[0] == 0.0
