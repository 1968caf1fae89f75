"""The stages one after the other on stored documents and on odd ones."""

import os

import pytest

from corpus_pipeline import STAGES, run
from petrel.llm.storage import stored
from petrel.sources.tables import read_table


def test_stages(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels = {r.doc_id: r.quality for r in read_table(spark, data_dir, "labels").collect()}
    items = [r.text for r in read_table(spark, data_dir, "benchmark").collect()]
    seen = {"documents": {r.doc_id: r.text for r in docs.collect()}}
    for name, stage in STAGES[:-1]:
        after = stored(stage(spark, docs, data_dir), "stage")
        assert after.dtypes == docs.dtypes
        docs, seen[name] = after, {r.doc_id: r.text for r in after.collect()}
        assert all(len(r.text) == r.n_chars for r in after.collect()) or name != "secrets"
    good = {i for i, q in labels.items() if q}
    assert good <= set(seen["quality"])
    unique = seen["near_duplicates"]
    assert len(set(unique.values())) == len(unique)
    assert all((i in seen["decontamination"]) != any(x in t for x in items)
               for i, t in unique.items() if any(x in t for x in items))
    assert seen["secrets"].keys() == seen["decontamination"].keys()
    assert not any("password=" in t for t in seen["secrets"].values())
    packed = STAGES[-1][1](spark, docs, data_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(seen["secrets"])


@pytest.mark.parametrize("folder", ["odd"])
def test_odd_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert run(spark, path).count() > 0
