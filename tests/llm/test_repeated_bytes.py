"""Repeated byte strings against a dictionary of all windows."""

import numpy as np
import pytest

from petrel.llm.repeated_bytes import SuffixLevels, remove_repeated_bytes
from petrel.sources.tables import read_table


def expected(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for k in range(len(t) - length + 1):
            w = t[k:k + length]
            if first.get(w, i + 1) > i:
                first[w] = i
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if first[t[k:k + length]] < i:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield i, len(t), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), kept


def compare(docs, rows, length):
    got = sorted((r[0], r[1], r[2], r[3], bytes(r[4]))
                 for r in remove_repeated_bytes(docs, length).collect())
    assert got == sorted(expected(rows, length))
    return got


def test_documents(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    got = compare(docs, docs.select("doc_id", "text").collect(), 50)
    assert sum(r[2] for r in got)


@pytest.mark.parametrize("length", [1, 2, 7, 50])
def test_odd_texts(spark, monkeypatch, length):
    monkeypatch.setattr("petrel.llm.repeats.CHUNK_BYTES", 2000)
    monkeypatch.setattr("petrel.llm.repeated_bytes.BATCH", 100)
    long = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", "a", long, "x" + long, long.replace("w20", "é"), "a" * 300, "é" * 90,
             long[:49], long[5:56], "b" + "a" * 120, long, long[100:] + long[:100], "ab" * 200, "ba" * 99]
    rows = [(i, t) for i, t in enumerate(texts)] + [(6, long + " again"), (6, long + " again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    compare(docs, rows, length)


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "abcd"), (9, "abcd")], "doc_id long, text string")
    assert {(r[0], r[2]) for r in remove_repeated_bytes(docs, 4).collect()} == {(None, 4), (9, 0)}
    assert remove_repeated_bytes(docs.limit(0), 4).count() == 0


def test_levels_stay_few():
    levels, seen = SuffixLevels(), {}
    rng = np.random.default_rng(4)
    for batch in range(64):
        keys = rng.integers(0, 5000, 200).astype(np.uint64)
        owners = np.full(200, batch)
        first = levels.add(keys, owners)
        for k in keys.tolist():
            seen.setdefault(k, batch)
        assert first.tolist() == [seen[k] for k in keys.tolist()]
        assert len(levels.levels) <= 8
