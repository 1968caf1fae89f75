"""Repeated passages against a dictionary of all windows."""

import re

import pytest

from petrel.llm.repeated_passages import level_lengths, remove_repeated_passages
from petrel.sources.tables import read_table


def expected(rows, length):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - length + 1):
            key = tuple(w[k:k + length])
            first[key] = min(first.get(key, i), i)
    for i, w in words:
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i
                for j in range(length)}
        yield i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


def test_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    got = sorted(map(tuple, remove_repeated_passages(docs, 13).collect()))
    assert got == sorted(expected(docs.select("doc_id", "text").collect(), 13))
    assert sum(r[2] for r in got)


@pytest.mark.parametrize("length", [3, 6, 13, 30])
def test_odd_texts(spark, monkeypatch, length):
    monkeypatch.setattr("petrel.llm.repeats.CHUNK_BYTES", 2000)
    long = " ".join(f"w{i}" for i in range(40))
    texts = [None, "", " \n ", "a b c", long, "x " + long, long.replace("w20", "é"), "go " * 60,
             "b a\tb  c\nd", long[:70], "\x1c " + long[30:], "go " * 5, long]
    rows = [(i, t) for i, t in enumerate(texts)] + [(6, long + " again"), (6, long + " again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    got = sorted(map(tuple, remove_repeated_passages(docs, length).collect()))
    assert got == sorted(expected(rows, length))


def test_null_ids_and_empty_table(spark):
    words = "one two three four"
    docs = spark.createDataFrame([(None, words), (9, words)], "doc_id long, text string")
    assert {tuple(r) for r in remove_repeated_passages(docs, 4).collect()} == {
        (None, 4, 4, ""), (9, 4, 0, words)}
    assert remove_repeated_passages(docs.limit(0), 4).count() == 0


def test_levels_at_most_double():
    for n in range(1, 200):
        lengths = level_lengths(n)
        assert lengths[-1] == n and all(a < b <= 2 * a for a, b in zip(lengths, lengths[1:]))
