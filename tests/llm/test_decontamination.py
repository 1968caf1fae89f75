"""Benchmark passages planted in documents, exact and edited."""

import numpy as np

from petrel.llm import decontamination
from petrel.llm.decontamination import benchmark_matches, without_benchmark_passages
from petrel.sources.tables import read_table


def edit_distance_within(passage, text):
    """Fewest edits between the passage and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_every_item_in_the_documents_is_found(spark, data_dir):
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()}
    texts = docs.select("doc_id", "text").collect()
    want = {(d, i) for i, item in items.collect() for d, t in texts if item in t}
    assert want and want <= got
    held = {d for d, _ in want}
    passages = {i: " ".join(t.lower().split()) for i, t in items.collect()}
    plain = {d: " ".join(t.lower().split()) for d, t in texts}
    for d, i in got - want:  # parts of items
        p = passages[i]
        assert any(p[k:k + 30] in plain[d] for k in range(len(p) - 29)), (d, i)
    clean = without_benchmark_passages(docs, items)
    assert clean.schema == docs.schema
    assert {r.doc_id for r in clean.collect()} == set(plain) - {d for d, _ in got}
    assert held.isdisjoint(r.doc_id for r in clean.collect())


def test_passages_with_edits_against_full_alignment(spark):
    rng = np.random.default_rng(8)
    letters = list("abcdefghij klmno")
    passage = "".join(rng.choice(letters, 50)).replace("  ", "x ").strip().ljust(50, "z")
    rows, want = [], {}
    for i in range(300):
        text = list(passage)
        for _ in range(int(rng.integers(0, 5))):
            at = int(rng.integers(0, len(text)))
            text[at:at + 1] = [[], ["q"], [text[at], "q"]][int(rng.integers(3))]
        text = "Some words before " + "".join(text).upper() + "\n and others behind"
        rows.append((i, text))
        want[i] = edit_distance_within(passage, " ".join(text.lower().split()))
    items = spark.createDataFrame([(7, passage), (8, None), (9, "short"), (None, "x" * 99)],
                                  "item_id long, text string")
    docs = spark.createDataFrame(rows + [(999, None), (998, ""), (997, "tiny")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.edits for r in benchmark_matches(docs, items).collect()}
    assert got == {i: e for i, e in want.items() if e <= decontamination.EDITS}


def test_short_items(spark):
    items = spark.createDataFrame([(1, "Who is Bo?"), (2, " is it 5 "), (3, "yes"), (4, "Where do eels spawn?"),
                                   (5, "Who is Bo?"), (6, ""), (7, " ")], "item_id long, text string")
    texts = ["They asked: who  is\nBO? Nobody knew.", "Who is Bob?", "this is it 5", "is it 5", "is it 57",
             "yes, of course", "Yes\n", "Say where do eel spawn? Far away.", "where did he spawn", None, "",
             "who is", "Bo?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in benchmark_matches(docs, items).collect()}
    assert got == {(0, 1, 0), (0, 5, 0), (2, 2, 0), (3, 2, 0), (6, 3, 0), (7, 4, 1)}
    clean = without_benchmark_passages(docs, items).collect()
    assert {r.doc_id for r in clean} == set(range(len(texts))) - {0, 2, 3, 6, 7}


def test_blocks_and_empty_tables(spark, data_dir, monkeypatch):
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    docs = docs.limit(200)
    whole = {tuple(r) for r in benchmark_matches(docs, items).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 4000)
    assert {tuple(r) for r in benchmark_matches(docs, items).collect()} == whole
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert benchmark_matches(docs, items.limit(0)).count() == 0
    assert without_benchmark_passages(docs, items.limit(0)).count() == docs.count()
