"""Near-duplicate groups against all pairs of full shingle sets."""

import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from petrel.llm.components import components
from petrel.llm.arrow import text_buffer
from petrel.llm.fingerprints import word_fingerprints, word_spans
from petrel.llm.near_duplicates import band_keys, near_duplicate_groups, shingle_sets
from petrel.sources.tables import read_table


def expected(rows, width, percent):
    sets = {}
    for i, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = ({tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
                   or ({tuple(words)} if words else set()))
    group = {i: i for i in sets}
    where = {}
    for i, s in sets.items():
        for x in s:
            where.setdefault(x, []).append(i)
    pairs = {p for ids in where.values() for p in combinations(sorted(ids), 2)}
    for a, b in sorted(pairs):
        common = len(sets[a] & sets[b])
        if 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    got = {tuple(r) for r in near_duplicate_groups(docs, 3, 85).collect()}
    assert got == expected(docs.select("doc_id", "text").collect(), 3, 85)


def test_one_large_group_of_near_copies(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(700):
        text = list(words)
        for k in rng.integers(0, 300, rng.integers(0, 14)):
            text[k] = f"x{rng.integers(1 << 30)}"
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, t) for i, t in enumerate(
        [None, "", " ", "one", "One", "one two", "two one", "ONE  two", "é É", "é É", "a b c"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {tuple(r) for r in near_duplicate_groups(docs, 3, 85).collect()}
    assert got == expected(rows, 3, 85)


def test_null_and_repeated_ids_and_empty_table(spark):
    schema = "doc_id long, text string, component string"
    rows = [(None, "a b c d", "x"), (None, "a b c d", None), (5, "a b c d", "x"), (5, "q r s", "x")]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, None, True), (0, None, True), (5, 5, True), (5, 5, True)]
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("n", [2, 37])
def test_components_of_chains(spark, n):
    links = [(i, i + 1) for i in range(n)] + [(100 + i, 200) for i in range(n)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(n + 1)} | {(100 + i, 100) for i in range(n)} | {(200, 100)}


def test_blocks_change_nothing():
    rng = np.random.default_rng(4)
    text = " ".join(map(str, rng.integers(0, 10 ** 9, 5000)))
    data, at = text_buffer(pa.array([text, "a b", text[:999]]))
    starts, ends, _ = word_spans(data, at)
    assert np.array_equal(word_fingerprints(data, starts, ends, 100), word_fingerprints(data, starts, ends))


def test_memory_of_a_long_text():
    # A made-up text of a million different words.
    text = pa.array([" ".join(map(str, range(1_000_000)))])
    tracemalloc.start()
    band_keys(shingle_sets(text, 5)[0])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20
