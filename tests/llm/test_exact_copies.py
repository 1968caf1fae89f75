"""Groups of equal texts against a dictionary of all texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from petrel.llm.exact_copies import exact_copy_groups, grouped, with_single_spaces
from petrel.sources.tables import read_table


def expected(rows):
    """The rows' results but for which of several rows with the smallest id is kept."""
    groups = defaultdict(list)
    for own, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(own)
    least = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    found = Counter((i, least[t], len(ids), hashlib.sha256(t.encode()).hexdigest())
                    for t, ids in groups.items() for i in ids)
    return found, Counter((least[t], hashlib.sha256(t.encode()).hexdigest()) for t in groups)


def check(docs, **options):
    got = exact_copy_groups(docs, **options).collect()
    found, kept = expected([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == found
    assert Counter((r.doc_id, r.text_sha256) for r in got if r.kept) == kept


@pytest.mark.parametrize("held", [1000, 64 << 20])
def test_odd_rows(spark, held):
    rows = [(1, "a  b"), (0, "a b"), (0, "a\n\tb"), (5, " a b"), (6, ""), (7, None), (None, ""), (None, "x"),
            (9, " \x0b\x0c\r "), (3, " "), (4, "a\xa0b"), (8, "y" * 50_000), (2, "y" * 50_000), (-3, "é")]
    rows += [(100 + k, f"text {k % 7}") for k in range(500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, part string")
    check(docs.repartition(5), held=held)


def test_documents(spark, data_dir):
    check(read_table(spark, data_dir, "documents").repartition(6), held=200_000)


def test_empty_table(spark):
    assert exact_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tries_tell_strings_with_equal_hashes_apart():
    prefix = b"\0" * 16
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"ab", k=9)) for _ in range(2000)]
    found = {t.key: (t.owner[0], t.size) for t in grouped(
        ((prefix + t, (k, 0), 1, k) for k, t in enumerate(texts)), 1000)}
    assert found == {prefix + t: (texts.index(t), texts.count(t)) for t in texts}


def test_long_runs_of_white_space():
    assert with_single_spaces(b"a" + b" \t\n" * 5000 + b"b\r") == b"a b "
