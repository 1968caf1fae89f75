"""Spelling variants against all pairs of words."""

import random
from collections import Counter

from petrel.llm.spelling import letter_runs, spelling_variants


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def expected(words, shortest=7, least=2, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= shortest and n >= least}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


def test_equals_all_pairs(spark):
    rng = random.Random(1)
    base = ["".join(rng.choices("abcdeéßtz", k=rng.randint(6, 11))) for _ in range(60)]
    words = [None, "", "short", "once only"]
    for k, word in enumerate(base):
        variants = [word]
        for times in (300, 30, 3, 3, 2):
            words += [variants[-1]] * (times if k % 3 else 5)
            place = rng.randrange(len(word))
            changed = variants[-1]
            variants.append(rng.choice([changed[:place] + changed[place + 1:],
                                        changed[:place] + "q" + changed[place:],
                                        changed[:place] + "ÿ" + changed[place + 1:]]))
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    got = spelling_variants(table).collect()
    want = expected(words)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r.root not in (r.word, r.form) for r in got)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([
        (1, "Überlegen ÜBERLEGEN, naïveté's Straßenbahn1Straßenbahn"), (None, "sixsix sevenab"), (2, None), (3, "")],
        "doc_id long, text string")
    assert sorted(r.word for r in letter_runs(docs).collect()) == sorted([
        "Überlegen", "Überlegen", "naïveté", "straßenbahn", "straßenbahn", "sevenab"])


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
