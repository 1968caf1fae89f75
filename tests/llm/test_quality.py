"""Quality measures against a plain recomputation, and the effect of the cascade."""

import re
from collections import Counter

from petrel.llm.quality import RULES, Rule, order_rules, quality_filter, quality_report
from petrel.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = "A short clean text of more than ten ordinary words that nobody would want to lose."
TEXTS = [None, "", " \n\t ", PLAIN, "  leading and trailing  \n\n", "same line\nsame line\n \n \nx",
         "a b c d e a b c d e f g h i j", "go " * 40, "nbsp is no\xa0space \x1c\x85 here # * <|>",
         "\x0b vertical \x0c feed \r\n carriage", "one two three four five six " * 3 + PLAIN,
         "SHOUTING ALL DAY LONG ABOUT NOTHING AT ALL FOR NO REASON", "\U0001f600 emoji counts once"]


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def check(docs):
    rows = quality_report(docs).join(docs.select("doc_id", "text"), "doc_id").collect()
    for r in rows:
        want = measures(r.text)
        assert tuple(r[1:6]) == want, r.doc_id
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.kept and r.base_failed)
    return rows


def test_measures_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_words int")
    kept = {r.doc_id for r in check(docs) if r.kept}
    assert kept == {3}


def test_measures_and_verdicts_of_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    kept = {r.doc_id for r in check(docs) if r.kept}
    labels = {r.doc_id: r.quality for r in read_table(spark, data_dir, "labels").collect()}
    good = [i for i, q in labels.items() if q == 1]
    bad = [i for i, q in labels.items() if q == 0]
    assert sum(i in kept for i in bad) <= 0.05 * len(bad)
    assert sum(i in kept for i in good) >= 0.9 * len(good)


def test_filter_keeps_columns_and_agrees_with_the_report(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents").withColumnRenamed("lang", "_lang")
    kept = quality_filter(docs)
    assert kept.schema == docs.schema
    report = quality_report(docs).collect()
    ids = {r.doc_id for r in kept.collect()}
    assert {r.doc_id for r in report if r.kept} == ids - {r.doc_id for r in report if r.base_failed}


def test_filter_removes_junk_and_keeps_all_clean_documents(spark, data_dir):
    kept = {r.doc_id for r in quality_filter(read_table(spark, data_dir, "documents")).collect()}
    labels = {r.doc_id: r.quality for r in read_table(spark, data_dir, "labels").collect()}
    assert all(i in kept for i, q in labels.items() if q == 1)
    assert sum(i in kept for i, q in labels.items() if q == 0) <= 0.05 * len(labels)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_report(docs).count() == 0 and quality_filter(docs).count() == 0
    assert set(order_rules(docs, RULES, "text")) == set(RULES)


def test_cheap_rules_that_reject_much_come_first(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    slow = Rule("slow", lambda m: m("n_repeat_words") < 0)
    rare = Rule("rare", lambda m: m("n_words") < 0)
    much = Rule("much", lambda m: m("n_words") > 30)
    for _ in range(5):
        assert [r.name for r in order_rules(docs, (slow, rare, much), "text")] == ["much", "rare", "slow"]
    assert order_rules(docs.limit(0), (slow, much), "text")
