"""Quality rules for documents, applied as a short-circuit cascade of column expressions."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.llm.expressions import let, trimmed, words
from petrel.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5


def symbol_count(text: Column) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: trimmed(line) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(found: Column) -> Column:
    """Words inside windows of five words that occur at least twice in the text.

    Windows are compared by a 64-bit hash. Only texts with a repeated window pay for the second
    part: windows sorted by hash show the repeated ones beside each other, and each of those adds
    the words up to the next one's start, five at most.
    """
    hashes = F.transform(
        F.slice(found, 1, F.greatest(F.size(found) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(found, i + k) for k in range(1, WINDOW))))

    def covered(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twins = let(by_hash, lambda s: F.filter(s, lambda e, k: F.coalesce(
            (e["h"] == F.get(s, k + 1)["h"]), F.lit(False)) | F.coalesce(
            (k > 0) & (e["h"] == F.get(s, k - 1)["h"]), F.lit(False))))
        starts = F.sort_array(F.transform(twins, lambda e: e["i"]))
        gaps = let(starts, lambda s: F.transform(s, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def capitals_share(text: Column) -> Column:
    """Share of capitals among letters."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    small = F.length(F.regexp_replace(text, r"[^\p{L}]+|\p{Lu}+", ""))
    return (letters - small) / F.greatest(letters, F.lit(1))


#: What rules can ask for, from the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, found: F.size(found).cast("long"),
    "word_chars": lambda text, found: F.length(F.array_join(found, "")).cast("long"),
    "n_symbols": lambda text, found: symbol_count(text),
    "n_dup_lines": lambda text, found: repeated_lines(text),
    "n_repeat_words": lambda text, found: repeated_words(found),
    "n_lines": lambda text, found: F.size(F.split(text, "\n")),
    "n_echoes": lambda text, found: F.size(F.filter(found, lambda w, i: (i > 0) & (
        w == F.get(found, i - 1)))),
    "capitals": lambda text, found: capitals_share(text),
}
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Measure = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``fails``, which gets measures by name, holds."""

    name: str
    fails: Callable[[Measure], Column]


RULES = (
    Rule("no_words", lambda m: m("n_words") == 0),
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    # One or two repeated lines are a refrain, not junk, however short the text.
    Rule("repeated_lines", lambda m: (m("n_dup_lines") > 2)
         & (10 * m("n_dup_lines") > 3 * m("n_lines"))),
    Rule("repeated_words", lambda m: 5 * m("n_repeat_words") > 4 * m("n_words")),
    Rule("echoed_words", lambda m: 5 * m("n_echoes") > m("n_words")),
    Rule("capitals", lambda m: m("capitals") > 0.5),
)


def on_text(text: Column, body: Callable[[Measure], Column]) -> Column:
    """``body`` of the measures of a text (null as empty), as one self-contained expression.

    The words are split once, also where the optimizer moves the expression into a filter.
    """
    return let(F.coalesce(text, F.lit("")), lambda t: let(
        words(t), lambda found: body(lambda name: MEASURES[name](t, found))))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text_column: str,
                sample_rows: int = 300, longest: int = 20_000) -> tuple[Rule, ...]:
    """The rules by documents rejected per second, highest first.

    Both are measured on the first ``sample_rows`` texts of up to ``longest`` characters, so that a few
    partitions are read. Each rule runs alone over them, once to be compiled and once more for its
    time, less that of splitting the words. Rules within a factor of four keep their given order.
    The order changes only how soon a verdict is reached, never the verdict.
    """
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text")).where(
        F.length("text") <= longest).head(sample_rows)
    sample = docs.sparkSession.createDataFrame(texts, "text string").coalesce(1).persist()

    def run(fails: Column) -> tuple[int, float]:
        for _ in range(2):
            began = time.perf_counter()
            n = sample.agg(F.count_if(fails)).first()[0]
            seconds = time.perf_counter() - began
        return n, seconds

    try:
        idle = run(on_text(F.col("text"), lambda m: m("n_words") == 0))[1]
        gain = {}
        for rule in rules:
            rejected, seconds = run(on_text(F.col("text"), rule.fails))
            gain[rule.name] = round(math.log(max(rejected, 0.1) / max(seconds - idle, 0.02), 4))
    finally:
        sample.unpersist()
    return tuple(sorted(rules, key=lambda rule: -gain[rule.name]))


def first_failed(rules: tuple[Rule, ...], measure: Measure) -> Column:
    """Name of the first rule that fails; null if none does. Later rules are then not evaluated."""
    return F.coalesce(*(F.when(rule.fails(measure), F.lit(rule.name)) for rule in rules))


def quality_filter(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                   text_column: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns as they are.

    A null or empty text has no words and goes; a short one stays. Repeated rows are judged alike.
    """
    ordered = order_rules(docs, rules, text_column)
    return docs.where(on_text(docs[text_column], lambda m: first_failed(ordered, m)).isNull())


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 10 words, or over 20 % of them in repeated windows)
    and ``kept`` (neither that nor any rule of the cascade fails). One row per input row; a null text has no
    words and fails. Other columns are not read.
    """
    ordered = order_rules(docs, rules, text_column)

    def verdict(measure: Measure) -> Column:
        base = F.struct(*(measure(name).alias(name) for name in BASE))
        return let(base, lambda known: judged(known, measure))

    def judged(known: Column, measure: Measure) -> Column:
        failed = (known["n_words"] < 10) | (100 * known["n_repeat_words"] > 20 * known["n_words"])
        rejected = first_failed(ordered, lambda name: known[name] if name in BASE else measure(name))
        return F.struct(*(known[name].alias(name) for name in BASE), failed.alias("base_failed"),
                        (~failed & rejected.isNull()).alias("kept"))

    return docs.select(id_column, on_text(F.col(text_column), verdict).alias("report")).select(
        id_column, "report.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is fit for training."""
    return quality_report(read_table(spark, data_dir, "documents"))
