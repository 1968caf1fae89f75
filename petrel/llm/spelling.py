"""Spelling variants of words: exact signatures of letter sets, equal signatures joined and verified."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrel.llm.storage import stored

#: Latin letters, those of Latin-1 included; U+00D7 and U+00F7 lie among them.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Classes that the letters are dealt over.
PARTS = 8


def letter_runs(docs: DataFrame, shortest: int = 7, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """(id, word) for each run of at least ``shortest`` Latin letters in whole texts, A-Z as a-z.

    A null text has none. Repeated rows and null ids count like any other row.
    """
    pattern = "([A-Za-zÀ-ÿ]{%d,})" % shortest
    runs = F.explode(F.regexp_extract_all(F.col(text_column), F.lit(pattern), F.lit(1)))
    return docs.select(F.col(id_column), runs.alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, SMALL))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of distinct words that one inserted, deleted or replaced letter parts.

    A word is a vector with one place per letter and repeat, and one changed letter alters at most two
    places. The letters are dealt over ``PARTS`` classes. Two near words differ in at most two of them,
    so for some pair of classes they agree once its letters are left out. Each word has one signature
    per pair of classes: what is left of it, in order. Words that share a signature are compared.
    Signatures travel as hashes, since words that share one by chance fail the comparison.
    """
    classes = ["".join(LETTERS[k::PARTS]) for k in range(PARTS)]
    left = F.posexplode(F.array(*(F.translate("word", a + b, "") for a, b in combinations(classes, 2))))
    signatures = words.select("word", left.alias("left_out", "rest")).select(
        F.xxhash64("left_out", "rest").alias("signature"), "word")
    one, other = signatures.alias("one"), signatures.alias("other")
    # A word has many signatures, so the table's size says little about what a broadcast would hold.
    pairs = one.join(other.hint("merge"), (F.col("one.signature") == F.col("other.signature"))
                     & (F.col("one.word") < F.col("other.word"))
                     & (F.levenshtein("one.word", "other.word", 1) == 1)
                     ).select(F.col("one.word").alias("a"), F.col("other.word").alias("b")).distinct()
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near"))
                                          )).alias("p")).select("p.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each word with a form: the last word that following forms leads to.

    Each round doubles the number of steps taken, so a few rounds reach the end of every chain.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, word_column: str = "word", shortest: int = 7, least: int = 2,
                      ratio: int = 10) -> DataFrame:
    """Words with the more usual word that each is probably a variant of.

    ``words`` has one row per occurrence; nulls are left out. Result: one row per distinct word of at
    least ``shortest`` letters and ``least`` occurrences, with ``n`` occurrences and ``n_near`` words
    that differ from it by one letter. ``form`` is the most frequent of those (ties: the smallest in
    code-point order) if it occurs at least ``ratio`` times as often, with its count ``form_n``, else
    null. ``root`` is the last word reached by following forms, the word itself without one. Other
    columns are not read.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or two words could be each other's form")
    word = F.col(word_column)
    counted = stored(words.where(F.length(word) >= shortest).groupBy(word.alias("word")).agg(
        F.count("*").alias("n")).where(F.col("n") >= least), "words")
    best = near_words(counted.select("word")).join(
        counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    forms = stored(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.rank")).alias("form_n")), "forms")
    roots = last_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
