"""Tokens and hashed term counts.

The tokenizer follows ``pyspark.ml.feature.Tokenizer``: lower-case the text and split it at every
single white-space character (space, tab, LF, VT, FF, CR). Empty tokens from leading or repeated
white space stay, trailing empty tokens are dropped, so text of only white space gives ``[]``
and empty text gives ``[""]``. It is written with built-in functions, so it runs inside
whole-stage code generation and can be used on streams as well as on tables.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrel.functions.hashing import token_term_counts

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def tokens(text: Column) -> Column:
    """Token list of a text column; null text gives null."""
    stripped = F.rtrim(F.lower(text), F.lit(WHITE_SPACE))
    return (
        F.when(text.isNull(), F.lit(None))
        .when((F.length(text) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE_CLASS, -1))
    )


def hashtags(words: Column) -> Column:
    """The distinct hashtags among the tokens: a leading ``#`` with the letters, marks, digits and
    underscores after it."""
    found = F.transform(words, lambda t: F.regexp_extract(t, r"^#[\p{L}\p{M}\p{Nd}_]+", 0))
    return F.array_remove(F.array_distinct(found), "")


def with_term_counts(df: DataFrame, width: int, scheme: str = "murmur3", words: str = "words",
                     name: str = "terms") -> DataFrame:
    """``df`` with the hashed counts of a token column: ``array<struct<bucket int, tf double>>`` by
    bucket, collisions added up. A null token list has no terms.

    ``murmur3`` is the hashing of ``HashingTF``, which does the work on the JVM; ``java`` stands for
    the older string-hash-code buckets.
    """
    if scheme == "java":
        return df.withColumn(name, token_term_counts(F.col(words), width))
    if scheme != "murmur3":
        raise ValueError(f"unknown term hashing {scheme!r}; use 'murmur3' or 'java'")
    none = F.array().cast("array<string>")
    hashed = HashingTF(inputCol="_words", outputCol="_vector", numFeatures=width).transform(
        df.withColumn("_words", F.coalesce(F.col(words), none)))
    vector = F.unwrap_udt("_vector")
    return hashed.withColumn(name, F.arrays_zip(
        vector["indices"].alias("bucket"), vector["values"].alias("tf"))).drop("_words", "_vector")


def linear_term_score(terms: Column, weights: list[float], intercept: float) -> Column:
    """``intercept + sum of weights[bucket] * tf`` over the term counts of a row."""
    w = F.lit(np.array(weights, np.float64))
    return F.aggregate(terms, F.lit(float(intercept)),
                       lambda acc, t: acc + F.get(w, t["bucket"]) * t["tf"])
