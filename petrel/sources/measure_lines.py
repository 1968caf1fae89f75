"""Headerless measurement lines: four numbers and a species name per line.

Every rule is a column expression over one line, so the same parser serves a batch over the line
table and a stream of arriving lines, and it never needs the neighbouring lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrel.functions.labels import FLOWER_FEATURES
from petrel.sources.lines import MEASURE_PREFIX, lines_under, strip_line_end

# A plain decimal number: optional sign, digits, optional fraction; no spaces or exponent.
PLAIN_NUMBER = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"


def fields(line: Column) -> Column:
    """Comma-separated fields, empty ones kept (an empty line gives one empty field)."""
    return F.split(line, ",", -1)


def plain_number(field: Column) -> Column:
    """The field as a double when it is a plain decimal number, else null."""
    return F.when(field.rlike(PLAIN_NUMBER), field.try_cast("double"))


def parse(raw_lines: DataFrame) -> DataFrame:
    """``parse_lines`` of the measurement files in a table of delivered lines."""
    return parse_lines(lines_under(raw_lines, MEASURE_PREFIX))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Measurement lines with ``text`` (line end removed), ``fields``, the four numbers,
    ``species`` and the first failing rule as ``reason`` (null when the line is valid).

    Lines that are empty after removing the line end get reason 'empty' and are neither valid
    nor rejected.
    """
    df = lines.withColumn("text", strip_line_end(F.col("line")))
    df = df.withColumn("fields", fields(F.col("text")))
    nums = [plain_number(F.get(F.col("fields"), i)) for i in range(4)]
    species = F.get(F.col("fields"), 4)
    df = df.select("*", *[n.alias(c) for n, c in zip(nums, FLOWER_FEATURES)],
                   species.alias("species"))
    any_bad = F.lit(False)
    for c in FLOWER_FEATURES:
        any_bad = any_bad | F.col(c).isNull()
    reason = (F.when(F.col("text") == "", F.lit("empty"))
              .when(F.size("fields") != 5, F.lit("field_count"))
              .when(any_bad, F.lit("bad_number"))
              .when(F.col("species") == "", F.lit("empty_species")))
    return df.withColumn("reason", reason)


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *FLOWER_FEATURES, "species")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "empty")).select(
        "file_name", "line_no", F.col("text").alias("line"), "reason")
