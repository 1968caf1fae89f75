"""Column expressions shared by the operators that run on the JVM alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def trimmed(text: Column) -> Column:
    """``text`` without white space at either end."""
    return F.trim(text, F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """The runs of other characters than white space, in order; none for a null text."""
    return let(trimmed(F.coalesce(text, F.lit(""))), lambda t: F.when(
        t != "", F.split(t, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")))
