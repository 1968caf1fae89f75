"""Class dictionaries: names to class numbers and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Species of the flower measurements, in class order 0.0, 1.0, 2.0.
SPECIES = ("Aster-minor", "Aster-media", "Aster-major")
# Measurement columns of the flower tables, in feature order.
FLOWER_FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")

#: Space, tab, line feed, vertical tab, form feed, carriage return.
_EDGE_SPACE = " \t\n\x0b\f\r"


def normalise_name(name: Column) -> Column:
    """Surrounding white space removed and lower-cased."""
    return F.lower(F.trim(name, F.lit(_EDGE_SPACE)))


def encode(name: Column, classes: tuple[str, ...] = SPECIES) -> Column:
    """Class number of a name, matching after trimming and ignoring case; null when unknown."""
    key = normalise_name(name)
    expr = F.lit(None).cast("double")
    for i in reversed(range(len(classes))):
        expr = F.when(key == F.lit(classes[i].lower()), F.lit(float(i))).otherwise(expr)
    return expr


def decode(number: Column, classes: tuple[str, ...] = SPECIES) -> Column:
    """Canonical name of a class number; null for a number outside the dictionary."""
    expr = F.lit(None).cast("string")
    for i in reversed(range(len(classes))):
        expr = F.when(number == F.lit(float(i)), F.lit(classes[i])).otherwise(expr)
    return expr


def strict_encode(name: Column, classes: tuple[str, ...] = SPECIES) -> Column:
    """As ``encode``, but a null or unknown name fails the job."""
    code = encode(name, classes)
    return F.when(code.isNull(), F.raise_error(
        F.concat(F.lit("unknown class name: "), F.coalesce(name, F.lit("<null>"))))
    ).otherwise(code).cast("double")
