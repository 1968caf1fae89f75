"""Repeatable key-based split and fold assignment.

A row's place depends only on its key: the first eight hex digits of ``md5(salt + ':' + key)``,
read as an unsigned integer. Rows with equal keys (copies, repeated ids) always land together,
and the result does not depend on partitioning or row order, unlike a seeded random split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "11"
FOLD_SALT = "fold"


def key_hash(key: Column | list[Column], salt: str) -> Column:
    """Unsigned 32-bit integer from the md5 of ``salt:key`` (several keys are joined by ':')."""
    parts = key if isinstance(key, list) else [key]
    text = F.concat_ws(":", F.lit(salt), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_part(key: Column | list[Column], train_percent: int = 70,
               salt: str = SPLIT_SALT) -> Column:
    """'train' for keys whose hash modulo 100 is below ``train_percent``, else 'test'."""
    return F.when(key_hash(key, salt) % 100 < train_percent, F.lit("train")).otherwise("test")


def is_training(key: Column | list[Column], train_percent: int = 70,
                salt: str = SPLIT_SALT) -> Column:
    return key_hash(key, salt) % 100 < train_percent


def fold_of(key: Column | list[Column], num_folds: int = 3, salt: str = FOLD_SALT) -> Column:
    """Fold number in ``[0, num_folds)`` from the key hash."""
    return (key_hash(key, salt) % num_folds).cast("int")


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(moment.cast("timestamp"), F.current_timezone()))
