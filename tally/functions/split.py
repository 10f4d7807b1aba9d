"""Deterministic splits and folds from a hash of the row key.

``randomSplit`` depends on how rows are partitioned: the same seed on the
same rows in a different number of partitions gives a different test set.
Hashing the key instead makes a row's side a function of its key alone, so
splits are stable across runs, cluster sizes and retries, and every copy of
a repeated row falls on the same side.

Bucket of a key: the first 8 hex digits of ``md5('<salt>:' || key)`` read
as an integer, modulo 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "42"
FOLD_SALT = "fold"


def key_bucket(key: Column | str, salt: str = SPLIT_SALT, buckets: int = 100) -> Column:
    """Stable bucket in 0..buckets-1 of each key."""
    key = F.col(key) if isinstance(key, str) else key
    digits = F.substring(F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string"))), 1, 8)
    return F.pmod(F.conv(digits, 16, 10).cast("bigint"), F.lit(buckets)).cast("int")


def is_test(key: Column | str, test_percent: int = 20, salt: str = SPLIT_SALT) -> Column:
    """True for the test side: buckets 100 - test_percent and above."""
    return key_bucket(key, salt) >= F.lit(100 - test_percent)


def split_label(key: Column | str, test_percent: int = 20) -> Column:
    """'test' or 'train' for each key."""
    return F.when(is_test(key, test_percent), "test").otherwise("train")


def fold_of(key: Column | str, folds: int, salt: str = FOLD_SALT) -> Column:
    """Cross-validation fold 0..folds-1 of each key, independent of the split."""
    return key_bucket(key, salt, folds)
