"""Partitioning-independent row assignment from MD5 of a seeded key."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed and holdout share of the train/test split, and the number of folds.
SPLIT_SEED = 42
TEST_SHARE = 0.3
FOLDS = 5


def md5_prefix_value(prefix: str, key: Column) -> Column:
    """Unsigned integer value of the first 8 hex digits of md5(prefix + key)."""
    digest = F.md5(F.concat(F.lit(prefix), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test_row(key: Column, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> Column:
    """True for rows in the seeded holdout; rows sharing a key share a side."""
    # Digits of equal number sort as the numbers they stand for, so the digest is compared as text, which is faster.
    threshold = math.ceil(test_share * 2 ** 32)
    return F.md5(F.concat(F.lit(f"{seed}:"), key)) < F.lit(f"{threshold:08x}")


def fold_of(key: Column, seed: int = SPLIT_SEED, folds: int = FOLDS) -> Column:
    """Cross-validation fold 0..folds-1 of a key."""
    return (md5_prefix_value(f"{seed}:fold:", key) % F.lit(folds)).cast("int")
