"""Repeatable train/test assignment of customers.

A customer's side of the split is a pure function of the seed and its id,
so it does not move with row order, partitioning, retries or the engine that
computes it (unlike ``randomSplit``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(key: Column | str, seed: int = 42) -> Column:
    """0-99: the first 8 hex digits of md5('<seed>:<key>') as an unsigned integer, mod 100."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100


def split_label(key: Column | str, seed: int = 42, test_percent: int = 20) -> Column:
    """'test' for buckets below ``test_percent``, else 'train'."""
    return F.when(split_bucket(key, seed) < test_percent, F.lit("test")).otherwise(F.lit("train"))
