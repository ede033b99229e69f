"""Seeded, partition-independent row ordering for samples and splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: str) -> Column:
    """A 64-bit hash of the key columns mixed with a seed.

    Depends only on the row's key, never on partitioning or arrival order, so
    "take the k smallest by (hash, key)" is a repeatable random sample.
    """
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
