"""Seeded, partition-independent pseudo-random numbers for reproducible sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of ``cols`` under ``seed``; the same row gets the same value on
    every run and under any partitioning."""
    parts = [F.lit(f"retentio:{seed}")] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*parts)


def uniform01(seed: int, *cols: Column | str) -> Column:
    """A uniform value in ``[0, 1)`` derived from :func:`seeded_hash`."""
    h = seeded_hash(seed, *cols)
    # Keep 53 bits so that the double is exact, then scale to [0, 1).
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
