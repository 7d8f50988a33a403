"""Column-expression helpers shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from retentio.functions.dates import months_before, parse_yyyymmdd
from retentio.functions.numeric import clip, ratio_or, ratio_or_zero, round_half_even
from retentio.functions.hashing import seeded_hash, uniform01
from retentio.functions.formatting import format_money, format_multiple

__all__ = [
    "clip", "format_money", "format_multiple", "months_before", "parse_yyyymmdd",
    "ratio_or", "ratio_or_zero", "round_half_even", "seeded_hash", "uniform01",
]
