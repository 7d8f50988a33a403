"""Text formats of the campaign display tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentio.functions.numeric import round_half_even


def format_money(col: Column | str) -> Column:
    """Whole dollars with comma separators after a ``$``: ``$1,380``; a negative
    amount keeps its minus after the sign, ``$-517``."""
    c = F.col(col) if isinstance(col, str) else col
    # Adding 0.0 turns a rounded -0.0 into 0.0 so that it never prints as "-0".
    return F.concat(F.lit("$"), F.format_number(round_half_even(c, 0) + F.lit(0.0), 0))


def format_multiple(col: Column | str) -> Column:
    """A return multiple with one decimal and a times sign: ``3.8×``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.format_number(round_half_even(c, 1) + F.lit(0.0), 1), F.lit("×"))
