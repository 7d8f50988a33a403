"""Date expressions for ``yyyyMMdd`` integer dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(col: Column | str, strict: bool = False) -> Column:
    """Turn a ``yyyyMMdd`` integer (or string) into a DATE.

    Only eight-digit values that name a real calendar day parse; ``20170230``,
    ``20161301``, ``2016081`` and ``0`` do not. Lenient mode gives NULL for them.
    Strict mode fails the query on the first such value. NULL stays NULL in both.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    well_formed = text.rlike(r"^[0-9]{8}$")
    parsed = F.try_to_date(text, "yyyyMMdd")
    if not strict:
        return F.when(well_formed, parsed)
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(well_formed & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("invalid yyyyMMdd date: "), text)).cast("date"))
    )


def as_date(value: str | _dt.date) -> _dt.date:
    """A ``datetime.date`` from an ISO string or a date."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def months_before(value: str | _dt.date, months: int) -> Column:
    """DATE literal ``months`` calendar months before ``value``, clamped to month end
    as ``add_months`` does (2017-02-28 less six months is 2016-08-28)."""
    return F.add_months(F.lit(as_date(value)), -months)
