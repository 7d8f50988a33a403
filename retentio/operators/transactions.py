"""Payment history: merging the two extracts and the per-user payment features.

Rows are payment or cancellation events. Every feature is computed as of a
cutoff date from rows dated on or before it, so later rows never leak in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.dates import as_date, parse_yyyymmdd

RAW_COLUMNS = (
    "msno", "payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
    "is_auto_renew", "transaction_date", "membership_expire_date", "is_cancel",
)

ROLLUP_COLUMNS = (
    "n_transactions_total", "n_payment_methods", "n_plan_days", "total_amount_paid",
    "n_cancellations", "ever_canceled", "n_discounted_tx", "pct_discounted",
    "days_since_last_tx", "auto_renew_pct",
)

#: The sixteen payment features, in feature-matrix order.
FEATURE_COLUMNS = (
    "n_transactions_total", "n_payment_methods", "n_plan_days", "total_amount_paid",
    "n_cancellations", "n_discounted_tx", "days_since_last_tx", "ever_canceled",
    "pct_discounted", "auto_renew_pct", "auto_renew_current", "most_recent_plan_days",
    "n_transactions_6m", "no_recent_tx_flag", "total_membership_days", "auto_renew_delta",
)


def membership_intervals(*extracts: DataFrame, cutoff: str | _dt.date | None = None) -> DataFrame:
    """``(msno, start, end)`` membership intervals of the payment rows dated on or before
    ``cutoff`` (of all dated rows without one), read without the exact-row dedupe.

    Coverage is a union of intervals, so a repeated row changes nothing; skipping
    the dedupe avoids a nine-column shuffle and lets the scan read three columns.
    """
    union = None
    for extract in extracts:
        part = extract.select("msno", "transaction_date", "membership_expire_date")
        if cutoff is not None:
            part = part.where(F.col("transaction_date") <= F.lit(_yyyymmdd(cutoff)))
        union = part if union is None else union.unionByName(part)
    parsed = union.select(
        "msno",
        parse_yyyymmdd("transaction_date").alias("start"),
        parse_yyyymmdd("membership_expire_date", strict=True).alias("end"),
    )
    return parsed.where(F.col("start").isNotNull() if cutoff is None else F.col("start") <= F.lit(as_date(cutoff)))


def _yyyymmdd(value: str | _dt.date) -> int:
    d = as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def merge_extracts(*extracts: DataFrame, cutoff: str | _dt.date | None = None, dedupe: bool = True) -> DataFrame:
    """Union payment extracts, keep rows identical in every raw column once, and parse dates.

    ``transaction_date`` parses leniently (a malformed or impossible date becomes
    NULL); ``membership_expire_date`` parses strictly and fails the job when
    malformed. With ``cutoff`` the result is the cut table: rows dated on or
    before it, so NULL dates drop. The cut is applied to the raw integer first,
    where Parquet can skip data, and again on the parsed date.

    ``dedupe=False`` skips the exact-row dedupe for consumers that repeated rows
    cannot change (a maximum, an existence test), saving a full-row shuffle.
    """
    union = None
    for extract in extracts:
        part = extract.select(*RAW_COLUMNS)
        if cutoff is not None:
            part = part.where(F.col("transaction_date") <= F.lit(_yyyymmdd(cutoff)))
        union = part if union is None else union.unionByName(part)
    # Exact-row dedupe: NULLs compare equal, and partial aggregation before the
    # shuffle collapses a hot group of copies on the map side.
    distinct = union.distinct() if dedupe else union
    parsed = distinct.withColumns({
        "transaction_date": parse_yyyymmdd("transaction_date"),
        "membership_expire_date": parse_yyyymmdd("membership_expire_date", strict=True),
    })
    if cutoff is not None:
        parsed = parsed.where(F.col("transaction_date") <= F.lit(as_date(cutoff)))
    return parsed


def latest_date(payments: DataFrame, date_col: str = "transaction_date") -> _dt.date | None:
    """The latest parsed payment date: the as-of date to use when none is given.
    One aggregation; a single date reaches the driver."""
    return payments.agg(F.max(date_col)).first()[0]


def cutoff_column(cutoff: str | _dt.date, columns: list[str]) -> F.Column:
    """The as-of date: a DATE column when ``cutoff`` names one of ``columns`` (one
    cutoff per row, for several as-of dates in one pass), otherwise a literal."""
    if isinstance(cutoff, str) and cutoff in columns:
        return F.col(cutoff)
    return F.lit(as_date(cutoff))


def _keys(cut: DataFrame, cutoff, key: str = "msno") -> list[str]:
    return [cutoff, key] if isinstance(cutoff, str) and cutoff in cut.columns else [key]


def _rollup_aggs(cutoff: F.Column) -> list:
    non_cancel = F.col("is_cancel") == 0
    discounted = (F.col("plan_list_price") - F.col("actual_amount_paid")) > 0
    window_start = F.add_months(cutoff, -6)
    in_window = (F.col("transaction_date") >= window_start) & (F.col("transaction_date") <= cutoff)
    return [
        F.count(F.lit(1)).alias("n_transactions_total"),
        F.countDistinct("payment_method_id").alias("n_payment_methods"),
        F.countDistinct("payment_plan_days").alias("n_plan_days"),
        F.sum("actual_amount_paid").cast("bigint").alias("total_amount_paid"),
        F.sum("is_cancel").cast("bigint").alias("n_cancellations"),
        F.max(F.when(F.col("is_cancel") == 1, 1).otherwise(0)).cast("int").alias("ever_canceled"),
        F.count_if(discounted).alias("n_discounted_tx"),
        F.max("transaction_date").alias("_last_tx"),
        F.avg(F.when(non_cancel, F.col("is_auto_renew"))).alias("_auto_renew_mean"),
        # Latest non-cancel plan: the greatest (date, expiry, auto-renew, plan days),
        # so a same-day tie is broken by the later expiry.
        F.max(F.when(non_cancel, F.struct(
            "transaction_date", "membership_expire_date", "is_auto_renew", "payment_plan_days",
        ))).alias("_latest"),
        F.count_if(non_cancel & in_window).alias("_n_recent"),
    ]


def _finish_rollup(agg: DataFrame, cutoff: F.Column) -> DataFrame:
    n_recent = F.col("_n_recent")
    return agg.withColumns({
        "pct_discounted": F.col("n_discounted_tx").cast("double") / F.col("n_transactions_total").cast("double"),
        "days_since_last_tx": F.datediff(cutoff, F.col("_last_tx")),
        "auto_renew_pct": F.coalesce(F.col("_auto_renew_mean"), F.lit(0.0)),
        "auto_renew_current": F.col("_latest.is_auto_renew"),
        "most_recent_plan_days": F.col("_latest.payment_plan_days"),
        "n_transactions_6m": F.when(n_recent == 0, F.lit(-1).cast("bigint")).otherwise(n_recent),
        "no_recent_tx_flag": F.when(n_recent == 0, 1).otherwise(0),
        "auto_renew_delta": F.col("_latest.is_auto_renew").cast("double") - F.col("_auto_renew_mean"),
    })


def transaction_rollup(cut: DataFrame, cutoff: str | _dt.date) -> DataFrame:
    """Per-user counts, amounts, cancellations, discounts, recency and auto-renew share."""
    c = cutoff_column(cutoff, cut.columns)
    keys = _keys(cut, cutoff)
    agg = cut.groupBy(*keys).agg(*_rollup_aggs(c))
    return _finish_rollup(agg, c).select(*keys, *ROLLUP_COLUMNS)


def latest_plan(cut: DataFrame) -> DataFrame:
    """Plan length and auto-renew setting of each user's latest non-cancel payment;
    NULL for users with only cancellations."""
    non_cancel = F.col("is_cancel") == 0
    latest = F.max(F.when(non_cancel, F.struct(
        "transaction_date", "membership_expire_date", "is_auto_renew", "payment_plan_days",
    ))).alias("_latest")
    return cut.groupBy("msno").agg(latest).select(
        "msno",
        F.col("_latest.is_auto_renew").alias("auto_renew_current"),
        F.col("_latest.payment_plan_days").alias("most_recent_plan_days"),
    )


def recent_transactions(cut: DataFrame, cutoff: str | _dt.date) -> DataFrame:
    """Non-cancel payments in the six calendar months up to the cutoff; -1 and a flag when none."""
    c = cutoff_column(cutoff, cut.columns)
    keys = _keys(cut, cutoff)
    in_window = (
        (F.col("is_cancel") == 0)
        & (F.col("transaction_date") >= F.add_months(c, -6))
        & (F.col("transaction_date") <= c)
    )
    n = F.col("_n")
    return cut.groupBy(*keys).agg(F.count_if(in_window).alias("_n")).select(
        *keys,
        F.when(n == 0, F.lit(-1).cast("bigint")).otherwise(n).alias("n_transactions_6m"),
        F.when(n == 0, 1).otherwise(0).alias("no_recent_tx_flag"),
    )


def interval_events(intervals: DataFrame, keys: tuple[str, ...] = ("msno",), start: str = "start", end: str = "end") -> DataFrame:
    """How many half-open ``[start, end)`` intervals open, less those that close, per key and ``day``.

    Events are summed per (key, day), so a sweep over the days of a key sees at most one row per
    distinct date, however many intervals a hot key has. An interval whose end is on or before its
    start covers nothing and is left out.
    """
    return (
        intervals.where(F.col(end) > F.col(start)).select(
            *keys,
            F.explode(F.array(
                F.struct(F.col(start).alias("day"), F.lit(1).alias("delta")),
                F.struct(F.col(end).alias("day"), F.lit(-1).alias("delta")),
            )).alias("e"),
        )
        .groupBy(*keys, F.col("e.day").alias("day"))
        .agg(F.sum("e.delta").alias("delta"))
    )


def merge_intervals(intervals: DataFrame, keys: tuple[str, ...] = ("msno",)) -> DataFrame:
    """The unbroken ``[start, end)`` runs that the date intervals of each key cover.

    Overlapping, nested and touching intervals become one run. Merging runs again, with each
    other or with more intervals, gives what merging all intervals at once gives.
    """
    days = Window.partitionBy(*keys).orderBy("day")
    swept = interval_events(intervals, keys).withColumn(
        "open", F.sum("delta").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # A run begins where nothing was open before, and ends where nothing is open any more.
    edges = swept.where((F.col("open") == F.col("delta")) | (F.col("open") == 0))
    return edges.select(*keys, F.col("day").alias("start"), F.lead("day").over(days).alias("end"), "open").where(
        F.col("open") > 0).drop("open")


def covered_days(intervals: DataFrame, keys: tuple[str, ...] = ("msno",), start: str = "start", end: str = "end") -> DataFrame:
    """Number of distinct days covered by half-open ``[start, end)`` date intervals, per key.

    Overlapping, nested and touching intervals merge; an interval whose end is on
    or before its start covers nothing. Keys with no covering interval get no row.
    """
    keys = list(keys)
    events = interval_events(intervals, keys, start, end)
    w = Window.partitionBy(*keys).orderBy("day")
    swept = events.select(
        *keys, "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("open"),
        F.lead("day").over(w).alias("next_day"),
    )
    return swept.groupBy(*keys).agg(
        F.sum(F.when(F.col("open") > 0, F.datediff("next_day", "day")).otherwise(0)).cast("bigint").alias("total_membership_days")
    )


def _intervals_of(cut: DataFrame, keys: list[str]) -> DataFrame:
    return cut.select(*keys, F.col("transaction_date").alias("start"), F.col("membership_expire_date").alias("end"))


def membership_tenure(cut: DataFrame, intervals: DataFrame | None = None) -> DataFrame:
    """Days covered by at least one ``[transaction_date, membership_expire_date)``
    interval of the user, cancellations included (they never shorten coverage).

    ``intervals`` (see :func:`membership_intervals`) may supply the same intervals
    straight from the extracts; by default they are taken from ``cut``."""
    users = cut.select("msno").distinct()
    days = covered_days(intervals if intervals is not None else _intervals_of(cut, ["msno"]))
    return users.join(days, "msno", "left").select(
        "msno", F.coalesce("total_membership_days", F.lit(0).cast("bigint")).alias("total_membership_days"),
    )


def transaction_features(cut: DataFrame, cutoff: str | _dt.date, intervals: DataFrame | None = None) -> DataFrame:
    """The sixteen per-user payment features as of ``cutoff``.

    ``cutoff`` is a date, or the name of a DATE column holding one as-of date per
    row; then the key is (cutoff, msno) and each row must be dated on or before
    its own cutoff, so several as-of dates are computed in one pass.
    ``intervals`` optionally supplies the membership intervals (with the same keys)
    from :func:`membership_intervals`.

    The rollup, latest plan and recent-window count are one fused aggregation
    over ``msno``; tenure is a sweep over pre-aggregated interval events. The two
    per-user results are joined on the key they are both partitioned by.
    """
    c = cutoff_column(cutoff, cut.columns)
    keys = _keys(cut, cutoff)
    agg = _finish_rollup(cut.groupBy(*keys).agg(*_rollup_aggs(c)), c)
    days = covered_days(intervals if intervals is not None else _intervals_of(cut, keys), keys=tuple(keys))
    joined = agg.join(days, keys, "left").withColumn(
        "total_membership_days", F.coalesce("total_membership_days", F.lit(0).cast("bigint"))
    )
    return joined.select(*keys, *FEATURE_COLUMNS)
