"""Membership jobs: a stored table of membership periods and the monthly subscriber balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators.movements import subscriber_movements as movements
from retentio.operators.transactions import membership_intervals, merge_intervals
from retentio.plans.inputs import PAYMENTS_CTE, all_transactions, delivery, payment_intervals, raw, state_root
from retentio.sources.sinks import latest_version, new_version

#: Each version of the stored table holds the periods and the list of the extracts in them. The
#: list is written last and so marks the version as complete.
COMPLETE = "extracts/_SUCCESS"
EXTRACTS = "extract string, source string"


def extracts_in_periods(spark: SparkSession, root: str) -> dict[str, str]:
    """The extracts that the stored periods cover, each with the delivery that was read."""
    current = latest_version(spark, root, COMPLETE)
    # One row per extract.
    rows = spark.read.schema(EXTRACTS).parquet(f"{current}/extracts").collect() if current else []
    return {row["extract"]: row["source"] for row in rows}


def add_to_periods(spark: SparkSession, root: str, extract: str, source: str, payments: DataFrame, anew: bool = False) -> None:
    """Merge the memberships of one payment extract into the periods stored at ``root``.

    Only the extract and the stored periods are read; with ``anew`` the stored ones are left out.
    Order and repetition of extracts change nothing, and a stop at any point leaves the last
    complete version in force.
    """
    previous = None if anew else latest_version(spark, root, COMPLETE)
    known = extracts_in_periods(spark, root) if previous else {}
    version = new_version(root)
    parts = membership_intervals(payments)
    if previous:
        parts = parts.unionByName(spark.read.parquet(f"{previous}/periods"))
    merge_intervals(parts).write.parquet(f"{version}/periods")
    spark.createDataFrame(list((known | {extract: source}).items()), EXTRACTS).write.parquet(f"{version}/extracts")


def stored_periods(spark: SparkSession, root: str) -> DataFrame:
    """The stored periods with their first and last covered day and length in days."""
    return spark.read.parquet(f"{latest_version(spark, root, COMPLETE)}/periods").select(
        "msno", F.col("start").alias("first_day"), F.date_sub("end", 1).alias("last_day"),
        F.datediff("end", "start").cast("bigint").alias("n_days"))


def membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's unbroken membership periods, kept current as payment extracts arrive.

    An extract that the stored table holds already is not read again. What a changed extract used to
    contribute cannot be taken out of merged periods, so a change starts a new table from all extracts.
    """
    sources = {name: delivery(spark, data_dir, name) for name in ("transactions_v1", "transactions_v2")}
    root = state_root(spark, "membership_periods", data_dir)
    known = extracts_in_periods(spark, root)
    if any(known.get(name, source) != source for name, source in sources.items()):
        known = {}
    for name, source in sources.items():
        if name not in known:
            add_to_periods(spark, root, name, source, raw(spark, data_dir, name), anew=not known)
            known[name] = source
    return stored_periods(spark, root)


def subscriber_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who joined, came back and left in each month, and what was paid, over the whole history."""
    return movements(payment_intervals(spark, data_dir, cutoff=None), all_transactions(spark, data_dir))


# Reference SQL (DuckDB) for these jobs: it lists every covered day instead of merging intervals.

COVERED_DAYS_CTE = PAYMENTS_CTE + """,
days AS (
    SELECT DISTINCT msno, CAST(unnest(generate_series(CAST(transaction_date AS TIMESTAMP),
                                                      CAST(membership_expire_date AS TIMESTAMP) - INTERVAL 1 DAY,
                                                      INTERVAL 1 DAY)) AS DATE) AS day
    FROM tx_parsed WHERE membership_expire_date > transaction_date
)"""

MEMBERSHIP_PERIODS_SQL = "WITH " + COVERED_DAYS_CTE + """
SELECT msno, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days
FROM (SELECT msno, day, day - CAST(row_number() OVER (PARTITION BY msno ORDER BY day) AS INTEGER) AS run FROM days)
GROUP BY msno, run"""

SUBSCRIBER_MOVEMENTS_SQL = "WITH " + COVERED_DAYS_CTE + """,
active AS (SELECT DISTINCT msno, CAST(date_trunc('month', day) AS DATE) AS month FROM days),
placed AS (
    SELECT msno, month, lag(month) OVER w AS earlier, lead(month) OVER w AS later
    FROM active WINDOW w AS (PARTITION BY msno ORDER BY month)
),
calendar AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(transaction_date)), date_trunc('month', max(transaction_date)),
                                       INTERVAL 1 MONTH)) AS DATE) AS month
    FROM tx_parsed
),
joined AS (
    SELECT month, count(*) AS n_active, count(*) FILTER (WHERE earlier IS NULL) AS n_new,
           count(*) FILTER (WHERE earlier < month - INTERVAL 1 MONTH) AS n_returned
    FROM placed GROUP BY month
),
lost AS (
    SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS n_lost
    FROM placed WHERE later IS NULL OR later > month + INTERVAL 1 MONTH GROUP BY ALL
),
paid AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, CAST(sum(actual_amount_paid) AS BIGINT) AS revenue_ntd
    FROM tx_parsed WHERE is_cancel = 0 GROUP BY ALL
)
SELECT month, coalesce(n_active, 0) AS n_active, coalesce(n_new, 0) AS n_new, coalesce(n_returned, 0) AS n_returned,
       coalesce(n_lost, 0) AS n_lost, coalesce(revenue_ntd, 0) AS revenue_ntd
FROM calendar LEFT JOIN joined USING (month) LEFT JOIN lost USING (month) LEFT JOIN paid USING (month)"""
