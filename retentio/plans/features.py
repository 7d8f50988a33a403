"""Feature jobs: ingest, listening rollups, member features, coverage and the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio import DEFAULT_CUTOFF
from retentio.functions.dates import as_date
from retentio.operators import activity, asof, matrix, members, quality, transactions
from retentio.plans import deliveries
from retentio.plans.inputs import (
    ACTIVITY_FEATURES_CTE, LOGS_CTE, MATRIX_CTE, MEMBER_FEATURES_CTE, PAYMENTS_CTE, cut_transactions,
    TRANSACTION_FEATURES_CTE, delivery, log_extract, payment_intervals, raw, state_root, store,
)
from retentio.sources.schemas import SUBSCRIBER_TABLES
from retentio.sources.sinks import latest_version, read_table, store_table

#: As-of dates of the point-in-time feature history.
HISTORY_CUTOFFS = ("2016-08-31", "2016-11-30", "2017-02-28")


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "user_logs").unionByName(raw(spark, data_dir, "user_logs_v2"))


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six subscriber tables with declared schemas and store each unchanged.

    All schemas are checked before anything is stored. Returns per table the rows
    read, rows with a NULL key and distinct non-NULL keys, counted on the stored copy.
    """
    tables = {name: raw(spark, data_dir, name) for name in SUBSCRIBER_TABLES}
    stats = None
    for name, df in tables.items():
        stored = store(spark, data_dir, df, f"raw/{name}")
        row = stored.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("msno").isNull()).alias("null_key_rows"),
            F.countDistinct("msno").alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"), "row_count", "null_key_rows", "distinct_keys")
        stats = row if stats is None else stats.unionByName(row)
    return stats


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean demographic features per member, stored as ``member_features``."""
    return store(spark, data_dir, members.member_features(raw(spark, data_dir, "members")), "member_features")


def activity_feature_table(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Listening features from both log extracts up to ``cutoff`` (not stored)."""
    return activity.activity_features(activity.clean_logs(_logs(spark, data_dir), cutoff), cutoff)


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user listening features as of the cutoff, stored as ``activity_features``."""
    return store(spark, data_dir, activity_feature_table(spark, data_dir), "activity_features")


def rollup_activity_batches(spark: SparkSession, data_dir: str,
                            batches: tuple[str, ...] = ("user_logs", "user_logs_v2")) -> DataFrame:
    """Roll up each log extract per user into a stored partial.

    A batch whose partial was completely written is skipped; a partial left
    incomplete by a stop is built anew, so a restart resumes where it stopped. An
    extract that is delivered again under its old name is rolled up again.
    """
    root = state_root(spark, "activity_partials", data_dir)
    parts = None
    for batch in batches:
        path = f"{root}/{batch}-{delivery(spark, data_dir, batch)}"
        if latest_version(spark, path) is None:
            store_table(activity.rollup(activity.clean_logs(log_extract(spark, data_dir, batch))), path)
        part = read_table(spark, path).select(F.lit(batch).alias("batch"), "msno", *activity.ROLLUP_COLUMNS)
        parts = part if parts is None else parts.unionByName(part)
    return parts


def combined_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rollup row per user merged from the per-batch partials, with rates."""
    partials = rollup_activity_batches(spark, data_dir)
    return activity.with_rates(activity.merge_rollups(partials))


def combine_activity_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the per-batch partials into one row per user, stored as ``activity_rollup``."""
    return store(spark, data_dir, combined_activity(spark, data_dir), "activity_rollup")


def upsert_activity_rollup(spark: SparkSession, data_dir: str, base: str = "user_logs",
                           batch: str = "user_logs_v2") -> DataFrame:
    """Merge a new log batch into the stored per-user rollup.

    Known users' sums grow by the batch's sums and their date range widens; new users are
    inserted; others are unchanged. A batch that was merged before is skipped, unless its table
    was delivered again since: then it replaces what it had contributed. A stop at any moment
    loses nothing. Any table with the columns of a listening log can be a batch.
    """
    root = state_root(spark, "activity_rollup_store", data_dir)
    for name in (base, batch):
        source = delivery(spark, data_dir, name)
        if deliveries.known_extracts(spark, root).get(name, (None,))[0] != source:
            logs = log_extract(spark, data_dir, name).withColumn("extract", F.lit(name))
            deliveries.merge_deliveries(spark, root, logs, {name: source})
    return deliveries.stored_rollup(spark, root)


def check_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled users found in members, in payments up to the cutoff, in logs (any
    date), in all three and in none, with percentages of all labelled users."""
    presence = quality.source_presence(
        raw(spark, data_dir, "churn_labels"), raw(spark, data_dir, "members"),
        cut_transactions(spark, data_dir), _logs(spark, data_dir),
    )
    return quality.coverage_report(presence)


def flagged_matrix(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, users: DataFrame | None = None) -> DataFrame:
    """Labels joined to the three feature tables with missing-source flags, before
    any user is dropped or any value filled. ``users`` (``msno``, ``is_churn``) takes the
    place of the labelled users."""
    return matrix.assemble(
        raw(spark, data_dir, "churn_labels") if users is None else users,
        transactions.transaction_features(cut_transactions(spark, data_dir, cutoff), cutoff,
                                          intervals=payment_intervals(spark, data_dir, cutoff)),
        members.member_features(raw(spark, data_dir, "members")),
        activity_feature_table(spark, data_dir, cutoff),
    )


def unfilled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix after unobserved users are dropped, NULLs still in place."""
    return matrix.drop_unobserved(flagged_matrix(spark, data_dir))


def filled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix after the -1 fill and before the seconds cap (not stored)."""
    return matrix.fill_missing(unfilled_matrix(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final 34-column matrix (not stored)."""
    return matrix.cap_seconds(filled_matrix(spark, data_dir))


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and store the feature matrix.

    The filled matrix is stored once as ``feature_matrix_filled``; validation
    and the final cap both read that copy. The validation report is stored as
    ``feature_validation`` and the capped matrix as ``feature_matrix``.
    """
    filled = store(spark, data_dir, filled_matrix(spark, data_dir), "feature_matrix_filled")
    store(spark, data_dir, quality.validate(filled, list(matrix.MATRIX_COLUMNS)), "feature_validation")
    return store(spark, data_dir, matrix.cap_seconds(filled), "feature_matrix")


def missingness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-source flags and the paying-but-silent flag for every labelled user."""
    return flagged_matrix(spark, data_dir).select("msno", *matrix.FLAG_COLUMNS)


def drop_unobserved_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled users found in none of the three sources, with their label."""
    flagged = flagged_matrix(spark, data_dir)
    return flagged.where(quality.unobserved(flagged)).select("msno", "is_churn")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill value and number of NULLs replaced, per imputable column."""
    unfilled = store(spark, data_dir, unfilled_matrix(spark, data_dir), "feature_matrix_unfilled")
    return quality.median_fill_values(unfilled, list(matrix.IMPUTABLE_COLUMNS))


def fill_by_missingness_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix with each gap filled by the median of the users who lack the same
    source, stored as ``feature_matrix_group_filled``. Where no such user has a value, as for
    payments of users without any, the fill is -1."""
    unfilled = unfilled_matrix(spark, data_dir)
    filled = store(spark, data_dir, unfilled.withColumns({c: F.col(c).cast("double") for c in matrix.IMPUTABLE_COLUMNS}),
                   "feature_matrix_with_gaps")
    for flag, columns in matrix.GAP_GROUPS.items():
        filled = matrix.impute(filled, "group_median", columns, (flag,))
    return store(spark, data_dir, matrix.fill_missing(filled).select(*matrix.MATRIX_COLUMNS), "feature_matrix_group_filled")


def validate_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and no-NULL verdicts on the filled matrix."""
    return quality.validate(filled_matrix(spark, data_dir), list(matrix.MATRIX_COLUMNS))


def coverage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and churn rate per combination of the three missing-source flags."""
    return flagged_matrix(spark, data_dir).groupBy(
        "has_no_transactions", "has_no_demographics", "has_no_logs"
    ).agg(F.count(F.lit(1)).alias("n_users"), F.avg("is_churn").alias("churn_rate"))


def clustering_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users clustered by behaviour, and users held out because they have no payments."""
    return feature_matrix(spark, data_dir).select(
        "msno", F.when(F.col("has_no_transactions") == 1, "held_out").otherwise("clustered").alias("population")
    )


def point_in_time_features(spark: SparkSession, data_dir: str, cutoffs=HISTORY_CUTOFFS) -> DataFrame:
    """Key payment and listening features rebuilt at several past cutoffs, all in one pass;
    each cutoff sees only rows dated up to it."""
    dates = [as_date(c) for c in cutoffs]
    tx_feats = asof.transaction_features(cut_transactions(spark, data_dir, max(dates)), dates)
    act = asof.activity_features(activity.clean_logs(_logs(spark, data_dir), max(dates)), dates)
    return tx_feats.select(
        "cutoff", "msno", "n_transactions_total", "total_amount_paid", "days_since_last_tx",
        "auto_renew_current", "n_transactions_6m", "total_membership_days",
    ).join(act.select(
        "cutoff", "msno", "total_days", "total_plays", "avg_secs_per_day", "days_since_last_active",
        "no_recent_log_flag",
    ), ["cutoff", "msno"], "full")


# Reference SQL (DuckDB) for the feature jobs; see retentio.plans.inputs.

MEMBER_FEATURES_SQL = "WITH " + MEMBER_FEATURES_CTE + "\nSELECT * FROM member_feats"

ACTIVITY_FEATURES_SQL = "WITH " + ACTIVITY_FEATURES_CTE + "\nSELECT * FROM act_features"

_ROLLUP_COLUMNS_SQL = """count(*) AS total_days, coalesce(sum(secs), 0.0) AS total_secs,
           CAST(sum(plays) AS BIGINT) AS total_plays, CAST(sum(num_unq) AS BIGINT) AS total_unique_songs,
           CAST(sum(num_100) AS BIGINT) AS num_100_sum, CAST(sum(num_25) AS BIGINT) AS num_25_sum,
           min(d) AS first_active_date, max(d) AS last_active_date"""

ROLLUP_ACTIVITY_BATCHES_SQL = "WITH " + LOGS_CTE.replace(
    "SELECT * FROM user_logs UNION ALL SELECT * FROM user_logs_v2",
    "SELECT 'user_logs' AS batch, * FROM user_logs UNION ALL SELECT 'user_logs_v2', * FROM user_logs_v2",
).replace("SELECT msno, CAST(strptime", "SELECT batch, msno, CAST(strptime") + """
SELECT batch, msno, """ + _ROLLUP_COLUMNS_SQL + """
FROM logs_clean GROUP BY batch, msno"""

COMBINE_ACTIVITY_ROLLUPS_SQL = "WITH " + LOGS_CTE + """,
r AS (SELECT msno, """ + _ROLLUP_COLUMNS_SQL + """ FROM logs_clean GROUP BY msno)
SELECT *, CASE WHEN total_days = 0 THEN 0.0 ELSE total_secs / total_days END AS avg_secs_per_day,
       CASE WHEN total_days = 0 THEN 0.0 ELSE total_plays / total_days END AS avg_plays_per_day,
       CASE WHEN total_plays = 0 THEN 0.0 ELSE num_100_sum / total_plays END AS completion_rate,
       CASE WHEN total_plays = 0 THEN 0.0 ELSE num_25_sum / total_plays END AS skip_rate
FROM r"""

UPSERT_ACTIVITY_ROLLUP_SQL = COMBINE_ACTIVITY_ROLLUPS_SQL

CHECK_SOURCE_COVERAGE_SQL = "WITH " + PAYMENTS_CTE + """,
lab AS (SELECT DISTINCT msno FROM churn_labels),
flags AS (
    SELECT l.msno,
           l.msno IN (SELECT msno FROM members) AS m,
           l.msno IN (SELECT msno FROM tx_cut) AS t,
           l.msno IN (SELECT msno FROM user_logs UNION SELECT msno FROM user_logs_v2) AS g
    FROM lab l
),
counts AS (
    SELECT 'members' AS source, count(*) FILTER (WHERE m) AS n_users FROM flags
    UNION ALL SELECT 'transactions', count(*) FILTER (WHERE t) FROM flags
    UNION ALL SELECT 'user_logs', count(*) FILTER (WHERE g) FROM flags
    UNION ALL SELECT 'all_three', count(*) FILTER (WHERE m AND t AND g) FROM flags
    UNION ALL SELECT 'none', count(*) FILTER (WHERE NOT m AND NOT t AND NOT g) FROM flags
)
SELECT source, n_users, round_even(100.0 * n_users / (SELECT count(*) FROM lab), 1) AS pct FROM counts"""

_FILLED_COLUMNS = ", ".join(
    f"coalesce({c}, -1) AS {c}" for c in matrix.FEATURE_COLUMNS
)

FILLED_MATRIX_CTE = MATRIX_CTE + """,
filled AS (SELECT msno, is_churn, """ + _FILLED_COLUMNS + """ FROM unfilled)"""

BUILD_FEATURE_MATRIX_SQL = "WITH " + FILLED_MATRIX_CTE + """
SELECT * REPLACE (least(avg_secs_per_day, 86400.0) AS avg_secs_per_day) FROM filled"""

MISSINGNESS_FLAGS_SQL = "WITH " + MATRIX_CTE + """
SELECT msno, has_no_transactions, has_no_demographics, has_no_logs, inactive_payer FROM flagged"""

DROP_UNOBSERVED_USERS_SQL = "WITH " + MATRIX_CTE + """
SELECT msno, is_churn FROM flagged
WHERE has_no_transactions = 1 AND has_no_demographics = 1 AND has_no_logs = 1"""

MEDIAN_IMPUTE_SQL = "WITH " + MATRIX_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, median(CAST({c} AS DOUBLE)) AS median, count(*) FILTER (WHERE {c} IS NULL) AS n_filled FROM unfilled"
    for c in matrix.IMPUTABLE_COLUMNS
)

_GROUP_FILLED = {
    c: f"coalesce(CAST({c} AS DOUBLE), median(CAST({c} AS DOUBLE)) OVER (PARTITION BY {flag}), -1)"
    for flag, columns in matrix.GAP_GROUPS.items() for c in columns
}

FILL_BY_MISSINGNESS_GROUP_SQL = "WITH " + MATRIX_CTE + "\nSELECT msno, is_churn, " + ", ".join(
    f"{_GROUP_FILLED.get(c, f'coalesce({c}, -1)')} AS {c}" for c in matrix.FEATURE_COLUMNS) + " FROM unfilled"

VALIDATE_FEATURE_MATRIX_SQL = "WITH " + FILLED_MATRIX_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS rule, CAST({lo} AS DOUBLE) AS min_allowed, CAST({hi} AS DOUBLE) AS max_allowed, "
    f"CAST(min({c}) AS DOUBLE) AS observed_min, CAST(max({c}) AS DOUBLE) AS observed_max, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"(count({c}) > 0 AND min({c}) >= {lo} AND max({c}) <= {hi}) AS passed FROM filled"
    for c, lo, hi in quality.VALIDATION_RANGES
) + "\nUNION ALL\nSELECT 'no_nulls', NULL, NULL, NULL, NULL, n, n = 0 FROM (SELECT " + " + ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)" for c in matrix.MATRIX_COLUMNS
) + " AS n FROM filled)"

COVERAGE_GROUPS_SQL = "WITH " + MATRIX_CTE + """
SELECT has_no_transactions, has_no_demographics, has_no_logs, count(*) AS n_users, avg(is_churn) AS churn_rate
FROM flagged GROUP BY ALL"""

CLUSTERING_POPULATION_SQL = "WITH " + MATRIX_CTE + """
SELECT msno, CASE WHEN has_no_transactions = 1 THEN 'held_out' ELSE 'clustered' END AS population FROM unfilled"""

INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE msno IS NULL) AS null_key_rows, "
    f"count(DISTINCT msno) AS distinct_keys FROM {t}"
    for t in SUBSCRIBER_TABLES
)


def _as_of(sql: str, cutoff: str) -> str:
    """A feature statement rewritten for another as-of date and its six-month window."""
    return sql.replace("DATE '2016-08-28'", f"CAST(DATE '{cutoff}' - INTERVAL 6 MONTH AS DATE)").replace(
        "DATE '2017-02-28'", f"DATE '{cutoff}'")


POINT_IN_TIME_FEATURES_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (WITH " + _as_of(TRANSACTION_FEATURES_CTE + "," + ACTIVITY_FEATURES_CTE, c) + f"""
SELECT DATE '{c}' AS cutoff, coalesce(t.msno, a.msno) AS msno, t.n_transactions_total, t.total_amount_paid,
       t.days_since_last_tx, t.auto_renew_current, t.n_transactions_6m, t.total_membership_days,
       a.total_days, a.total_plays, a.avg_secs_per_day, a.days_since_last_active, a.no_recent_log_flag
FROM tx_features t FULL OUTER JOIN act_features a ON a.msno = t.msno)"""
    for c in HISTORY_CUTOFFS
)
