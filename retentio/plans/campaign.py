"""Campaign jobs: return of retention campaigns per segment and per scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import reports, value
from retentio.plans.inputs import COHORT_CTE, EXPECTED_MONTHS_SQL, SUMMARY_CTE, cohort_scores, raw, store
from retentio.plans.segments import fitted_segments
from retentio.plans.value import segment_summary


def campaign_roi_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in NTD of contacting flagged users, per segment, ranked by net return."""
    return reports.campaign_roi(segment_summary(spark, data_dir))


def _scenario_roi(spark: SparkSession, data_dir: str, summary: DataFrame) -> DataFrame:
    return reports.roi_scenarios(summary, raw(spark, data_dir, "campaign_scenarios"))


def roi_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in USD for every segment under every scenario of the parameter grid."""
    return _scenario_roi(spark, data_dir, segment_summary(spark, data_dir))


def campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-scenario totals over segments with the overall multiple and break-even verdicts."""
    summary = segment_summary(spark, data_dir)
    return reports.campaign_totals(_scenario_roi(spark, data_dir, summary), summary)


def rank_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments ranked by churn rate, mean value, net return and return multiple."""
    summary = segment_summary(spark, data_dir)
    return reports.rank_segments(reports.campaign_roi(summary), summary)


def roi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display table of the default scenario (15% reach, 30% response, $3) per segment."""
    summary = segment_summary(spark, data_dir)
    scenarios = raw(spark, data_dir, "campaign_scenarios")
    return reports.roi_report(reports.roi_scenarios(summary, scenarios), scenarios, summary)


def retention_cohort_roi(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Which renewal cohort repays a retention campaign.

    From raw payments and labels: merge and dedupe the extracts, cut at the
    feature date, put each labelled user in a renewal cohort scored by the
    cohort's churn rate, flag users at ``threshold``, value them with the LTV
    model and compute the campaign return per cohort.
    """
    ltv = store(spark, data_dir, value.project_ltv(cohort_scores(spark, data_dir, threshold=threshold, dedupe=True)),
                "retention_cohort_ltv")
    summary = reports.summarize_by_segment(ltv)
    roi = reports.campaign_roi(summary)
    return roi.join(summary.select("segment", "segment_name", "n_users", "actual_churn_rate"),
                    ["segment"]).select(
        "segment", roi["segment_name"], "n_users", F.col("actual_churn_rate").alias("churn_rate"),
        "n_flagged", "avg_ltv_12m", "n_contacted", "n_saved", "revenue_saved_ntd", "cost_ntd",
        "net_roi_ntd", "roi_multiple",
    )


def churn_by_fitted_segment(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Churn rate and campaign return per fitted behavioural segment, to compare with the
    renewal cohorts. Every user scores the churn rate of their segment, so one row per segment
    is valued instead of one per user."""
    rates = fitted_segments(spark, data_dir).groupBy("segment", "segment_name").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("is_churn").alias("churn_rate"))
    flagged = F.when(F.col("churn_rate") >= threshold, F.col("n_users")).otherwise(0)
    summary = value.project_ltv(rates, prob_col="churn_rate").withColumn("n_flagged", flagged).withColumnRenamed(
        "ltv_12m", "avg_ltv_12m")
    return reports.campaign_roi(summary).drop("segment_name").join(
        rates, "segment").select(
        "segment", "segment_name", "n_users", "churn_rate", "n_flagged", "avg_ltv_12m", "n_contacted", "n_saved",
        "revenue_saved_ntd", "cost_ntd", "net_roi_ntd", "roi_multiple",
    )


# Reference SQL (DuckDB) for the campaign jobs; see retentio.plans.inputs.

_ROI_NTD = """
SELECT segment, segment_name, n_flagged, avg_ltv_12m, n_contacted, n_saved,
       n_saved * avg_ltv_12m AS revenue_saved_ntd, n_contacted * 100.0 AS cost_ntd,
       n_saved * avg_ltv_12m - n_contacted * 100.0 AS net_roi_ntd,
       CASE WHEN n_contacted = 0 THEN NULL ELSE round_even(n_saved * avg_ltv_12m / (n_contacted * 100.0), 2) END AS roi_multiple
FROM (
    SELECT *, CAST(floor(n_contacted * CAST(0.30 AS DOUBLE)) AS BIGINT) AS n_saved
    FROM (SELECT *, CAST(floor(n_flagged * CAST(0.15 AS DOUBLE)) AS BIGINT) AS n_contacted FROM summary)
)"""

CAMPAIGN_ROI_BY_SEGMENT_SQL = "WITH " + SUMMARY_CTE + """,
roi AS (""" + _ROI_NTD + """)
SELECT *, CAST(row_number() OVER (ORDER BY net_roi_ntd DESC, segment) AS INTEGER) AS roi_rank FROM roi"""

_SCENARIOS = """,
scen AS (
    SELECT g.scenario_id, s.segment, s.n_flagged, c.n_contacted, c.n_saved, s.avg_ltv_12m, g.cost_usd
    FROM campaign_scenarios g CROSS JOIN summary s,
    LATERAL (SELECT CAST(floor(s.n_flagged * (g.reach_pct / 100.0)) AS BIGINT) AS n_contacted) c0,
    LATERAL (SELECT c0.n_contacted, CAST(floor(c0.n_contacted * (g.response_pct / 100.0)) AS BIGINT) AS n_saved) c
),
scen_roi AS (
    SELECT scenario_id, segment, n_flagged, n_contacted, n_saved,
           round_even(n_saved * avg_ltv_12m / 30, 0) AS revenue_saved_usd,
           CAST(n_contacted * cost_usd AS DOUBLE) AS cost_usd_total
    FROM scen
),
roi_usd AS (
    SELECT scenario_id, segment, n_flagged, n_contacted, n_saved, revenue_saved_usd, cost_usd_total,
           revenue_saved_usd - cost_usd_total AS net_roi_usd,
           CASE WHEN cost_usd_total = 0 THEN 0.0 ELSE round_even(revenue_saved_usd / cost_usd_total, 2) END AS roi_multiple
    FROM scen_roi
)"""

ROI_SCENARIOS_SQL = "WITH " + SUMMARY_CTE + _SCENARIOS + """
SELECT scenario_id, segment, n_contacted, n_saved, revenue_saved_usd, cost_usd_total, net_roi_usd, roi_multiple
FROM roi_usd"""

CAMPAIGN_TOTALS_SQL = "WITH " + SUMMARY_CTE + _SCENARIOS + """
SELECT scenario_id, CAST(sum(n_flagged) AS BIGINT) AS n_flagged, CAST(sum(n_contacted) AS BIGINT) AS n_contacted,
       CAST(sum(n_saved) AS BIGINT) AS n_saved, sum(revenue_saved_usd) AS revenue_saved_usd,
       sum(cost_usd_total) AS cost_usd_total, sum(net_roi_usd) AS net_roi_usd,
       CASE WHEN sum(cost_usd_total) = 0 THEN 0.0 ELSE sum(revenue_saved_usd) / sum(cost_usd_total) END AS overall_multiple,
       (CASE WHEN sum(cost_usd_total) = 0 THEN 0.0 ELSE sum(revenue_saved_usd) / sum(cost_usd_total) END) >= 1 AS break_even,
       count(*) FILTER (WHERE roi_multiple >= 1) AS n_segments_break_even
FROM roi_usd GROUP BY scenario_id"""

RANK_SEGMENTS_SQL = "WITH " + SUMMARY_CTE + """,
roi AS (""" + _ROI_NTD + """),
metrics AS (
    SELECT 'actual_churn_rate' AS metric, s.segment, s.actual_churn_rate AS value FROM summary s
    UNION ALL SELECT 'avg_ltv_12m', s.segment, s.avg_ltv_12m FROM summary s
    UNION ALL SELECT 'net_roi_ntd', r.segment, r.net_roi_ntd FROM roi r
    UNION ALL SELECT 'roi_multiple', r.segment, r.roi_multiple FROM roi r
)
SELECT metric, segment, value,
       CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, segment) AS INTEGER) AS rank
FROM metrics"""

ROI_REPORT_SQL = "WITH " + SUMMARY_CTE + _SCENARIOS + """
SELECT r.segment, s.segment_name AS segment_label, s.n_flagged AS flagged, r.n_contacted AS contacted,
       r.n_saved AS retained, s.avg_ltv_12m_usd AS avg_ltv_usd,
       '$' || format('{:,}', CAST(round_even(r.revenue_saved_usd, 0) AS BIGINT)) AS revenue_saved,
       '$' || format('{:,}', CAST(round_even(r.cost_usd_total, 0) AS BIGINT)) AS cost,
       '$' || format('{:,}', CAST(round_even(r.net_roi_usd, 0) AS BIGINT)) AS net_roi,
       printf('%.1f', round_even(r.roi_multiple, 1)) || '×' AS multiple
FROM roi_usd r
JOIN campaign_scenarios g ON g.scenario_id = r.scenario_id AND g.reach_pct = 15 AND g.response_pct = 30 AND g.cost_usd = 3
JOIN summary s ON s.segment = r.segment"""

RETENTION_COHORT_ROI_SQL = "WITH " + COHORT_CTE.replace("WHEN prob_churn >= 0.30", "WHEN prob_churn >= 0.05") + """,
summary AS (
    SELECT segment, segment_name, count(*) AS n_users, avg(is_churn) AS churn_rate,
           CAST(sum(flagged_0_30) AS BIGINT) AS n_flagged,
           avg(149 * (""" + EXPECTED_MONTHS_SQL + """)) AS avg_ltv_12m
    FROM (SELECT *, least(greatest(prob_churn, 1e-6), 1 - 1e-6) AS p FROM scores)
    GROUP BY segment, segment_name
),
roi AS (""" + _ROI_NTD.replace("SELECT segment, segment_name, n_flagged,", "SELECT segment, segment_name, n_users, churn_rate, n_flagged,") + """)
SELECT * FROM roi"""
