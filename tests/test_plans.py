"""Physical-plan checks: user-level jobs stay in the JVM, never funnel user rows
through a single partition, and push their date cuts into the Parquet scans."""

import os

import pytest

from retentio.operators import activity, transactions
from retentio.operators.sampling import stratified_split
from retentio.plans import features, inputs

CUTOFF = "2017-02-28"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _jobs(spark, data_dir):
    cut = inputs.cut_transactions(spark, data_dir)
    logs = inputs.raw(spark, data_dir, "user_logs").unionByName(inputs.raw(spark, data_dir, "user_logs_v2"))
    matrix = features.feature_matrix(spark, data_dir)
    return {
        "transaction_features": transactions.transaction_features(
            cut, CUTOFF, intervals=inputs.payment_intervals(spark, data_dir)),
        "activity_features": activity.activity_features(activity.clean_logs(logs, CUTOFF), CUTOFF),
        "feature_matrix": matrix,
        "cohort_scores": inputs.cohort_scores(spark, data_dir),
        "stratified_split": stratified_split(matrix.select("msno", "is_churn")),
    }


def test_user_level_jobs_run_without_python(spark, data_dir):
    for name, df in _jobs(spark, data_dir).items():
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, (name, node)


def test_user_level_jobs_never_use_a_single_partition(spark, data_dir):
    for name, df in _jobs(spark, data_dir).items():
        assert "SinglePartition" not in _plan(df), name


def test_date_cuts_reach_the_scans(spark, data_dir):
    jobs = _jobs(spark, data_dir)
    assert "(transaction_date" in _plan(jobs["transaction_features"]).split("PushedFilters")[1][:200]
    act = _plan(jobs["activity_features"])
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date,20170228)]" in act
    assert "num_unq" not in act.split("ReadSchema")[1][:300]  # unused column pruned
