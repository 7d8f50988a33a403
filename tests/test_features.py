import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retentio.operators import activity, members, quality
from retentio.operators.sampling import label_quotas, stratified_sample, stratified_split, uniform_sample
from retentio.sources.schemas import MEMBERS, USER_LOGS

CUTOFF = "2017-02-28"


def test_member_ages_and_genders(spark):
    # Made-up member rows covering the age and gender rules.
    rows = [(f"m{i}", 1, bd, g, 3, 20150101) for i, (bd, g) in enumerate(
        [(7, "male"), (8, "female"), (75, "Male"), (76, None), (None, " male"), (30, ""), (30, "unknown")])]
    rows.append(rows[1])  # an exported copy
    out = {r["msno"]: r for r in members.member_features(spark.createDataFrame(rows, MEMBERS)).collect()}
    assert len(out) == 7
    assert [out[f"m{i}"]["bd"] for i in range(5)] == [-2, 8, 75, -2, -2]
    assert [out[f"m{i}"]["gender"] for i in range(7)] == [1, 0, 2, 2, 2, 2, 2]


def _logs(spark, rows):
    return spark.createDataFrame(rows, USER_LOGS)


def test_seconds_clip_per_row_before_summing(spark):
    rows = [("u", 20170101, 1, 0, 0, 0, 1, 2, s) for s in (-5.0, 100.0, 90000.0, None)]
    r = activity.rollup(activity.clean_logs(_logs(spark, rows))).first()
    assert r["total_secs"] == 86500.0 and r["total_days"] == 4


def test_rates_are_ratios_of_merged_sums(spark):
    a = _logs(spark, [("u", 20170101, 0, 0, 0, 0, 1, 1, 100.0)])
    b = _logs(spark, [("u", 20170102 + i, 0, 0, 0, 0, 1, 1, 300.0) for i in range(3)])
    parts = activity.rollup(activity.clean_logs(a)).unionByName(activity.rollup(activity.clean_logs(b)))
    r = activity.with_rates(activity.merge_rollups(parts)).first()
    assert r["avg_secs_per_day"] == 250.0


def test_listening_recency_and_inactivity_edge(spark):
    rows = [("edge", 20160828, 0, 0, 0, 0, 0, 0, 10.0), ("early", 20160827, 0, 0, 0, 0, 0, 0, 10.0)]
    out = {r["msno"]: r for r in activity.activity_features(activity.clean_logs(_logs(spark, rows), CUTOFF), CUTOFF).collect()}
    e = out["edge"]
    assert (e["completion_rate"], e["skip_rate"], e["days_since_last_active"], e["no_recent_log_flag"]) == (0.0, 0.0, 184, 0)
    assert out["early"]["no_recent_log_flag"] == 1


log_rows = st.lists(st.tuples(
    st.sampled_from(["a", "b", "c"]), st.dates(dt.date(2016, 1, 1), dt.date(2017, 3, 31)),
    st.integers(0, 5), st.integers(0, 5), st.one_of(st.none(), st.floats(-1e5, 2e5, allow_nan=False))),
    min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(rows=log_rows, cut=st.integers(1, 29))
def test_partials_over_any_split_merge_to_the_direct_rollup(spark, rows, cut):
    raw = [(u, d.year * 10000 + d.month * 100 + d.day, n25, 0, 0, 0, n100, 1, s) for u, d, n25, n100, s in rows]
    split = min(cut, len(raw))
    whole = activity.with_rates(activity.rollup(activity.clean_logs(_logs(spark, raw))))
    parts = [activity.rollup(activity.clean_logs(_logs(spark, p))) for p in (raw[:split], raw[split:]) if p]
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    merged = activity.with_rates(activity.merge_rollups(merged))
    key = lambda r: r["msno"]
    for x, y in zip(sorted(whole.collect(), key=key), sorted(merged.select(*whole.columns).collect(), key=key)):
        for c in whole.columns:
            if isinstance(x[c], float):
                assert x[c] == pytest.approx(y[c], rel=1e-9, abs=1e-9)
            else:
                assert x[c] == y[c]


def test_coverage_counts_sources(spark):
    # Eight made-up labelled users, one per combination of the three sources.
    users = [f"u{i}" for i in range(8)]
    labels = spark.createDataFrame([(u, 0) for u in users], "msno string, is_churn int")
    pick = lambda bit: spark.createDataFrame([(u,) for i, u in enumerate(users) if i >> bit & 1] + [("unlabelled",)], "msno string")
    report = {r["source"]: (r["n_users"], r["pct"]) for r in quality.coverage_report(
        quality.source_presence(labels, pick(0), pick(1), pick(2))).collect()}
    assert report == {"members": (4, 50.0), "transactions": (4, 50.0), "user_logs": (4, 50.0),
                      "all_three": (1, 12.5), "none": (1, 12.5)}


def test_split_and_samples_are_exact_and_partition_independent(spark):
    rows = [(f"u{i:05d}", 1 if i % 7 == 0 else 0) for i in range(5000)]
    df = spark.createDataFrame(rows, "msno string, is_churn int")
    a = {r["msno"]: r["split"] for r in stratified_split(df).collect()}
    b = {r["msno"]: r["split"] for r in stratified_split(df.repartition(13)).collect()}
    assert a == b
    counts = {}
    for (u, y) in rows:
        counts[(a[u], y)] = counts.get((a[u], y), 0) + 1
    m1, m0 = sum(1 for _, y in rows if y == 1), sum(1 for _, y in rows if y == 0)
    assert counts[("train", 1)] == round(0.8 * m1) and counts[("train", 0)] == round(0.8 * m0)
    assert counts[("train", 0)] + counts[("validation", 0)] + counts[("test", 0)] == m0
    s1 = stratified_sample(df, 1234)
    s2 = stratified_sample(df.repartition(5), 1234)
    assert sorted(r["msno"] for r in s1.collect()) == sorted(r["msno"] for r in s2.collect())
    q = {r["is_churn"]: r["_quota"] for r in label_quotas(df, 1234).collect()}
    assert sum(q.values()) == 1234 and s1.count() == 1234
    assert s1.groupBy("is_churn").count().where(F.col("is_churn") == 1).first()["count"] == q[1]
    u1 = uniform_sample(df, 100)
    assert u1.distinct().count() == 100
    assert sorted(r["msno"] for r in u1.collect()) == sorted(r["msno"] for r in uniform_sample(df.repartition(7), 100).collect())
    assert uniform_sample(df, 10_000).count() == 5000


def test_imputation_strategies(spark):
    from retentio.operators.matrix import impute
    df = spark.createDataFrame([("a", 0, 1.0), ("b", 0, 3.0), ("c", 1, 10.0), ("d", 1, None), ("e", 0, None)],
                               "msno string, grp int, x double")
    sentinel = {r["msno"]: r["x"] for r in impute(df, "sentinel", ("x",)).collect()}
    assert sentinel["d"] == -1.0 and sentinel["a"] == 1.0
    observed = {r["msno"]: r["x"] for r in impute(df, "observed_median", ("x",)).collect()}
    assert observed["d"] == 3.0 and observed["e"] == 3.0
    grouped = {r["msno"]: r["x"] for r in impute(df, "group_median", ("x",), group_cols=("grp",)).collect()}
    assert grouped["e"] == 2.0 and grouped["d"] == 10.0


def test_validation_can_raise(spark):
    from retentio.operators.quality import ValidationFailed, assert_valid, validate
    bad = spark.createDataFrame([(2.0, 0.5)], "completion_rate double, skip_rate double")
    report = validate(bad, ["completion_rate", "skip_rate"], ranges=(("completion_rate", -1.0, 1.0), ("skip_rate", -1.0, 1.0)))
    with pytest.raises(ValidationFailed, match="completion_rate"):
        assert_valid(report)


def test_sampling_with_replacement_keeps_quotas(spark):
    rows = [(f"u{i:04d}", 1 if i % 4 == 0 else 0) for i in range(400)]
    df = spark.createDataFrame(rows, "msno string, is_churn int")
    s = stratified_sample(df, 1000, replace=True)
    assert s.count() == 400  # n is capped at the population
    s = stratified_sample(df, 200, replace=True)
    counts = {r["is_churn"]: r["count"] for r in s.groupBy("is_churn").count().collect()}
    assert counts == {0: 150, 1: 50}
    assert s.select("msno").distinct().count() < 200  # some users drawn twice


def test_log_rows_after_the_cutoff_change_no_activity_feature(spark):
    base = [("u", 20170101 + i, 1, 2, 0, 0, 3, 4, 500.0) for i in range(5)] + [("v", 20160301, 0, 0, 0, 0, 1, 1, 50.0)]
    later = [("u", 20170301, 9, 9, 9, 9, 9, 9, 9000.0), ("v", 20170315, 1, 1, 1, 1, 1, 1, 10.0),
             ("w", 20170320, 1, 0, 0, 0, 0, 1, 10.0)]
    a = activity.activity_features(activity.clean_logs(_logs(spark, base), CUTOFF), CUTOFF)
    b = activity.activity_features(activity.clean_logs(_logs(spark, base + later), CUTOFF), CUTOFF)
    assert sorted(a.collect()) == sorted(b.collect())
