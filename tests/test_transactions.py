import datetime as dt

import pytest
from pyspark.sql import functions as F

from retentio.operators import transactions as tx
from retentio.sources.schemas import TRANSACTIONS

CUTOFF = "2017-02-28"

# Small payment history covering window edges, overlaps, cancellations and ties.
ROWS = [
    ("a", 1, 30, 150, 150, 1, 20160827, 20160926, 0),
    ("a", 1, 30, 150, 120, 1, 20160828, 20160927, 0),
    ("a", 2, 90, 450, 450, 0, 20170201, 20170502, 0),
    ("a", 2, 90, 450, 0, 0, 20170228, 20170228, 1),
    ("a", 3, 30, 150, 150, 1, 20170301, 20170331, 0),
    ("b", 1, 30, 150, 150, 0, 20170110, 20170109, 1),
    ("c", 1, 30, 150, 150, 1, 20160101, 20160131, 0),
    ("c", 1, 7, 35, 40, 0, 20160101, 20160108, 0),
]


@pytest.fixture()
def cut(spark):
    raw = spark.createDataFrame(ROWS, TRANSACTIONS)
    return tx.merge_extracts(raw, raw, cutoff=CUTOFF)


def _by_user(df):
    return {r["msno"]: r.asDict() for r in df.collect()}


def test_features_match_hand_computed_values(cut):
    f = _by_user(tx.transaction_features(cut, CUTOFF))
    a, b, c = f["a"], f["b"], f["c"]
    assert (a["n_transactions_total"], a["n_payment_methods"], a["n_plan_days"]) == (4, 2, 2)
    assert (b["n_transactions_total"], b["n_payment_methods"], b["n_plan_days"]) == (1, 1, 1)
    assert (c["n_transactions_total"], c["n_payment_methods"], c["n_plan_days"]) == (2, 1, 2)
    assert [f[u]["total_amount_paid"] for u in "abc"] == [720, 150, 190]
    assert [(f[u]["n_cancellations"], f[u]["ever_canceled"]) for u in "abc"] == [(1, 1), (1, 1), (0, 0)]
    assert [(f[u]["n_discounted_tx"], f[u]["pct_discounted"]) for u in "abc"] == [(2, 0.5), (0, 0.0), (0, 0.0)]
    assert [f[u]["days_since_last_tx"] for u in "abc"] == [0, 49, 424]
    assert a["auto_renew_pct"] == pytest.approx(2 / 3) and a["auto_renew_current"] == 0
    assert a["auto_renew_delta"] == pytest.approx(-2 / 3)
    assert (b["auto_renew_pct"], b["auto_renew_current"], b["auto_renew_delta"]) == (0.0, None, None)
    assert (c["auto_renew_pct"], c["auto_renew_current"], c["auto_renew_delta"]) == (0.5, 1, 0.5)
    assert [f[u]["most_recent_plan_days"] for u in "abc"] == [90, None, 30]
    assert [(f[u]["n_transactions_6m"], f[u]["no_recent_tx_flag"]) for u in "abc"] == [(2, 0), (-1, 1), (-1, 1)]
    assert [f[u]["total_membership_days"] for u in "abc"] == [121, 0, 30]


def test_component_operators_agree_with_fused_features(cut):
    fused = _by_user(tx.transaction_features(cut, CUTOFF))
    for part in (tx.transaction_rollup(cut, CUTOFF), tx.latest_plan(cut),
                 tx.recent_transactions(cut, CUTOFF), tx.membership_tenure(cut)):
        for user, row in _by_user(part).items():
            for col, v in row.items():
                assert fused[user][col] == v, (user, col)


def _offsets(spark, pairs):
    base = dt.date(2016, 1, 1)
    rows = [("u", base + dt.timedelta(days=s), base + dt.timedelta(days=e)) for s, e in pairs]
    return spark.createDataFrame(rows, "msno string, start date, end date")


@pytest.mark.parametrize("pairs, expected", [
    ([(0, 30), (20, 50), (50, 60), (100, 110)], 70),
    ([(0, 100), (10, 20), (30, 40)], 100),
    ([(10, 5), (10, 40)], 30),
    ([(0, 10), (0, 10), (0, 10)], 10),
])
def test_covered_days_merges_intervals(spark, pairs, expected):
    out = tx.covered_days(_offsets(spark, pairs)).collect()
    assert out[0]["total_membership_days"] == expected


def test_covered_days_equals_brute_force_day_count(spark):
    import random
    rng = random.Random(7)
    pairs = [(s, s + rng.randint(-5, 60)) for s in (rng.randint(0, 300) for _ in range(200))]
    days = set()
    for s, e in pairs:
        days.update(range(s, e))
    out = tx.covered_days(_offsets(spark, pairs)).collect()
    assert out[0]["total_membership_days"] == len(days)


def test_dates_parse_leniently_and_expiry_strictly(spark):
    rows = [("x", 1, 30, 1, 1, 0, d, 20170101, 0) for d in (20170230, 20161301, 2016081, 0, None, 20170101)]
    merged = tx.merge_extracts(spark.createDataFrame(rows, TRANSACTIONS))
    dates = sorted((r["transaction_date"] for r in merged.collect()), key=lambda d: (d is not None, d))
    assert dates == [None] * 5 + [dt.date(2017, 1, 1)]
    bad = spark.createDataFrame([("x", 1, 30, 1, 1, 0, 20170101, 20170230, 0)], TRANSACTIONS)
    with pytest.raises(Exception):
        tx.merge_extracts(bad).collect()


def test_rows_after_cutoff_change_nothing(spark, cut):
    extra = spark.createDataFrame(
        [("a", 9, 410, 1, 1, 1, 20170305, 20180101, 0), ("b", 9, 30, 1, 1, 1, 20170302, 20170401, 0)], TRANSACTIONS)
    raw = spark.createDataFrame(ROWS, TRANSACTIONS)
    later = tx.merge_extracts(raw, extra, cutoff=CUTOFF)
    assert sorted(tx.transaction_features(later, CUTOFF).collect()) == sorted(tx.transaction_features(cut, CUTOFF).collect())


def test_repeated_rows_change_nothing(spark, cut):
    raw = spark.createDataFrame(ROWS * 3, TRANSACTIONS)
    again = tx.merge_extracts(raw, cutoff=CUTOFF)
    assert sorted(tx.transaction_features(again, CUTOFF).collect()) == sorted(tx.transaction_features(cut, CUTOFF).collect())
    assert again.count() == cut.count() == 7
    assert cut.where(F.col("transaction_date") > F.lit(dt.date(2017, 2, 28))).count() == 0
