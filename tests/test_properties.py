"""Property checks of the two building blocks that replace whole-table windows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from retentio.operators.ranking import descending_running_sums
from retentio.operators.transactions import covered_days

BASE = dt.date(2016, 1, 1)

intervals = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.integers(-10, 40)),
                     min_size=1, max_size=25)


@settings(max_examples=12, deadline=None)
@given(rows=intervals)
def test_covered_days_equals_distinct_day_count(spark, rows):
    data = [(k, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + length)) for k, s, length in rows]
    got = {r["msno"]: r["total_membership_days"]
           for r in covered_days(spark.createDataFrame(data, "msno string, start date, end date")).collect()}
    expected = {}
    for k, s, length in rows:
        expected.setdefault(k, set()).update(range(s, s + length))
    assert got == {k: len(v) for k, v in expected.items() if v}


scores = st.lists(st.tuples(st.sampled_from(["g1", "g2"]), st.integers(0, 30), st.integers(0, 5)),
                  min_size=1, max_size=40, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=12, deadline=None)
@given(rows=scores, buckets=st.sampled_from([1, 3, 16]))
def test_running_sums_equal_brute_force(spark, rows, buckets):
    df = spark.createDataFrame([(g, s / 10, c) for g, s, c in rows], "g string, score double, c bigint")
    got = {(r["g"], r["score"]): r["cum_c"]
           for r in descending_running_sums(df, "score", ["c"], ("g",), n_buckets=buckets).collect()}
    for g, s, _ in rows:
        expected = sum(c for g2, s2, c in rows if g2 == g and s2 >= s)
        assert got[(g, s / 10)] == expected
