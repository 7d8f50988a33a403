"""Stored membership periods: any split, order or repetition of the payments gives the same table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from retentio.operators.movements import subscriber_movements
from retentio.operators.transactions import merge_intervals
from retentio.plans import memberships
from retentio.sources.raw import read_raw
from retentio.testing import check_against_sql, rows_of_spark

DAY = dt.date(2016, 1, 1)


def _intervals(spark, *rows):
    return spark.createDataFrame([(user, DAY + dt.timedelta(a), DAY + dt.timedelta(b)) for user, a, b in rows],
                                 "msno string, start date, end date")


def test_touching_and_nested_memberships_join(spark):
    runs = merge_intervals(_intervals(
        spark, ("a", 0, 30), ("a", 20, 50), ("a", 50, 60), ("a", 100, 110), ("a", 101, 102), ("b", 5, 5), ("b", 9, 3), ("c", 0, 1), ("c", 2, 3)))
    assert sorted((r["msno"], (r["start"] - DAY).days, (r["end"] - DAY).days) for r in runs.collect()) == [
        ("a", 0, 60), ("a", 100, 110), ("c", 0, 1), ("c", 2, 3)]


def test_any_split_and_order_of_payments(spark, data_root, out_dir):
    odd = os.path.join(data_root, "odd")
    payments = read_raw(spark, odd, "transactions_v2").unionByName(read_raw(spark, odd, "transactions_v1"))
    dealt = payments.withColumn("part", F.pmod(F.xxhash64("transaction_date", "membership_expire_date"), F.lit(3)))
    for part in (2, 0, 2, 1):
        memberships.add_to_periods(spark, out_dir, f"part {part}", "", dealt.where(F.col("part") == part))
    assert not check_against_sql(memberships.stored_periods(spark, out_dir), odd, memberships.MEMBERSHIP_PERIODS_SQL)
    assert sorted(memberships.extracts_in_periods(spark, out_dir)) == ["part 0", "part 1", "part 2"]


def test_a_stop_keeps_the_last_complete_table(spark, data_root, out_dir):
    odd = os.path.join(data_root, "odd")
    memberships.add_to_periods(spark, out_dir, "first", "", read_raw(spark, odd, "transactions_v1"))
    before = sorted(rows_of_spark(memberships.stored_periods(spark, out_dir)))
    # Periods without the list of extracts are what a run leaves that was stopped half way.
    _intervals(spark, ("a", 0, 3)).write.parquet(f"{memberships.new_version(out_dir)}/periods")
    assert sorted(rows_of_spark(memberships.stored_periods(spark, out_dir))) == before


def test_months_without_payments_are_in_the_balance(spark):
    payments = spark.createDataFrame([(DAY, 0, 100), (DAY, 1, 50), (DAY + dt.timedelta(130), 0, 149)],
                                     "transaction_date date, is_cancel int, actual_amount_paid int")
    months = subscriber_movements(_intervals(spark, ("a", 0, 31), ("a", 130, 400), ("b", 0, 95)), payments).orderBy("month")
    assert [tuple(r)[1:] for r in months.collect()] == [
        (2, 2, 0, 0, 100), (1, 0, 0, 1, 0), (1, 0, 0, 0, 0), (1, 0, 0, 0, 0), (1, 0, 1, 1, 149)]
