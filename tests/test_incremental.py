"""Restartable and incremental listening rollups."""

import glob
import os
import shutil

from retentio.operators import activity
from retentio.plans import campaign, features
from retentio.plans.inputs import state_root
from retentio.sources.raw import read_raw
from retentio.testing import compare_rows, rows_of_spark


def _inbox(data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    inbox = tmp_path / "tables"
    inbox.mkdir()
    for name in ("user_logs", "user_logs_v2"):
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), inbox / f"{name}.parquet")
    return str(inbox)


def _direct_rollup(spark, data_dir):
    logs = read_raw(spark, data_dir, "user_logs").unionByName(read_raw(spark, data_dir, "user_logs_v2"))
    return activity.with_rates(activity.rollup(activity.clean_logs(logs)))


def test_batches_skip_complete_partials_and_rebuild_incomplete_ones(spark, data_root, tmp_path):
    data_dir = _inbox(data_root, tmp_path)
    first = rows_of_spark(features.rollup_activity_batches(spark, data_dir))
    root = state_root(spark, "activity_partials", data_dir).replace("file:", "")
    versions = lambda batch: glob.glob(os.path.join(root, f"{batch}-*", "*"))
    done = versions("user_logs")[0]
    stamp = os.path.getmtime(os.path.join(done, "_SUCCESS"))
    # A stop while writing the second partial leaves its folder without a success marker.
    os.remove(os.path.join(versions("user_logs_v2")[0], "_SUCCESS"))
    again = rows_of_spark(features.rollup_activity_batches(spark, data_dir))
    assert os.path.getmtime(os.path.join(done, "_SUCCESS")) == stamp  # not recomputed
    assert len(versions("user_logs_v2")) == 2  # built anew
    assert not compare_rows(first, again)
    combined = features.combined_activity(spark, data_dir)
    assert not compare_rows(rows_of_spark(combined), rows_of_spark(_direct_rollup(spark, data_dir).select(*combined.columns)))


def test_upsert_merges_each_batch_once(spark, data_root, tmp_path):
    data_dir = _inbox(data_root, tmp_path)
    once = features.upsert_activity_rollup(spark, data_dir)
    twice = features.upsert_activity_rollup(spark, data_dir)
    expected = _direct_rollup(spark, data_dir).select(*once.columns)
    assert not compare_rows(rows_of_spark(once), rows_of_spark(expected))
    assert not compare_rows(rows_of_spark(twice), rows_of_spark(expected))


def test_third_batch_merges_after_a_stop(spark, data_root, tmp_path):
    data_dir = _inbox(data_root, tmp_path)
    features.upsert_activity_rollup(spark, data_dir)
    shutil.copyfile(os.path.join(data_dir, "user_logs_v2.parquet"), os.path.join(data_dir, "user_logs_v3.parquet"))
    # A stop after the rollup, before the list of its batches: that version must not count.
    root = state_root(spark, "activity_rollup_store", data_dir).replace("file:", "")
    os.makedirs(os.path.join(root, "99999999999999999999-stopped", "rollup"))
    for _ in range(2):
        out = features.upsert_activity_rollup(spark, data_dir, batch="user_logs_v3")
    logs = [read_raw(spark, data_dir, name) for name in ("user_logs", "user_logs_v2", "user_logs_v3")]
    expected = activity.with_rates(activity.rollup(activity.clean_logs(logs[0].unionByName(logs[1]).unionByName(logs[2]))))
    assert not compare_rows(rows_of_spark(out), rows_of_spark(expected.select(*out.columns)))


def test_results_survive_later_runs_and_other_inputs(spark, data_root, tmp_path):
    first_dir, second_dir = os.path.join(data_root, "sf0.001"), os.path.join(data_root, "odd")
    first = campaign.campaign_roi_by_segment(spark, first_dir)
    campaign.rank_segments(spark, first_dir)
    other = campaign.campaign_roi_by_segment(spark, second_dir)
    again = campaign.campaign_roi_by_segment(spark, first_dir)
    assert not compare_rows(rows_of_spark(first), rows_of_spark(again))
    assert rows_of_spark(first) != rows_of_spark(other)


def test_extracts_may_have_any_name_and_be_corrected(spark, data_root, tmp_path):
    data_dir = _inbox(data_root, tmp_path)
    extract = os.path.join(data_dir, "2017-04.parquet")
    for source in ("user_logs_v2", "user_logs"):  # the second one corrects the first
        shutil.copyfile(os.path.join(data_dir, f"{source}.parquet"), extract)
        os.utime(extract, ns=(1, 1 if source == "user_logs" else 2_000_000_000))
        out = features.upsert_activity_rollup(spark, data_dir, batch="2017-04")
        logs = read_raw(spark, data_dir, "user_logs").unionByName(read_raw(spark, data_dir, source))
        expected = activity.with_rates(activity.rollup(activity.clean_logs(logs)))
        assert not compare_rows(rows_of_spark(out), rows_of_spark(expected.select(*out.columns)))
    partials = features.rollup_activity_batches(spark, data_dir, batches=("2017-04",))
    assert partials.count() == read_raw(spark, data_dir, "user_logs").select("msno").distinct().count()
