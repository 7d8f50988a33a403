"""Streams resumed from their checkpoint give the same result as one uninterrupted run."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from retentio.operators import activity, renewals
from retentio.operators.transactions import merge_extracts
from retentio.plans import streams
from retentio.plans.inputs import state_root
from retentio.plans.streams import AUTO_RENEW_SWITCHED_OFF_SQL
from retentio.sources.raw import read_raw
from retentio.streaming.activity import run_rollup_stream
from retentio.streaming.batches import batch_folders
from retentio.streaming.payments import STATE_STORE, run_auto_renew_stream, run_dedupe_stream
from retentio.testing import check_against_sql, compare_rows, rows_of_spark


def _arrive(src_dir, dst_dir, name, as_name=None):
    shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{as_name or name}.parquet"))


def test_dedupe_stream_resumes_without_duplicates(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    table, ckpt = str(tmp_path / "history"), str(tmp_path / "ckpt")
    _arrive(src, inbox, "transactions_v1")
    run_dedupe_stream(spark, str(inbox), table, ckpt)
    # After a stop, the second extract arrives, plus a file repeating the first.
    _arrive(src, inbox, "transactions_v2")
    _arrive(src, inbox, "transactions_v1", "transactions_v1_again")
    out = run_dedupe_stream(spark, str(inbox), table, ckpt)
    expected = merge_extracts(read_raw(spark, src, "transactions_v1"), read_raw(spark, src, "transactions_v2"))
    assert not compare_rows(rows_of_spark(out), rows_of_spark(expected.select(*out.columns)))


def test_rollup_stream_counts_late_rows_once(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    table, ckpt = str(tmp_path / "rollup"), str(tmp_path / "ckpt")
    # The later extract arrives first, so the older rows arrive late.
    _arrive(src, inbox, "user_logs_v2")
    run_rollup_stream(spark, str(inbox), table, ckpt)
    _arrive(src, inbox, "user_logs")
    out = run_rollup_stream(spark, str(inbox), table, ckpt)
    logs = read_raw(spark, src, "user_logs").unionByName(read_raw(spark, src, "user_logs_v2"))
    expected = activity.with_rates(activity.rollup(activity.clean_logs(logs)))
    assert not compare_rows(rows_of_spark(out), rows_of_spark(expected.select(*out.columns)))


def _deal(df, inbox, n):
    """Write ``df`` as ``n`` files named in a fixed order."""
    name = "user_logs" if "num_25" in df.columns else "transactions_v"
    rows = df.toArrow()
    for i in range(n):
        pq.write_table(rows.take(list(range(i, len(rows), n))), inbox / f"{name}_{i:02d}.parquet")


def _stop_once(monkeypatch, module, name):
    """Let the first call of a merge step fail, as if the job were stopped there."""
    real, calls = getattr(module, name), []

    def step(*args):
        calls.append(args)
        if len(calls) == 1:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(module, name, step)


def test_few_partials_are_read_after_many_batches(spark, data_root, tmp_path, monkeypatch):
    logs = read_raw(spark, os.path.join(data_root, "odd"), "user_logs")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _deal(logs, inbox, 14)
    table, ckpt = str(tmp_path / "rollup"), str(tmp_path / "ckpt")
    with monkeypatch.context() as patch:
        _stop_once(patch, activity, "merge_rollups")
        with pytest.raises(StreamingQueryException):
            run_rollup_stream(spark, str(inbox), table, ckpt, group=3)
    out = run_rollup_stream(spark, str(inbox), table, ckpt, group=3)
    # Batches 0-8, 9-11, 12 and 13.
    assert len(batch_folders(spark, table)) == 4
    expected = activity.with_rates(activity.rollup(activity.clean_logs(logs)))
    assert not compare_rows(rows_of_spark(out), rows_of_spark(expected.select(*out.columns)))


def test_auto_renew_list_in_any_batching_with_repeats_and_a_stop(spark, data_root, tmp_path, monkeypatch):
    odd = os.path.join(data_root, "odd")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    table, ckpt = str(tmp_path / "list"), str(tmp_path / "ckpt")
    before = spark.conf.get(STATE_STORE, None)
    _deal(read_raw(spark, odd, "transactions_v2").unionByName(read_raw(spark, odd, "transactions_v1")), inbox, 5)
    _arrive(odd, inbox, "transactions_v2", "transactions_v9")
    with monkeypatch.context() as patch:
        _stop_once(patch, renewals, "switched_off")
        with pytest.raises(RuntimeError):
            run_auto_renew_stream(spark, str(inbox), table, ckpt, group=2)
    _arrive(odd, inbox, "transactions_v1", "transactions_v_late")
    out = run_auto_renew_stream(spark, str(inbox), table, ckpt, group=2)
    assert out.count() > 0
    assert not check_against_sql(out, odd, AUTO_RENEW_SWITCHED_OFF_SQL)
    assert spark.conf.get(STATE_STORE, None) == before


@pytest.mark.parametrize("job, table, folder", [
    (streams.auto_renew_switched_off, "transactions_v1", "auto_renew_stream"),
    (streams.stream_transaction_dedupe, "transactions_v1", "payment_history_stream"),
    (streams.stream_activity_rollup, "user_logs", "activity_rollup_stream"),
])
def test_small_files_share_a_batch(spark, data_root, tmp_path, job, table, folder):
    _deal(read_raw(spark, os.path.join(data_root, "odd"), table), tmp_path, 4)
    assert job(spark, str(tmp_path)).count() > 0
    assert len(batch_folders(spark, f"{state_root(spark, folder, str(tmp_path))}/table")) == 1
