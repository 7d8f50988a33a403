"""A stored rollup that takes in log extracts: corrections, repeats and stops."""

import os

from pyspark.sql import functions as F

from retentio.operators import activity
from retentio.plans import deliveries
from retentio.sources.raw import read_raw
from retentio.testing import compare_rows, rows_of_spark


def _thirds(spark, data_root):
    """The rows of a log with odd values, dealt over three extracts with made-up names."""
    logs = read_raw(spark, os.path.join(data_root, "odd"), "user_logs")
    return logs.withColumn("extract", F.concat(F.lit("part "), F.pmod(F.xxhash64("msno", "date"), F.lit(3)).cast("string")))


def _same(spark, root, logs):
    expected = activity.with_rates(activity.rollup(activity.clean_logs(logs)))
    stored = deliveries.stored_rollup(spark, root)
    return not compare_rows(rows_of_spark(stored), rows_of_spark(expected.select(*stored.columns)))


def test_corrections_replace_and_repeats_count_once(spark, data_root, out_dir):
    logs = _thirds(spark, data_root)
    part = lambda n: logs.where(F.col("extract") == f"part {n}")
    deliveries.merge_deliveries(spark, out_dir, part(0).unionByName(part(1).limit(7)), {"part 0": "a", "part 1": None})
    deliveries.merge_deliveries(spark, out_dir, part(2), {"part 2": None})
    assert _same(spark, out_dir, part(0).unionByName(part(1).limit(7)).unionByName(part(2)))
    for n in (1, 2, 2):
        deliveries.merge_deliveries(spark, out_dir, part(n), {f"part {n}": "b"})
    assert _same(spark, out_dir, logs)
    assert {name: source for name, (source, _) in deliveries.known_extracts(spark, out_dir).items()} == {
        "part 0": "a", "part 1": "b", "part 2": "b"}

    report = {r["extract"]: r for r in deliveries.extract_report(spark, out_dir).collect()}
    rows = logs.select("extract", "msno").toPandas()
    seen = set()
    for name in sorted(report):
        users = set(rows[rows["extract"] == name]["msno"])
        assert report[name]["n_rows"] == (rows["extract"] == name).sum()
        assert (report[name]["n_users"], report[name]["n_new_users"]) == (len(users), len(users - seen))
        seen |= users


def test_an_empty_correction_takes_its_extract_out(spark, data_root, out_dir):
    logs = _thirds(spark, data_root)
    names = dict.fromkeys(("part 0", "part 1", "part 2"))
    deliveries.merge_deliveries(spark, out_dir, logs, names)
    deliveries.merge_deliveries(spark, out_dir, logs.limit(0), {"part 1": None})
    assert _same(spark, out_dir, logs.where("extract <> 'part 1'"))
    assert deliveries.extract_report(spark, out_dir).where("extract = 'part 1'").first()["n_rows"] == 0


def test_a_stop_at_any_point_changes_nothing(spark, data_root, out_dir, monkeypatch):
    logs = _thirds(spark, data_root)
    deliveries.merge_deliveries(spark, out_dir, logs.where("extract <> 'part 2'"), dict.fromkeys(("part 0", "part 1")))
    before = rows_of_spark(deliveries.stored_rollup(spark, out_dir))

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    for step in ("rollup", "merge_rollups", "with_rates"):
        with monkeypatch.context() as patch:
            patch.setattr(activity, step, stop)
            try:
                deliveries.merge_deliveries(spark, out_dir, logs.where("extract = 'part 2'"), {"part 2": None})
            except Stopped:
                pass
        assert rows_of_spark(deliveries.stored_rollup(spark, out_dir)) == before
    deliveries.merge_deliveries(spark, out_dir, logs.where("extract = 'part 2'"), {"part 2": None})
    assert _same(spark, out_dir, logs)
