import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from retentio.sources.raw import check_schema, read_raw
from retentio.sources.schemas import RAW_SCHEMAS, SEGMENT_SUMMARY, SchemaMismatch
from retentio.sources.sinks import read_csv_report, write_csv_report
from retentio.testing import compare_rows, rows_of_spark


def test_csv_tables_read_like_parquet_with_columns_bound_by_name(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    for name in ("members", "transactions_v1", "user_logs_v2"):
        df = read_raw(spark, src, name)
        # Columns written in reverse order: binding must follow the header, not the position.
        out = str(tmp_path / f"{name}.csv")
        df.select(*reversed(df.columns)).coalesce(1).write.option("header", True) \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
        back = read_raw(spark, str(tmp_path), name)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in RAW_SCHEMAS[name]]
        # CSV carries no difference between an empty string and NULL; both read back as NULL.
        as_csv_sees = df.select(*[
            F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in df.dtypes
        ])
        assert not compare_rows(rows_of_spark(back), rows_of_spark(as_csv_sees))


def test_csv_missing_column_fails(spark, data_root, tmp_path):
    df = read_raw(spark, os.path.join(data_root, "odd"), "churn_labels").drop("is_churn")
    df.coalesce(1).write.option("header", True).csv(str(tmp_path / "churn_labels.csv"))
    with pytest.raises(SchemaMismatch):
        read_raw(spark, str(tmp_path), "churn_labels")


def test_mistyped_parquet_column_fails(spark):
    df = spark.createDataFrame([("a", 1)], StructType([StructField("msno", StringType()), StructField("is_churn", LongType())]))
    with pytest.raises(SchemaMismatch):
        check_schema(df, RAW_SCHEMAS["churn_labels"], "churn_labels")


def test_summary_csv_round_trip_keeps_commas_and_nulls(spark, tmp_path):
    rows = [(0, "Manual renewers, at risk", 3, 0.1, 0.2, 100.0, 90.0, 2.0, 300.0, 1, 3.33, 10.0),
            (8, None, 2, 0.0, 0.1, 50.0, 50.0, 1.0, 100.0, 0, 1.67, 3.0),
            (4, 'Says "hi"', 1, 1.0, 0.9, 10.0, 10.0, 0.5, 10.0, 1, 0.33, 0.0)]
    df = spark.createDataFrame(rows, SEGMENT_SUMMARY)
    path = str(tmp_path / "report")
    write_csv_report(df, path)
    back = read_csv_report(spark, path, SEGMENT_SUMMARY)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert '"Manual renewers, at risk"' in text and text.startswith("segment,segment_name,")
    assert back.where(F.col("segment_name").isNull()).count() == 1
