"""Readers for the raw tables, checked against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from retentio.sources.schemas import RAW_SCHEMAS, USER_LOGS, SchemaMismatch


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a folder of raw tables (``name.parquet`` or ``name.csv``)."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def check_schema(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Select the declared columns in declared order, failing on a missing column
    or a column of another type. Extra columns are ignored."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_raw(spark: SparkSession, base_dir: str, name: str, fmt: str | None = None,
             declared: StructType | None = None) -> DataFrame:
    """Read one raw table and check it against its declared schema.

    Parquet carries its own types, so the file's schema is compared with the
    declaration rather than cast: a mistyped column fails instead of silently
    turning into NULLs. The check reads only the footer; no data moves. A table
    delivered as headered CSV (``name.csv``) is read with the declared types, its
    columns bound by header name. ``fmt`` picks the format; by default Parquet is
    used when present, CSV otherwise. ``declared`` is the schema of a table without
    one of its own, such as a further extract of the listening log.
    """
    declared = declared or RAW_SCHEMAS.get(name) or (USER_LOGS if name.startswith("user_logs") else RAW_SCHEMAS[name])
    if fmt is None:
        fmt = "parquet" if path_exists(spark, table_path(base_dir, name)) else "csv"
    if fmt == "csv":
        return read_csv_table(spark, table_path(base_dir, name, "csv"), declared, name)
    df = spark.read.parquet(table_path(base_dir, name))
    return check_schema(df, declared, name)


def read_raw_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several raw tables; all schemas are checked before any is used."""
    return {name: read_raw(spark, base_dir, name) for name in names}


def read_csv_table(spark: SparkSession, path: str, schema: StructType, name: str = "table") -> DataFrame:
    """Read headered CSV with declared types, binding columns by header name.

    Spark binds CSV columns by position, so the declared fields are first put in
    the order of the file's header (one line is read); a declared column missing
    from the header fails. The header is then validated against that order
    (``enforceSchema=False``) and a malformed row fails the read.
    """
    header_line = spark.read.text(path).first()
    header = [] if header_line is None else [h.strip().strip('"') for h in header_line[0].split(",")]
    declared = {f.name: f for f in schema.fields}
    missing = [n for n in declared if n not in header]
    if missing:
        raise SchemaMismatch(f"table {name}: missing column(s) {', '.join(missing)}")
    ordered = StructType([declared[h] if h in declared else StructField(h, StringType(), True) for h in header])
    df = (
        spark.read.schema(ordered)
        .option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(*[f.name for f in schema.fields])
