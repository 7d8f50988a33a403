"""Declared schemas, raw-table readers and the sinks jobs store results with."""

from retentio.sources.schemas import RAW_SCHEMAS, SchemaMismatch
from retentio.sources.raw import read_csv_table, read_raw, read_raw_tables
from retentio.sources.sinks import read_csv_report, store_table, write_csv_report

__all__ = [
    "RAW_SCHEMAS", "SchemaMismatch", "read_csv_report", "read_csv_table", "read_raw",
    "read_raw_tables", "store_table", "write_csv_report",
]
