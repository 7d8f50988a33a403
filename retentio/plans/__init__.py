"""End-to-end jobs. Each job takes a SparkSession and the folder holding the raw
Parquet tables, builds one lazy plan, stores what it must store under the
session's output folder, and returns its result as a DataFrame."""
