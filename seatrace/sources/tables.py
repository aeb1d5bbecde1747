"""Readers for the stored input tables of a tables folder.

A tables folder holds one Parquet table per input: ``ais_log`` (raw log lines
with their file path and line number), ``fleet_lists`` (raw id-list lines),
``price_quotes`` and ``fleet_activity``.  Readers return the raw columns; Spark
prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_COLUMNS = ["path", "line_no", "value", "arrived_at"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines: ``path, line_no, value, arrived_at``."""
    return read_table(spark, tables_dir, "ais_log").select(*LOG_COLUMNS)


def read_fleet_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw id-list lines: ``list_name, line_no, value``."""
    return read_table(spark, tables_dir, "fleet_lists").select("list_name", "line_no", "value")


def read_price_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_quotes")


def read_fleet_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fleet_activity")
