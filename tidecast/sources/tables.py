"""Reading the project's Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows already loaded, with their lineage."""
    return table(spark, folder, "sales_history")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landing file: ``file_id``, ``path``, ``arrived_at``."""
    return table(spark, folder, "landing_files")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines of the landing files: ``file_id``, ``line_no``, ``text``."""
    return table(spark, folder, "landing_lines")


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled load runs: ``run_id``, ``started_at``."""
    return table(spark, folder, "load_runs")
