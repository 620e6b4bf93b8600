"""The cleaned sales table and the audit view over the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.conform import audit_columns
from tidecast.sinks.tables import read_snapshot, write_snapshot
from tidecast.sources.landing import written
from tidecast.sources.tables import sales_history

UNITS = ["NORTH", "SOUTH", "EAST", "WEST", "CENTRE"]
CLEAN, QUARANTINED, REDELIVERED = "clean", "quarantined", "redelivered"
# How the name of a file ends that was delivered a second time, plain or as part of a URL
COPY_ENDING = r"( |%20)\(1\)\.csv$"


def silver_audit_view(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sales rows with the query's clock time and each row's storage file."""
    return audit_columns(sales_history(spark, folder))


def redelivered_sources(sales: DataFrame) -> DataFrame:
    """The ``source_file`` of every re-delivered file: its name ends in " (1).csv", and the file without that mark has rows too."""
    # written first: the sales rows are read once for it, and Spark broadcasts the short list instead of shuffling them
    files = written(sales.select("source_file").distinct(), "source_files")
    copies = files.where(F.col("source_file").rlike(COPY_ENDING)).withColumn("_original", F.regexp_replace("source_file", COPY_ENDING, ".csv"))
    originals = files.withColumnRenamed("source_file", "_original")
    return copies.join(originals, "_original", "left_semi").select("source_file")


def routed_sales(sales: DataFrame) -> DataFrame:
    """Every sales row once, with uniform unit and store codes and where it belongs.

    ``outcome`` is ``redelivered`` for rows of re-delivered files, ``quarantined`` for other rows
    that no daily series can use, with the ``reason``, and ``clean`` for the rest. Repeated rows
    within a file are kept.
    """
    copies = redelivered_sources(sales).withColumn("_copy", F.lit(True))
    reason = F.when(F.col("date").isNull() & F.col("sales_qty").isNull(), "no date and no quantity").when(F.col("date").isNull(), "no date").when(F.col("sales_qty").isNull(), "no quantity")
    outcome = F.when(F.col("_copy"), REDELIVERED).when(reason.isNotNull(), QUARANTINED).otherwise(CLEAN)
    unit = F.upper(F.trim("unit"))
    return sales.join(copies, "source_file", "left").select(
        *[{"unit": F.when(unit.isin(UNITS), unit).otherwise(F.col("unit")).alias("unit"), "store": F.trim("store").alias("store")}.get(c, F.col(c)) for c in sales.columns],
        outcome.alias("outcome"), F.when(outcome == QUARANTINED, reason).alias("reason"),
    )


def write_clean_sales(sales: DataFrame, path: str) -> None:
    """Route all rows in one pass: a new version of the table at ``path``, with a folder for each outcome.

    Readers see the three parts change together. See :func:`read_clean_sales` and its siblings.
    """
    write_snapshot(routed_sales(sales), path, partition_by=["outcome"])


def _part(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    return read_snapshot(spark, path).where(F.col("outcome") == outcome).drop("outcome")


def read_clean_sales(spark: SparkSession, path: str) -> DataFrame:
    """The rows fit for daily series, each delivery counted once."""
    return _part(spark, path, CLEAN).drop("reason")


def read_quarantined_sales(spark: SparkSession, path: str) -> DataFrame:
    """The rows set aside, with the ``reason``."""
    return _part(spark, path, QUARANTINED)


def read_redelivered_files(spark: SparkSession, path: str) -> DataFrame:
    """The re-delivered files left out, with their number of rows."""
    return _part(spark, path, REDELIVERED).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
