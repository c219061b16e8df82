"""Reading the flight tables from a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession

FLIGHTS = "flights"
FLIGHTS_RECENT = "flights_recent"
CSV_LINES = "csv_lines"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical raw records: 29 nullable string columns."""
    return read_table(spark, data_dir, FLIGHTS)


def read_recent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records from the feed: the 29 raw columns plus ``received_at``."""
    return read_table(spark, data_dir, FLIGHTS_RECENT)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of extract files: ``line_id, file_name, line_no, line``."""
    return read_table(spark, data_dir, CSV_LINES)
