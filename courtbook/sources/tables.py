"""Reading the scraper's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``) lazily.

    Filters and projections applied later are pushed into the Parquet scan.
    """
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(data_dir: str, name: str) -> str:
    """A path pattern a file stream source accepts for one table.

    File stream sources need a folder or a glob; a brace pattern names exactly
    the table's file (or folder of files) and nothing else beside it.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
