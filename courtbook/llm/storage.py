"""Intermediate tables in the shared folder, so that later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtbook.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    The written files cut the lineage: a step that runs again reads them instead
    of repeating the work, and values assigned while writing never change.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
