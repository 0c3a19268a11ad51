"""Relational databases as sources and sinks, chosen by JDBC URL.

Appends go through Spark's JDBC writer, one connection per task. Reads are
split into ranges of a numeric column, each range read by its own task; the
bounds are asked from the database itself, so no rows pass the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# A plain or schema-qualified identifier; names are pasted into SQL, so nothing else passes.
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


def checked_name(name: str) -> str:
    """``name`` when it is a plain or schema-qualified identifier, else ValueError."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"invalid table or column name {name!r}")
    return name


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table`` (created from the frame's schema if missing)."""
    checked_name(table)
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))


def read_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``.

    Rows with ``column`` NULL are read by the first range, as Spark's JDBC
    source does; every row is read exactly once.
    """
    checked_name(table)
    checked_name(column)
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=max(1, partitions), properties=props,
    )
