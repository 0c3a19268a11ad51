"""Folders of data files, on any storage that Spark can reach."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _file_system(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if it doesn't exist."""
    jpath, fs = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()) if fs.exists(jpath) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to this folder was finished."""
    marker, fs = _file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def all_stored_rows(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Rows of every Parquet file anywhere below ``path``, those that no reader sees included."""
    return spark.read.schema(columns).option("recursiveFileLookup", "true").parquet(path)


class MadeFolders:
    """The folders that one writer made during this run: the only ones it may remove."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._made: list[str] = []

    def add(self, path: str) -> str:
        if path not in self._made:
            self._made.append(path)
        return path

    def __iter__(self) -> Iterator[str]:
        return iter(tuple(self._made))

    def remove_except(self, needed: set[str]) -> int:
        """Remove all that aren't ``needed``, files included; returns how many folders went."""
        gone = [p for p in self._made if p not in needed]
        for path in gone:
            jpath, fs = _file_system(self.spark, path)
            fs.delete(jpath, True)
        self._made = [p for p in self._made if p in needed]
        return len(gone)
