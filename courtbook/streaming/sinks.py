"""Epoch-keyed Parquet sinks for ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtbook.sources.files import folder_names, is_complete

EPOCH_COLUMN = "_epoch"
BASE = "_base"
#: Epochs between two base tables.
FOLD_EVERY = 50


def _numbers(folders: list[str], kind: str) -> list[int]:
    return [int(name.partition("=")[2]) for name in folders if name.startswith(f"{kind}=")]


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same epoch overwrites them."""
    df.write.mode("overwrite").parquet(f"{path}/{EPOCH_COLUMN}={epoch_id}")


def read_epochs(spark: SparkSession, path: str, schema: T.StructType, keep_epoch: bool = False) -> DataFrame:
    """All rows written so far (an empty frame of ``schema`` before the first batch).

    Reads the newest base table and the epochs after it. ``schema`` is the rows' schema, given to the
    reader so no job opens every file footer; the epoch comes from the folder names.
    """
    names = folder_names(spark, path)
    base = max((n for n in _numbers(names, BASE) if is_complete(spark, f"{path}/{BASE}={n}")), default=-1)
    with_epoch = T.StructType([*schema.fields, T.StructField(EPOCH_COLUMN, T.LongType())])
    parts = [spark.read.schema(with_epoch).parquet(f"{path}/{BASE}={base}")] if base >= 0 else []
    if recent := [f"{path}/{EPOCH_COLUMN}={n}" for n in _numbers(names, EPOCH_COLUMN) if n > base]:
        rows = spark.read.schema(schema).option("basePath", path).parquet(*recent)
        parts.append(rows.withColumn(EPOCH_COLUMN, F.col(EPOCH_COLUMN).cast("long")))
    df = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], with_epoch)
    return df if keep_epoch else df.drop(EPOCH_COLUMN)


def fold_epochs(spark: SparkSession, path: str, schema: T.StructType, last_epoch: int,
                fold: Callable[[DataFrame], DataFrame]) -> None:
    """Write the base table of all epochs up to ``last_epoch``: what ``fold`` leaves of their rows.

    Readers then open the base and the few epochs since, however long the stream has run. An
    unfinished base isn't read, and writing it again gives the same rows.
    """
    rows = read_epochs(spark, path, schema, keep_epoch=True).where(F.col(EPOCH_COLUMN) <= last_epoch)
    fold(rows).select(*schema.fieldNames(), EPOCH_COLUMN).write.mode("overwrite").parquet(f"{path}/{BASE}={last_epoch}")


def is_fold_due(epoch_id: int, fold_every: int) -> bool:
    """Whether the epochs before this one are to be folded; it may itself still be replayed."""
    return epoch_id > 0 and epoch_id % fold_every == 0


def newest_versions(versions: DataFrame, key: str, *order: str) -> DataFrame:
    """The newest version of each ``key`` by the ``order`` columns, then by epoch."""
    newest = versions.groupBy(key).agg(F.max(F.struct(*order, EPOCH_COLUMN)).alias("v"))
    return newest.select(key, "v.*")


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder or glob, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
