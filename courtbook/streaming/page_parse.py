"""Game-log pages parsed as they arrive in the page cache.

Each micro-batch records, per cache key, its newest successful fetch (the
page *version*) and the game rows parsed from it. Readers keep, per key, only
rows of the newest version seen in any batch, so a newer version replaces all
rows of an older one -- also when it has no rows, and whatever order versions
arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtbook.operators.pages import latest_pages, parse_gamelogs
from courtbook.streaming.sinks import FOLD_EVERY, file_stream, fold_epochs, is_fold_due, newest_versions, read_epochs, write_epoch

VERSION_SCHEMA = T.StructType([
    T.StructField("cache_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("fetch_id", T.LongType()),
])
ERROR_SCHEMA = T.StructType([
    T.StructField("cache_key", T.StringType()),
    T.StructField("error", T.StringType()),
])
ROW_SCHEMA = T.StructType([
    T.StructField("cache_key", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("rk", T.IntegerType()),
    T.StructField("points", T.LongType()),
])


def _parse_batch(batch: DataFrame, epoch: int, out: str, fold_every: int = FOLD_EVERY) -> None:
    newest = latest_pages(batch).persist()
    write_epoch(newest.select("cache_key", "fetched_at", "fetch_id"), f"{out}/versions", epoch)
    parsed = parse_gamelogs(newest.select("cache_key", "url", "html", "fetch_id")).persist()
    rows = parsed.where(F.col("error").isNull()).join(
        newest.select("cache_key", "fetch_id"), "cache_key"
    ).select("cache_key", "fetch_id", "rk", "points")
    write_epoch(rows, f"{out}/rows", epoch)
    write_epoch(parsed.where(F.col("error").isNotNull()).select("cache_key", "error"), f"{out}/errors", epoch)
    parsed.unpersist()
    newest.unpersist()
    if is_fold_due(epoch, fold_every):
        spark = batch.sparkSession
        fold_epochs(spark, f"{out}/rows", ROW_SCHEMA, epoch - 1, lambda rows: _of_newest(spark, rows, out))
        fold_epochs(spark, f"{out}/versions", VERSION_SCHEMA, epoch - 1, lambda rows: newest_versions(rows, "cache_key", "fetched_at", "fetch_id"))


def _of_newest(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Rows of each page's newest version; one delivered twice lands in two epochs and is taken from one."""
    versions = read_epochs(spark, f"{out}/versions", VERSION_SCHEMA, keep_epoch=True)
    return rows.join(newest_versions(versions, "cache_key", "fetched_at", "fetch_id"), ["cache_key", "fetch_id", "_epoch"], "left_semi")


def start_page_parse(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    writer = (
        file_stream(spark, source, schema, max_files_per_trigger).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: _parse_batch(df, epoch, out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def current_rows(spark: SparkSession, out: str) -> DataFrame:
    """Game rows (cache_key, rk, points) of each page's newest version."""
    return _of_newest(spark, read_epochs(spark, f"{out}/rows", ROW_SCHEMA, keep_epoch=True), out).select("cache_key", "rk", "points")


def failed_pages(spark: SparkSession, out: str) -> DataFrame:
    """cache_key and error of every page version that failed to parse."""
    return read_epochs(spark, f"{out}/errors", ERROR_SCHEMA)
