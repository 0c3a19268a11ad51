"""A symbol table kept current as source-file loads arrive.

Per micro-batch, the newest load of each path in the batch is recorded as that
path's version and its symbols are extracted. Readers keep only the symbols of
each path's newest version overall, so symbols of superseded loads drop out;
a newest load with NULL text leaves the path without symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtbook.operators.sources import latest_loads, symbol_segments
from courtbook.streaming.sinks import FOLD_EVERY, file_stream, fold_epochs, is_fold_due, newest_versions, read_epochs, write_epoch

VERSION_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("file_id", T.LongType()),
])
SYMBOL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
])


def _index_batch(batch: DataFrame, epoch: int, out: str, fold_every: int = FOLD_EVERY) -> None:
    newest = latest_loads(batch).persist()
    write_epoch(newest.select("path", "loaded_at", "file_id"), f"{out}/versions", epoch)
    symbols = symbol_segments(newest.where(F.col("text").isNotNull()).select("path", "file_id", "text"))
    write_epoch(symbols.select("path", "file_id", "line_no", "kind", "name"), f"{out}/symbols", epoch)
    newest.unpersist()
    if is_fold_due(epoch, fold_every):
        spark = batch.sparkSession
        fold_epochs(spark, f"{out}/symbols", SYMBOL_SCHEMA, epoch - 1, lambda rows: _of_newest(spark, rows, out))
        fold_epochs(spark, f"{out}/versions", VERSION_SCHEMA, epoch - 1, lambda rows: newest_versions(rows, "path", "loaded_at", "file_id"))


def _of_newest(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Symbols of each path's newest load; one delivered twice lands in two epochs and is taken from one."""
    versions = read_epochs(spark, f"{out}/versions", VERSION_SCHEMA, keep_epoch=True)
    return rows.join(newest_versions(versions, "path", "loaded_at", "file_id"), ["path", "file_id", "_epoch"], "left_semi")


def start_symbol_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    writer = (
        file_stream(spark, source, schema, max_files_per_trigger).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: _index_batch(df, epoch, out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def current_symbols(spark: SparkSession, out: str) -> DataFrame:
    """path, line_no, kind, name of each path's newest load."""
    return _of_newest(spark, read_epochs(spark, f"{out}/symbols", SYMBOL_SCHEMA, keep_epoch=True), out).select("path", "line_no", "kind", "name")
