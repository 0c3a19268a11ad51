"""Box-score lines streamed into staging, invalid lines into a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtbook.operators.lines import classify_lines
from courtbook.sources.layered import LayeredTable
from courtbook.streaming.sinks import file_stream, read_epochs, write_epoch


def _route(batch: DataFrame, epoch: int, staging: str, quarantine: str, columns: list[str]) -> None:
    # Reading and checking the batch's files for each of the two writes takes less than making a copy of it.
    checked = classify_lines(batch)
    write_epoch(checked.where(F.col("valid")).select(*columns), staging, epoch)
    write_epoch(checked.where(~F.col("valid")).select(*columns, "reason"), quarantine, epoch)


def start_lines_to_staging(spark: SparkSession, source: str, schema: T.StructType, staging: str,
                           quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Stream lines; valid ones are staged, the rest quarantined with a reason.

    Valid: a player, status final/dnp/inactive (trimmed, any case), points and
    minutes NULL or not negative, minutes NULL or at most 60. Late rows are
    accepted whatever their scrape time.
    """
    columns = schema.fieldNames()
    writer = (
        file_stream(spark, source, schema, max_files_per_trigger).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: _route(df, epoch, staging, quarantine, columns))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def staged_lines(spark: SparkSession, staging: str, schema: T.StructType) -> DataFrame:
    return read_epochs(spark, staging, schema)


def quarantined_lines(spark: SparkSession, quarantine: str, schema: T.StructType) -> DataFrame:
    # A new schema: StructType.add would change the caller's (often a DataFrame's cached) schema.
    with_reason = T.StructType([*schema.fields, T.StructField("reason", T.StringType())])
    return read_epochs(spark, quarantine, with_reason)


def start_lines_into_table(spark: SparkSession, source: str, schema: T.StructType, table: LayeredTable,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Stream lines into a staging table that batch loads and reviews use, too.

    Each micro-batch is staged under a name made of the checkpoint and its number. One that is
    delivered again after a restart adds nothing, even if its rows were already reviewed and promoted.
    Other steps on the table must go through the same handle while the stream runs.
    """
    columns = schema.fieldNames()
    writer = (
        file_stream(spark, source, schema, max_files_per_trigger).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: table.append(df.select(*columns), batch=f"{checkpoint}#{epoch}"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()
