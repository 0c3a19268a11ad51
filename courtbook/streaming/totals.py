"""Player totals kept current as box-score lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtbook.operators.lines import scoring_games
from courtbook.streaming.sinks import FOLD_EVERY, file_stream, fold_epochs, is_fold_due, read_epochs, write_epoch

TOTALS_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("total_points", T.LongType()),
    T.StructField("games_played", T.LongType()),
])


def write_totals(totals: DataFrame, epoch: int, out: str, fold_every: int = FOLD_EVERY) -> None:
    """Write the changed totals of a micro-batch; now and then fold the earlier ones into a base table."""
    write_epoch(totals, out, epoch)
    if is_fold_due(epoch, fold_every):
        fold_epochs(totals.sparkSession, out, TOTALS_SCHEMA, epoch - 1, _latest)


def start_player_totals(spark: SparkSession, source: str, schema: T.StructType, out: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the streaming aggregate; totals live in the checkpointed state store.

    Update mode emits only players whose totals changed in a micro-batch;
    each emission is written to its epoch's folder. Order of arrival does not
    matter for sums and counts, so late lines simply count and no watermark
    is needed; the state holds two numbers per player.
    """
    lines = file_stream(spark, source, schema, max_files_per_trigger)
    totals = scoring_games(lines).groupBy("player_id").agg(
        F.sum("points").alias("total_points"), F.count(F.lit(1)).alias("games_played")
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: write_totals(df, epoch, out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def _latest(updates: DataFrame) -> DataFrame:
    latest = updates.groupBy("player_id").agg(F.max(F.struct("_epoch", "total_points", "games_played")).alias("v"))
    return latest.select("player_id", "v.*")


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """Each player's latest emitted totals (the highest epoch that updated it)."""
    return _latest(read_epochs(spark, out, TOTALS_SCHEMA, keep_epoch=True)).drop("_epoch")
