"""Streaming jobs run to completion over a table folder (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtbook.session import work_dir
from courtbook.sources.tables import read_table, stream_glob
from courtbook.streaming.totals import current_totals, start_player_totals


def player_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player totals maintained by a checkpointed streaming aggregate over game_lines."""
    root = work_dir(spark, "player_totals_stream")
    schema = read_table(spark, data_dir, "game_lines").schema
    query = start_player_totals(spark, stream_glob(data_dir, "game_lines"), schema,
                                f"{root}/totals", f"{root}/checkpoint")
    query.awaitTermination()
    return current_totals(spark, f"{root}/totals")


PLAYER_TOTALS_STREAM_SQL = """
SELECT player_id, CAST(sum(points) AS BIGINT) AS total_points, count(*) AS games_played
FROM game_lines WHERE player_id IS NOT NULL AND points IS NOT NULL GROUP BY player_id
"""
