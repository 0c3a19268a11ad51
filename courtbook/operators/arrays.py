"""Per-season arrays of points and minutes, as a scraper hands them over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _array_total(arr: str) -> Column:
    # NULL array counts as empty; a NULL element makes the whole total NULL.
    return F.aggregate(
        F.coalesce(F.col(arr), F.array().cast("array<bigint>")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )


def array_summary(records: DataFrame) -> DataFrame:
    """Totals, games and points per minute for each record; no shuffle."""
    total_points = _array_total("points")
    total_minutes = _array_total("minutes")
    return records.select(
        "record_id",
        "player_name",
        total_points.alias("total_points"),
        total_minutes.alias("total_minutes"),
        F.coalesce(F.array_size("points"), F.lit(0)).cast("int").alias("games"),
    ).withColumn(
        "efficiency",
        F.when(F.col("total_minutes") > 0,
               F.col("total_points").cast("double") / F.col("total_minutes"))
        .otherwise(F.lit(0.0)),
    )


def arrays_to_games(records: DataFrame) -> DataFrame:
    """One row per record and game position, pairing points and minutes by index."""
    n = F.greatest(
        F.coalesce(F.array_size("points"), F.lit(0)), F.coalesce(F.array_size("minutes"), F.lit(0))
    )
    with_n = records.withColumn("_n", n).where(F.col("_n") > 0)
    exploded = with_n.select(
        "record_id", "player_id", "season", "points", "minutes",
        F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("game_no"),
    )
    return exploded.select(
        "record_id", "player_id", "season",
        F.col("game_no").cast("int").alias("game_no"),
        F.try_element_at("points", F.col("game_no")).alias("points"),
        F.try_element_at("minutes", F.col("game_no")).alias("minutes"),
    )
