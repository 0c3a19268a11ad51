"""Operators over box-score lines: current versions, validation, lateness, corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtbook.functions.columns import status_clean

# A line is late when scraped more than this many microseconds (30 days) after tip-off.
LATE_AFTER_MICROS = 30 * 86_400 * 1_000_000


def current_lines(lines: DataFrame) -> DataFrame:
    """One line per (game_id, player_id): the latest scrape wins.

    Lines with NULL player_id are dropped. Ties on scraped_at go to the largest
    line_id; exact repeats collapse. ``row_number() = 1`` lets Spark keep only
    each key's best row per partition before the shuffle (a partial group limit),
    so re-scrapes and repeats are cut down map-side.
    """
    best_first = Window.partitionBy("game_id", "player_id").orderBy(
        F.col("scraped_at").desc(), F.col("line_id").desc()
    )
    return (
        lines.where(F.col("player_id").isNotNull())
        .withColumn("_rank", F.row_number().over(best_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def scoring_games(lines: DataFrame) -> DataFrame:
    """Lines that count as games: a player and points present (zero points count)."""
    return lines.where(F.col("player_id").isNotNull() & F.col("points").isNotNull())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status_clean``, ``reason`` (first failed rule) and ``valid``.

    Rules in order: no_player, bad_status, error_row, negative (points or
    minutes below 0), minutes_out_of_range (minutes over 60).
    """
    s = status_clean("status")
    reason = (
        F.when(F.col("player_id").isNull(), F.lit("no_player"))
        .when(s.isNull() | ~s.isin("final", "dnp", "inactive", "error"), F.lit("bad_status"))
        .when(s == "error", F.lit("error_row"))
        .when((F.col("points") < 0) | (F.col("minutes") < 0), F.lit("negative"))
        .when(F.col("minutes") > 60, F.lit("minutes_out_of_range"))
    )
    return (
        lines.withColumn("status_clean", s)
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
    )


def late_lines_report(lines: DataFrame) -> DataFrame:
    """Per load batch, the lines scraped more than 30 days after tip-off.

    Copies of a line (same line_id) count once: the distinct count is planned
    as two partial aggregates, never gathering a batch in one task.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("tipoff_at"), F.col("scraped_at"))
    late = lines.select("batch_id", "line_id", "season", delay.alias("delay_us")).where(
        F.col("delay_us") > LATE_AFTER_MICROS
    )
    return late.groupBy("batch_id").agg(
        F.count_distinct("line_id").alias("late_lines"),
        F.min("season").alias("oldest_season"),
        F.floor(F.max("delay_us") / F.lit(86_400 * 1_000_000)).cast("bigint").alias("max_delay_days"),
    )


def rescrape_corrections(lines: DataFrame) -> DataFrame:
    """Game lines whose points changed between the first and last scrape.

    Per (game_id, player_id) with two or more distinct line_ids, the first and
    last lines by (scraped_at, line_id) are compared; NULL counts as a value.
    """
    order_key = F.struct("scraped_at", "line_id", "points")
    per_pair = (
        lines.where(F.col("player_id").isNotNull())
        .groupBy("game_id", "player_id")
        .agg(
            F.min(order_key).alias("first"),
            F.max(order_key).alias("last"),
            F.count_distinct("line_id").alias("scrapes"),
        )
    )
    return per_pair.where(
        (F.col("scrapes") >= 2) & ~F.col("first.points").eqNullSafe(F.col("last.points"))
    ).select(
        "game_id", "player_id",
        F.col("first.points").alias("first_points"),
        F.col("last.points").alias("last_points"),
        "scrapes",
    )
