"""Staged loading jobs: load, review, publish and read box-score lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.operators import batches
from courtbook.operators.lines import classify_lines
from courtbook.functions.columns import guarded_ratio, status_clean
from courtbook.plans.staging_replay import kept_lines, load_outcomes, repeated
from courtbook.schema import GAME_LINE_COLUMNS
from courtbook.session import work_dir
from courtbook.sources.layered import LayeredTable
from courtbook.sources.page_cache import PageCache
from courtbook.sources.tables import read_table

BOX_SCORES = "box_scores"
# Published box scores are partitioned by season, the filter most reads carry.
BOX_SCORE_PARTITIONS = ("season",)

# Review rule of the box-score load: lines the scraper marked as errors.
ERROR_LINES = "lower(trim(status)) = 'error'"


def published_box_scores(spark: SparkSession, data_dir: str) -> LayeredTable:
    """Stage every box-score line and promote it: production then holds them all."""
    table = LayeredTable(spark, work_dir(spark, "box_scores"), BOX_SCORES, BOX_SCORE_PARTITIONS)
    table.append(read_table(spark, data_dir, "game_lines"))
    table.promote()
    return table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the published box-score table, bookkeeping hidden."""
    return published_box_scores(spark, data_dir).scan().select(*GAME_LINE_COLUMNS)


# Filter of the published box scores: high-scoring games of three seasons.
SCAN_PREDICATE = "season BETWEEN 2001 AND 2003 AND points >= 30"


def table_scan_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rows where the predicate is TRUE (NULL results left out)."""
    return published_box_scores(spark, data_dir).scan(SCAN_PREDICATE).select(*GAME_LINE_COLUMNS)


TABLE_SCAN_SQL = "SELECT * FROM game_lines"
TABLE_SCAN_WHERE_SQL = "SELECT * FROM game_lines WHERE season BETWEEN 2001 AND 2003 AND points >= 30"


def scoring_summary(lines: DataFrame) -> DataFrame:
    """Per player with at least one line: points, games, average and efficiency."""
    games = lines.where(F.col("player_id").isNotNull()).select(
        "player_id",
        F.when(F.col("points").isNotNull(), F.col("points")).alias("points"),
        F.when(F.col("points").isNotNull(), F.col("minutes")).alias("minutes"),
        F.col("points").isNotNull().cast("bigint").alias("is_game"),
    )
    agg = games.groupBy("player_id").agg(
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("total_points"),
        F.sum("is_game").alias("games_played"),
        F.sum("minutes").alias("minutes"),
    )
    return agg.select(
        "player_id", "total_points", "games_played",
        F.when(F.col("games_played") == 0, F.lit(0.0))
        .otherwise(F.col("total_points").cast("double") / F.col("games_played")).alias("average_points"),
        guarded_ratio(F.col("total_points"), F.col("minutes").cast("double") * F.col("games_played"))
        .alias("efficiency"),
    )


def box_score_load_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines into staging, drop error lines in review, publish, report scoring.

    Staging ends empty and production holds exactly the kept lines; the
    report reads production back, so repeated lines count each time.
    """
    table = LayeredTable(spark, work_dir(spark, "box_score_load_publish"), BOX_SCORES, BOX_SCORE_PARTITIONS)
    table.append(read_table(spark, data_dir, "game_lines"))
    table.delete_where(ERROR_LINES)
    table.promote()
    return scoring_summary(table.production())


BOX_SCORE_LOAD_PUBLISH_SQL = """
WITH kept AS (SELECT * FROM game_lines
              WHERE (lower(trim(status)) = 'error') IS NOT TRUE AND player_id IS NOT NULL),
a AS (SELECT player_id, coalesce(sum(points), 0) AS pts, count(points) AS games,
             sum(CASE WHEN points IS NOT NULL THEN minutes END) AS mins
      FROM kept GROUP BY player_id)
SELECT player_id, CAST(pts AS BIGINT) AS total_points, games AS games_played,
       CASE WHEN games = 0 THEN 0.0 ELSE CAST(pts AS DOUBLE) / games END AS average_points,
       CASE WHEN CAST(mins AS DOUBLE) * games = 0 THEN NULL
            ELSE CAST(pts AS DOUBLE) / (CAST(mins AS DOUBLE) * games) END AS efficiency
FROM a
"""


def replayed_box_scores(spark: SparkSession, data_dir: str) -> LayeredTable:
    """The box-score table as the staging log leaves it.

    The final staging and production contents are computed in one pass (see
    ``plans.staging_replay``) and written to a fresh table. A line that the log
    added several times is stored once, with its number of ``copies``.
    """
    lines = read_table(spark, data_dir, "game_lines")
    kept = kept_lines(read_table(spark, data_dir, "stage_actions"), lines, BOX_SCORES)
    table = LayeredTable(spark, work_dir(spark, "replayed_box_scores"), BOX_SCORES, BOX_SCORE_PARTITIONS)
    table.append(kept.where(F.col("layer") == "production").select(*GAME_LINE_COLUMNS, "copies"))
    table.promote()
    table.append(kept.where(F.col("layer") == "staging").select(*GAME_LINE_COLUMNS, "copies"))
    return table


def stage_action_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the box_scores staging log; return both layers' rows with ``layer``."""
    table = replayed_box_scores(spark, data_dir)
    both = table.production().withColumn("layer", F.lit("production")).unionByName(
        table.staged().withColumn("layer", F.lit("staging"))
    )
    return repeated(both).select("layer", *GAME_LINE_COLUMNS)


def layer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest batch and row counts of the stored page cache, staging and production.

    Tells an operator where each layer stands after the recorded fetches were
    cached and the staging log was replayed.
    """
    cache = PageCache(spark, work_dir(spark, "layer_progress"))
    cache.write(read_table(spark, data_dir, "page_cache"))
    table = replayed_box_scores(spark, data_dir)
    return batches.layer_progress({"cache": cache.stored(), "staging": table.staged(), "production": table.production()})


def stage_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per append or replace call of the box_scores log: where its rows ended up.

    For reviewers: of the rows each load added, how many were deleted in
    review, dropped by a truncation or unconditional delete, promoted to
    production, or are still staged after the whole log.
    """
    return load_outcomes(
        read_table(spark, data_dir, "stage_actions"), read_table(spark, data_dir, "game_lines"), BOX_SCORES
    )


def game_lines_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid lines and quarantine invalid ones with the first rule they fail.

    Returns one row per input line (repeats included): line_id, valid, reason,
    status_clean -- read back from the staging table and the quarantine.
    """
    root = work_dir(spark, "game_lines_validate")
    checked = classify_lines(read_table(spark, data_dir, "game_lines")).cache()
    table = LayeredTable(spark, root, BOX_SCORES)
    table.append(checked.where(F.col("valid")).select(*GAME_LINE_COLUMNS))
    checked.where(~F.col("valid")).select(*GAME_LINE_COLUMNS, "reason").write.mode(
        "overwrite").parquet(f"{root}/quarantine")
    checked.unpersist()
    staged = table.staged().select(
        "line_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"),
        status_clean("status").alias("status_clean"),
    )
    quarantined = spark.read.parquet(f"{root}/quarantine").select(
        "line_id", F.lit(False).alias("valid"), "reason", status_clean("status").alias("status_clean"),
    )
    return staged.unionByName(quarantined)


GAME_LINES_VALIDATE_SQL = """
WITH c AS (SELECT line_id, player_id, points, minutes, lower(trim(status)) AS s FROM game_lines),
r AS (SELECT line_id, s,
        CASE WHEN player_id IS NULL THEN 'no_player'
             WHEN s IS NULL OR s NOT IN ('final', 'dnp', 'inactive', 'error') THEN 'bad_status'
             WHEN s = 'error' THEN 'error_row'
             WHEN points < 0 OR minutes < 0 THEN 'negative'
             WHEN minutes > 60 THEN 'minutes_out_of_range' END AS reason
      FROM c)
SELECT line_id, reason IS NULL AS valid, reason, s AS status_clean FROM r
"""
