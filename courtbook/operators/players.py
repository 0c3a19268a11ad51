"""Player statistics: totals, averages, efficiency, running and rolling figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.functions.columns import guarded_ratio, status_clean
from courtbook.operators.lines import current_lines, scoring_games
from courtbook.operators.prefix import day_chunk, running_sums


def player_totals(lines: DataFrame, roster: DataFrame | None = None) -> DataFrame:
    """Total points and games per player; rostered players without games get 0 and 0.

    Every line with a player and points is a game, repeats included. The
    aggregate combines map-side, so a player with many lines costs nothing extra.
    """
    agg = scoring_games(lines).groupBy("player_id").agg(
        F.sum("points").alias("total_points"),
        F.count(F.lit(1)).alias("games_played"),
    )
    if roster is None:
        return agg
    ids = roster.select("player_id").where(F.col("player_id").isNotNull()).distinct()
    return ids.join(agg, "player_id", "full").select(
        "player_id",
        F.coalesce("total_points", F.lit(0)).cast("bigint").alias("total_points"),
        F.coalesce("games_played", F.lit(0)).cast("bigint").alias("games_played"),
    )


def average_points(totals: DataFrame) -> DataFrame:
    """Points per game from ``player_totals``; 0.0 with no games."""
    return totals.withColumn(
        "average_points",
        F.when(F.col("games_played") == 0, F.lit(0.0)).otherwise(
            F.col("total_points").cast("double") / F.col("games_played")
        ),
    )


def player_efficiency(lines: DataFrame) -> DataFrame:
    """points / (minutes * games) per player with games.

    Minutes are summed over games only (NULLs skipped); zero or NULL minutes
    give NULL instead of a division error. The product is formed in DOUBLE so
    very active players cannot overflow BIGINT.
    """
    agg = scoring_games(lines).groupBy("player_id").agg(
        F.sum("points").alias("total_points"),
        F.sum("minutes").alias("total_minutes"),
        F.count(F.lit(1)).alias("games_played"),
    )
    return agg.withColumn(
        "efficiency",
        guarded_ratio(F.col("total_points"),
                      F.col("total_minutes").cast("double") * F.col("games_played")),
    )


def running_totals(lines: DataFrame, chunk=None) -> DataFrame:
    """Each player's game number, running points and average after every game.

    Games are ordered by tipoff_at then line_id. Computed with chunked prefix
    sums so no player's games are gathered in one task.
    """
    games = scoring_games(lines).select("player_id", "line_id", "tipoff_at", "points")
    out = running_sums(
        games, "player_id", [F.col("tipoff_at"), F.col("line_id")],
        chunk if chunk is not None else day_chunk("tipoff_at"),
        {"game_number": F.lit(1).cast("bigint"), "running_points": F.col("points")},
    )
    return out.select(
        "player_id", "line_id", "game_number", "running_points",
        (F.col("running_points").cast("double") / F.col("game_number")).alias("running_average"),
    )


def _numbered_current_games(lines: DataFrame, extra_sums: dict | None = None) -> DataFrame:
    """Current lines with points, numbered 1.. per player by (tipoff_at, game_id)."""
    games = current_lines(lines).where(F.col("points").isNotNull()).select(
        "player_id", "game_id", "tipoff_at", "points"
    )
    sums = {"game_no": F.lit(1).cast("bigint"), "points_to_date": F.col("points")}
    sums.update(extra_sums or {})
    return running_sums(
        games, "player_id", [F.col("tipoff_at"), F.col("game_id")], day_chunk("tipoff_at"), sums
    )


def rolling_average(lines: DataFrame, span: int = 10) -> DataFrame:
    """Sum and average of points over each game and up to ``span - 1`` before it.

    With game numbers g and running points S(g) per player, the window sum is
    S(g) - S(g - span): a join on (player_id, game number), which is unique per
    row and so spreads evenly however many games one player has.
    """
    # Both sides share one subtree; Spark reuses its shuffles instead of recomputing.
    numbered = _numbered_current_games(lines)
    earlier = numbered.select(
        "player_id",
        (F.col("game_no") + span).alias("game_no"),
        F.col("points_to_date").alias("points_before_window"),
    )
    joined = numbered.join(earlier, ["player_id", "game_no"], "left")
    rolling_points = F.col("points_to_date") - F.coalesce("points_before_window", F.lit(0))
    rolling_games = F.least(F.col("game_no"), F.lit(span)).cast("int")
    return joined.select(
        "player_id", "game_id",
        rolling_points.alias("rolling_points"),
        rolling_games.alias("rolling_games"),
        (rolling_points.cast("double") / rolling_games).alias("rolling_average"),
    )


def scoring_streaks(lines: DataFrame, threshold: int = 20) -> DataFrame:
    """Longest run of consecutive current games with at least ``threshold`` points.

    Gaps and islands: with g the game number and q the count of qualifying
    games so far, qualifying games of one run share g - q. Runs are then plain
    aggregates; ties between equally long runs go to the earliest.
    """
    hit = (F.col("points") >= threshold).cast("bigint")
    numbered = _numbered_current_games(lines, {"hits_to_date": hit})
    runs = (
        numbered.where(F.col("points") >= threshold)
        .withColumn("run_id", F.col("game_no") - F.col("hits_to_date"))
        .groupBy("player_id", "run_id")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min(F.struct("game_no", "game_id")).alias("start"),
            F.sum("points").alias("run_points"),
        )
    )
    best = runs.groupBy("player_id").agg(
        F.max(F.struct(
            F.col("length"), (-F.col("start.game_no")).alias("neg_start"),
            F.col("start.game_id").alias("game_id"), F.col("run_points"),
        )).alias("best")
    )
    return best.select(
        "player_id",
        F.col("best.length").alias("longest_streak"),
        F.col("best.game_id").alias("streak_start_game_id"),
        F.col("best.run_points").alias("streak_points"),
    )


def career_high(lines: DataFrame) -> DataFrame:
    """Each player's highest points in a current game, how often, and when first.

    First aggregated per (player, points value) -- few distinct values per
    player -- then the top value per player is picked; no join back to lines.
    """
    games = current_lines(lines).where(F.col("points").isNotNull())
    per_value = games.groupBy("player_id", "points").agg(
        F.count(F.lit(1)).alias("games"),
        F.min(F.struct("tipoff_at", "game_id")).alias("first"),
    )
    top = per_value.groupBy("player_id").agg(
        F.max(F.struct("points", "games", "first")).alias("top")
    )
    return top.select(
        "player_id",
        F.col("top.points").alias("high_points"),
        F.col("top.games").alias("high_games"),
        F.col("top.first.game_id").alias("first_game_id"),
        F.col("top.first.tipoff_at").alias("first_tipoff_at"),
    )


def points_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of points over current games.

    ``percentile_approx`` keeps a mergeable sketch per player, combined
    map-side; each answer is an actual value whose rank is within n/accuracy.
    """
    games = current_lines(lines).where(F.col("points").isNotNull())
    q = games.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.percentile_approx("points", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "player_id", "games",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


def home_away_splits(lines: DataFrame) -> DataFrame:
    """Per player over current games: games, points and average at home and away.

    One aggregate with conditional sums, so both venues come from a single
    map-side-combined pass instead of a pivot. A venue without games has 0
    games, 0 points and a 0.0 average.
    """
    games = current_lines(lines).where(F.col("points").isNotNull())
    home = F.col("is_home")
    agg = games.groupBy("player_id").agg(
        F.count(F.when(home, F.lit(1))).alias("home_games"),
        F.coalesce(F.sum(F.when(home, F.col("points"))), F.lit(0)).cast("bigint").alias("home_points"),
        F.count(F.when(~home, F.lit(1))).alias("away_games"),
        F.coalesce(F.sum(F.when(~home, F.col("points"))), F.lit(0)).cast("bigint").alias("away_points"),
    )

    def average(points: str, n: str) -> Column:
        return F.when(F.col(n) == 0, F.lit(0.0)).otherwise(F.col(points).cast("double") / F.col(n))

    return agg.select(
        "player_id", "home_games", "home_points", average("home_points", "home_games").alias("home_average"),
        "away_games", "away_points", average("away_points", "away_games").alias("away_average"),
    )


def distinct_players_per_season(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct players per season (relative s.d. ``rsd``)."""
    return (
        lines.where(F.col("player_id").isNotNull())
        .groupBy("season")
        .agg(F.approx_count_distinct("player_id", rsd).alias("players"))
    )


def season_totals(lines: DataFrame) -> DataFrame:
    """Per player and season over current, valid final lines."""
    cur = current_lines(lines).where(
        (status_clean("status") == "final")
        & F.col("points").isNotNull() & (F.col("points") >= 0)
        & (F.col("minutes").isNull() | F.col("minutes").between(0, 60))
    )
    agg = cur.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("points").alias("total_points"),
        F.sum("minutes").alias("total_minutes"),
    )
    return agg.select(
        "player_id", "season", "games", "total_points", "total_minutes",
        (F.col("total_points").cast("double") / F.col("games")).alias("average_points"),
        guarded_ratio(F.col("total_points"), F.col("total_minutes")).alias("points_per_minute"),
    )


def top_scorers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest season totals per season over current lines; ties share a rank.

    ``rank() <= k`` is planned with a partial group limit: each partition keeps
    only its local top before rows are shuffled by season.
    """
    from pyspark.sql import Window

    totals = (
        current_lines(lines).where(F.col("points").isNotNull())
        .groupBy("season", "player_id").agg(F.sum("points").alias("total_points"))
    )
    by_points = Window.partitionBy("season").orderBy(F.col("total_points").desc())
    return (
        totals.withColumn("rank", F.rank().over(by_points))
        .where(F.col("rank") <= k)
        .select("season", "player_id", "total_points", F.col("rank").cast("int").alias("rank"))
    )


def scoring_report(lines: DataFrame, players: DataFrame, clean_name) -> DataFrame:
    """One row per players row: cleaned name and current-line scoring figures."""
    from courtbook.session import ship_package

    ship_package(players.sparkSession)
    games = current_lines(lines).where(F.col("points").isNotNull())
    agg = games.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("points").alias("total_points"),
        F.sum("minutes").alias("total_minutes"),
    )
    joined = players.select("player_id", "full_name").join(agg, "player_id", "left")
    games_col = F.coalesce("games", F.lit(0)).cast("bigint")
    points_col = F.coalesce("total_points", F.lit(0)).cast("bigint")
    return joined.select(
        "player_id",
        clean_name(F.col("full_name")).alias("name"),
        games_col.alias("games"),
        points_col.alias("total_points"),
        F.when(games_col == 0, F.lit(0.0)).otherwise(points_col.cast("double") / games_col)
        .alias("average_points"),
        guarded_ratio(points_col, F.col("total_minutes").cast("double") * games_col).alias("efficiency"),
    )
