"""Team results summed from players' current lines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.operators.lines import current_lines


def team_game_scores(lines: DataFrame, teams: DataFrame) -> DataFrame:
    """Each team's points per game, the opponent's points and whether it won.

    The opponent is the ``opp_team_id`` its lines name, so the opponent's sum
    is found by an equi-join on (game_id, team_id), unique on both sides --
    no pairing of all teams within a game.
    """
    scores = (
        current_lines(lines)
        .groupBy("game_id", "team_id")
        .agg(
            F.max("season").alias("season"),
            F.sum(F.coalesce("points", F.lit(0))).alias("points"),
            F.max("opp_team_id").alias("opp_team_id"),
        )
    )
    opp = scores.select(
        "game_id", F.col("team_id").alias("opp_team_id"), F.col("points").alias("opp_points")
    )
    names = teams.select("team_id", "abbrev")
    with_opp = scores.join(opp, ["game_id", "opp_team_id"], "left")
    return with_opp.join(names, "team_id", "left").select(
        "game_id", "season", "team_id", "abbrev", "opp_team_id", "points", "opp_points",
        F.when(F.col("points") != F.col("opp_points"), F.col("points") > F.col("opp_points"))
        .alias("won"),
    )


def season_standings(scores: DataFrame, teams: DataFrame) -> DataFrame:
    """Wins, losses, ties and points per team and season; only games both teams played."""
    counted = scores.where(F.col("opp_points").isNotNull())
    agg = counted.groupBy("team_id", "season").agg(
        F.sum((F.col("points") > F.col("opp_points")).cast("bigint")).alias("wins"),
        F.sum((F.col("points") < F.col("opp_points")).cast("bigint")).alias("losses"),
        F.sum((F.col("points") == F.col("opp_points")).cast("bigint")).alias("ties"),
        F.sum("points").alias("points_for"),
        F.sum("opp_points").alias("points_against"),
    )
    names = teams.select("team_id", "team_name")
    return agg.join(names, "team_id", "left").select(
        "team_id", "season", "team_name", "wins", "losses", "ties", "points_for", "points_against"
    )


def head_to_head(scores: DataFrame, teams: DataFrame) -> DataFrame:
    """Record of each team against each opponent over games both teams played.

    One aggregate keyed by (team, opponent): a pair of teams is one group of
    at most one row per game between them, combined map-side.
    """
    counted = scores.where(F.col("opp_points").isNotNull())
    agg = counted.groupBy("team_id", "opp_team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum((F.col("points") > F.col("opp_points")).cast("bigint")).alias("wins"),
        F.sum((F.col("points") < F.col("opp_points")).cast("bigint")).alias("losses"),
        F.sum((F.col("points") == F.col("opp_points")).cast("bigint")).alias("ties"),
        F.sum("points").alias("points_for"),
        F.sum("opp_points").alias("points_against"),
    )
    names = teams.select("team_id", "abbrev")
    opp_names = names.select(F.col("team_id").alias("opp_team_id"), F.col("abbrev").alias("opp_abbrev"))
    return agg.join(names, "team_id", "left").join(opp_names, "opp_team_id", "left").select(
        "team_id", "abbrev", "opp_team_id", "opp_abbrev", "games", "wins", "losses", "ties",
        "points_for", "points_against",
    )


def _rated(pairs: pd.DataFrame) -> pd.DataFrame:
    """One season's ratings from the games and summed margin of each team against each opponent."""
    teams, own = np.unique(pairs["team_id"], return_inverse=True)
    other = np.searchsorted(teams, pairs["opp_team_id"])
    games, margin = np.zeros(len(teams)), np.zeros(len(teams))
    np.add.at(games, own, pairs["games"])
    np.add.at(margin, own, pairs["margin"])
    equations = np.diag(games)
    np.subtract.at(equations, (own, other), pairs["games"])
    # The solutions differ by one number per group of linked teams; the shortest averages 0 over each.
    rating = np.linalg.lstsq(equations, margin, rcond=1e-12)[0]
    average = margin / games
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team_id": teams, "games": games.astype("int64"),
                         "average_margin": average, "schedule": rating - average, "rating": rating})


def team_ratings(lines: DataFrame) -> DataFrame:
    """Each team's scoring margin per season, adjusted for the strength of its opponents.

    ``rating`` is the average margin plus ``schedule``, the average rating of the opponents, for all teams
    of a season at once; it averages 0 over teams linked by games. Games with current lines of exactly two
    teams count. They are summed per pair of opponents before a season's equations are solved in
    one task, which therefore holds a league's pairs of teams, however many games were played.
    """
    scores = (
        current_lines(lines).groupBy("game_id", "team_id")
        .agg(F.max("season").alias("season"), F.sum(F.coalesce("points", F.lit(0))).alias("points"))
    )
    low, high = F.col("low"), F.col("high")
    games = (
        scores.groupBy("game_id")
        .agg(F.count("*").alias("teams"), F.max("season").alias("season"),
             F.min(F.struct("team_id", "points")).alias("low"), F.max(F.struct("team_id", "points")).alias("high"))
        .where("teams = 2")
    )
    sides = F.explode(F.array(*(
        F.struct(a["team_id"].alias("team_id"), b["team_id"].alias("opp_team_id"), (a["points"] - b["points"]).alias("margin"))
        for a, b in ((low, high), (high, low)))))
    pairs = (
        games.select("season", sides.alias("side")).groupBy("season", "side.team_id", "side.opp_team_id")
        .agg(F.count("*").alias("games"), F.sum("side.margin").alias("margin"))
    )
    return pairs.groupBy("season").applyInPandas(
        _rated, "season int, team_id long, games long, average_margin double, schedule double, rating double")
