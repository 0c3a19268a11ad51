"""Statistics jobs over box-score lines, players, teams and season arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.text import clean_person_name
from courtbook.operators import arrays, lines as lines_ops, players as player_ops, teams as team_ops
from courtbook.schema import GAME_LINE_COLUMNS
from courtbook.sources.tables import read_table

# Current lines: the latest scrape per (game, player), as SQL for the result statements below.
_CURRENT = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id
                                 ORDER BY scraped_at DESC, line_id DESC) AS rn
    FROM game_lines WHERE player_id IS NOT NULL)
  WHERE rn = 1)"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_lines")


# --------------------------------------------------------------- totals

def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total points and games per player, 0 and 0 for rostered players without games."""
    return player_ops.player_totals(_lines(spark, data_dir), read_table(spark, data_dir, "players"))


PLAYER_TOTALS_SQL = """
WITH g AS (
  SELECT player_id, CAST(sum(points) AS BIGINT) AS total_points, count(*) AS games_played
  FROM game_lines WHERE player_id IS NOT NULL AND points IS NOT NULL GROUP BY player_id)
SELECT coalesce(p.player_id, g.player_id) AS player_id,
       coalesce(g.total_points, 0) AS total_points, coalesce(g.games_played, 0) AS games_played
FROM (SELECT DISTINCT player_id FROM players) p FULL OUTER JOIN g ON p.player_id = g.player_id
"""


def player_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per game for every rostered player and every other player with games."""
    totals = player_ops.player_totals(_lines(spark, data_dir), read_table(spark, data_dir, "players"))
    return player_ops.average_points(totals).select("player_id", "average_points")


PLAYER_AVERAGE_SQL = """
WITH g AS (
  SELECT player_id, sum(points) AS pts, count(*) AS games
  FROM game_lines WHERE player_id IS NOT NULL AND points IS NOT NULL GROUP BY player_id)
SELECT coalesce(p.player_id, g.player_id) AS player_id,
       CASE WHEN coalesce(g.games, 0) = 0 THEN 0.0 ELSE CAST(g.pts AS DOUBLE) / g.games END AS average_points
FROM (SELECT DISTINCT player_id FROM players) p FULL OUTER JOIN g ON p.player_id = g.player_id
"""


def player_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """points / (minutes * games) per player with games; NULL when minutes are 0 or missing."""
    return player_ops.player_efficiency(_lines(spark, data_dir)).select(
        "player_id", "total_points", "total_minutes", "games_played", "efficiency"
    )


PLAYER_EFFICIENCY_SQL = """
SELECT player_id, CAST(sum(points) AS BIGINT) AS total_points,
       CAST(sum(minutes) AS BIGINT) AS total_minutes, count(*) AS games_played,
       CASE WHEN CAST(sum(minutes) AS DOUBLE) * count(*) = 0 THEN NULL
            ELSE CAST(sum(points) AS DOUBLE) / (CAST(sum(minutes) AS DOUBLE) * count(*)) END AS efficiency
FROM game_lines WHERE player_id IS NOT NULL AND points IS NOT NULL GROUP BY player_id
"""


def player_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's game number, running points and average after every game."""
    return player_ops.running_totals(_lines(spark, data_dir))


PLAYER_RUNNING_TOTALS_SQL = """
WITH g AS (
  SELECT player_id, line_id, points,
         row_number() OVER w AS game_number,
         sum(points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rp
  FROM game_lines WHERE player_id IS NOT NULL AND points IS NOT NULL
  WINDOW w AS (PARTITION BY player_id ORDER BY tipoff_at, line_id))
SELECT player_id, line_id, game_number, CAST(rp AS BIGINT) AS running_points,
       CAST(rp AS DOUBLE) / game_number AS running_average FROM g
"""


def player_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-game rolling points and average for every current game of every player."""
    return player_ops.rolling_average(_lines(spark, data_dir), span=10)


PLAYER_ROLLING_AVERAGE_SQL = f"""
WITH {_CURRENT},
r AS (
  SELECT player_id, game_id,
         sum(points) OVER w AS rp, count(*) OVER w AS rg
  FROM current WHERE points IS NOT NULL
  WINDOW w AS (PARTITION BY player_id ORDER BY tipoff_at, game_id
               ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT player_id, game_id, CAST(rp AS BIGINT) AS rolling_points, CAST(rg AS INTEGER) AS rolling_games,
       CAST(rp AS DOUBLE) / rg AS rolling_average FROM r
"""


def player_scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive current games with 20 or more points, per player."""
    return player_ops.scoring_streaks(_lines(spark, data_dir), threshold=20)


PLAYER_SCORING_STREAKS_SQL = f"""
WITH {_CURRENT},
n AS (
  SELECT player_id, game_id, points,
         row_number() OVER (PARTITION BY player_id ORDER BY tipoff_at, game_id) AS g
  FROM current WHERE points IS NOT NULL),
h AS (
  SELECT *, g - row_number() OVER (PARTITION BY player_id ORDER BY g) AS run_id
  FROM n WHERE points >= 20),
runs AS (
  SELECT player_id, run_id, count(*) AS len, min(g) AS start_g,
         arg_min(game_id, g) AS start_game, sum(points) AS pts
  FROM h GROUP BY player_id, run_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY len DESC, start_g) AS rk FROM runs)
SELECT player_id, len AS longest_streak, start_game AS streak_start_game_id,
       CAST(pts AS BIGINT) AS streak_points
FROM ranked WHERE rk = 1
"""


def player_career_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's highest current-game points, how many games reached it, and the first."""
    return player_ops.career_high(_lines(spark, data_dir))


PLAYER_CAREER_HIGH_SQL = f"""
WITH {_CURRENT},
c AS (SELECT * FROM current WHERE points IS NOT NULL),
m AS (SELECT player_id, max(points) AS high FROM c GROUP BY player_id),
t AS (
  SELECT c.player_id, m.high, c.game_id, c.tipoff_at,
         row_number() OVER (PARTITION BY c.player_id ORDER BY c.tipoff_at, c.game_id) AS rk,
         count(*) OVER (PARTITION BY c.player_id) AS n
  FROM c JOIN m ON c.player_id = m.player_id AND c.points = m.high)
SELECT player_id, high AS high_points, n AS high_games, game_id AS first_game_id,
       tipoff_at AS first_tipoff_at
FROM t WHERE rk = 1
"""


def player_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current-game points, per player."""
    return player_ops.points_quantiles(_lines(spark, data_dir))


def distinct_players_per_season_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct players per season (HyperLogLog, 1% s.d.)."""
    return player_ops.distinct_players_per_season(_lines(spark, data_dir))


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season over current, valid final lines."""
    return player_ops.season_totals(_lines(spark, data_dir))


PLAYER_SEASON_TOTALS_SQL = f"""
WITH {_CURRENT},
c AS (SELECT * FROM current
      WHERE lower(trim(status)) = 'final' AND points IS NOT NULL AND points >= 0
        AND (minutes IS NULL OR minutes BETWEEN 0 AND 60))
SELECT player_id, season, count(*) AS games, CAST(sum(points) AS BIGINT) AS total_points,
       CAST(sum(minutes) AS BIGINT) AS total_minutes,
       CAST(sum(points) AS DOUBLE) / count(*) AS average_points,
       CASE WHEN coalesce(sum(minutes), 0) = 0 THEN NULL
            ELSE CAST(sum(points) AS DOUBLE) / sum(minutes) END AS points_per_minute
FROM c GROUP BY player_id, season
"""


def top_scorers_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest season totals per season over current lines, ties included."""
    return player_ops.top_scorers(_lines(spark, data_dir), k=10)


TOP_SCORERS_PER_SEASON_SQL = f"""
WITH {_CURRENT},
t AS (SELECT season, player_id, CAST(sum(points) AS BIGINT) AS total_points
      FROM current WHERE points IS NOT NULL GROUP BY season, player_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY total_points DESC) AS INTEGER) AS rank FROM t)
SELECT season, player_id, total_points, rank FROM r WHERE rank <= 10
"""


def player_scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per players row: cleaned name, games, points, average and efficiency."""
    return player_ops.scoring_report(
        _lines(spark, data_dir), read_table(spark, data_dir, "players"), clean_person_name
    )


PLAYER_SCORING_REPORT_SQL = f"""
WITH {_CURRENT},
a AS (SELECT player_id, count(*) AS games, sum(points) AS pts, sum(minutes) AS mins
      FROM current WHERE points IS NOT NULL GROUP BY player_id)
SELECT p.player_id,
       trim(regexp_replace(nfc_normalize(p.full_name), '\\s+', ' ', 'g')) AS name,
       coalesce(a.games, 0) AS games, CAST(coalesce(a.pts, 0) AS BIGINT) AS total_points,
       CASE WHEN coalesce(a.games, 0) = 0 THEN 0.0 ELSE CAST(a.pts AS DOUBLE) / a.games END AS average_points,
       CASE WHEN CAST(a.mins AS DOUBLE) * a.games = 0 THEN NULL
            ELSE CAST(a.pts AS DOUBLE) / (CAST(a.mins AS DOUBLE) * a.games) END AS efficiency
FROM players p LEFT JOIN a ON p.player_id = a.player_id
"""


# ---------------------------------------------------------------- teams

def team_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's score per game from its players' current lines, with the winner."""
    return team_ops.team_game_scores(_lines(spark, data_dir), read_table(spark, data_dir, "teams")).drop(
        "opp_team_id")


TEAM_GAME_SCORES_SQL = f"""
WITH {_CURRENT},
s AS (SELECT game_id, team_id, max(season) AS season, CAST(sum(coalesce(points, 0)) AS BIGINT) AS points,
             max(opp_team_id) AS opp_team_id
      FROM current GROUP BY game_id, team_id)
SELECT s.game_id, s.season, s.team_id, t.abbrev, s.points, o.points AS opp_points,
       CASE WHEN s.points = o.points THEN NULL ELSE s.points > o.points END AS won
FROM s LEFT JOIN s o ON o.game_id = s.game_id AND o.team_id = s.opp_team_id
LEFT JOIN teams t ON t.team_id = s.team_id
"""


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses, ties and points per team and season over games both teams played."""
    teams = read_table(spark, data_dir, "teams")
    scores = team_ops.team_game_scores(_lines(spark, data_dir), teams)
    return team_ops.season_standings(scores, teams)


TEAM_SEASON_STANDINGS_SQL = f"""
WITH {_CURRENT},
s AS (SELECT game_id, team_id, max(season) AS season, sum(coalesce(points, 0)) AS points,
             max(opp_team_id) AS opp_team_id
      FROM current GROUP BY game_id, team_id),
g AS (SELECT s.*, o.points AS opp FROM s JOIN s o ON o.game_id = s.game_id AND o.team_id = s.opp_team_id)
SELECT g.team_id, g.season, t.team_name,
       CAST(sum(CASE WHEN points > opp THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN points < opp THEN 1 ELSE 0 END) AS BIGINT) AS losses,
       CAST(sum(CASE WHEN points = opp THEN 1 ELSE 0 END) AS BIGINT) AS ties,
       CAST(sum(points) AS BIGINT) AS points_for, CAST(sum(opp) AS BIGINT) AS points_against
FROM g LEFT JOIN teams t ON t.team_id = g.team_id
GROUP BY g.team_id, g.season, t.team_name
"""


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's record against each opponent over games both teams played."""
    teams = read_table(spark, data_dir, "teams")
    return team_ops.head_to_head(team_ops.team_game_scores(_lines(spark, data_dir), teams), teams)


TEAM_HEAD_TO_HEAD_SQL = f"""
WITH {_CURRENT},
s AS (SELECT game_id, team_id, CAST(sum(coalesce(points, 0)) AS BIGINT) AS points,
             max(opp_team_id) AS opp_team_id
      FROM current GROUP BY game_id, team_id),
g AS (SELECT s.team_id, s.opp_team_id, s.points, o.points AS opp
      FROM s JOIN s o ON o.game_id = s.game_id AND o.team_id = s.opp_team_id)
SELECT g.team_id, t.abbrev, g.opp_team_id, u.abbrev AS opp_abbrev, count(*) AS games,
       CAST(sum(CASE WHEN points > opp THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN points < opp THEN 1 ELSE 0 END) AS BIGINT) AS losses,
       CAST(sum(CASE WHEN points = opp THEN 1 ELSE 0 END) AS BIGINT) AS ties,
       CAST(sum(points) AS BIGINT) AS points_for, CAST(sum(opp) AS BIGINT) AS points_against
FROM g LEFT JOIN teams t ON t.team_id = g.team_id LEFT JOIN teams u ON u.team_id = g.opp_team_id
GROUP BY g.team_id, t.abbrev, g.opp_team_id, u.abbrev
"""


def player_home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, points and average per player at home and away, over current lines."""
    return player_ops.home_away_splits(_lines(spark, data_dir))


PLAYER_HOME_AWAY_SPLITS_SQL = f"""
WITH {_CURRENT},
a AS (SELECT player_id,
             count(*) FILTER (WHERE is_home) AS hg, coalesce(sum(points) FILTER (WHERE is_home), 0) AS hp,
             count(*) FILTER (WHERE NOT is_home) AS ag, coalesce(sum(points) FILTER (WHERE NOT is_home), 0) AS ap
      FROM current WHERE points IS NOT NULL GROUP BY player_id)
SELECT player_id, hg AS home_games, CAST(hp AS BIGINT) AS home_points,
       CASE WHEN hg = 0 THEN 0.0 ELSE CAST(hp AS DOUBLE) / hg END AS home_average,
       ag AS away_games, CAST(ap AS BIGINT) AS away_points,
       CASE WHEN ag = 0 THEN 0.0 ELSE CAST(ap AS DOUBLE) / ag END AS away_average
FROM a
"""


# ------------------------------------------------------------- arrays

def player_array_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, games and points per minute from each per-season array record."""
    return arrays.array_summary(read_table(spark, data_dir, "season_arrays"))


PLAYER_ARRAY_SUMMARY_SQL = """
WITH a AS (
  SELECT record_id, player_name,
         CASE WHEN list_count(coalesce(points, [])) < len(coalesce(points, [])) THEN NULL
              ELSE coalesce(list_sum(points), 0) END AS tp,
         CASE WHEN list_count(coalesce(minutes, [])) < len(coalesce(minutes, [])) THEN NULL
              ELSE coalesce(list_sum(minutes), 0) END AS tm,
         CAST(len(coalesce(points, [])) AS INTEGER) AS games
  FROM season_arrays)
SELECT record_id, player_name, CAST(tp AS BIGINT) AS total_points, CAST(tm AS BIGINT) AS total_minutes,
       games, CASE WHEN tm > 0 THEN CAST(tp AS DOUBLE) / tm ELSE 0.0 END AS efficiency
FROM a
"""


def season_arrays_to_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record and game position, pairing points and minutes by index."""
    return arrays.arrays_to_games(read_table(spark, data_dir, "season_arrays"))


SEASON_ARRAYS_TO_GAMES_SQL = """
WITH n AS (
  SELECT *, greatest(len(coalesce(points, [])), len(coalesce(minutes, []))) AS n FROM season_arrays),
e AS (SELECT record_id, player_id, season, points, minutes, unnest(range(1, n + 1)) AS i FROM n WHERE n > 0)
SELECT record_id, player_id, season, CAST(i AS INTEGER) AS game_no,
       points[i] AS points, minutes[i] AS minutes FROM e
"""


# -------------------------------------------------------------- lines

def game_lines_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current line per (game, player): the latest scrape wins."""
    return lines_ops.current_lines(_lines(spark, data_dir)).select(*GAME_LINE_COLUMNS)


GAME_LINES_DEDUP_LATEST_SQL = f"WITH {_CURRENT} SELECT * FROM current"


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch, the lines scraped more than 30 days after tip-off."""
    return lines_ops.late_lines_report(_lines(spark, data_dir))


LATE_LINES_REPORT_SQL = """
WITH d AS (SELECT DISTINCT line_id, batch_id, season, tipoff_at, scraped_at FROM game_lines),
l AS (SELECT *, epoch_us(scraped_at) - epoch_us(tipoff_at) AS us FROM d)
SELECT batch_id, count(DISTINCT line_id) AS late_lines, min(season) AS oldest_season,
       CAST(floor(max(us) / 86400000000) AS BIGINT) AS max_delay_days
FROM l WHERE us > 2592000000000 GROUP BY batch_id
"""


def rescrape_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game lines whose points changed between the first and last scrape."""
    return lines_ops.rescrape_corrections(_lines(spark, data_dir))


RESCRAPE_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT line_id, game_id, player_id, points, scraped_at
           FROM game_lines WHERE player_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY scraped_at, line_id) AS a,
             row_number() OVER (PARTITION BY game_id, player_id ORDER BY scraped_at DESC, line_id DESC) AS z,
             count(*) OVER (PARTITION BY game_id, player_id) AS n
      FROM d)
SELECT f.game_id, f.player_id, f.points AS first_points, l.points AS last_points, f.n AS scrapes
FROM o f JOIN o l ON f.game_id = l.game_id AND f.player_id = l.player_id AND f.a = 1 AND l.z = 1
WHERE f.n >= 2 AND f.points IS DISTINCT FROM l.points
"""


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's rating per season: its scoring margin adjusted for the strength of its opponents."""
    return team_ops.team_ratings(_lines(spark, data_dir))
