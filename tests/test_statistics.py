"""Player statistics on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from courtbook.operators import arrays, players
from courtbook.operators.prefix import running_sums


def _lines(spark, rows):
    schema = ("line_id long, game_id long, player_id long, tipoff_at timestamp_ntz, "
              "scraped_at timestamp_ntz, points long, minutes long, status string, season int")
    return spark.createDataFrame(rows, schema)


def _ts(day):
    import datetime as dt
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day)


def test_efficiency_values(spark):
    # points / (minutes * games); zero minutes give NULL instead of an error.
    rows = []
    lid = 0
    for pid, pts, mins, games in [(1, 100, 200, 5), (2, 250, 300, 10), (3, 150, 240, 6), (4, 100, 0, 5)]:
        for g in range(games):
            lid += 1
            rows.append((lid, lid, pid, _ts(g), _ts(g), pts if g == 0 else 0, mins if g == 0 else 0, "final", 2020))
    got = {r.player_id: r.efficiency for r in players.player_efficiency(_lines(spark, rows)).collect()}
    assert got[1] == pytest.approx(0.1)
    assert got[2] == pytest.approx(0.08333333333333333)
    assert round(got[3], 4) == 0.1042
    assert got[4] is None


def test_totals_running_and_average(spark):
    rows = [
        (1, 1, 2, _ts(1), _ts(1), 24, 30, "final", 2020),
        (2, 2, 2, _ts(2), _ts(2), 35, 30, "final", 2020),
        (3, 3, 3, _ts(1), _ts(1), 30, 30, "final", 2020),
        (4, 4, 3, _ts(2), _ts(2), 25, 30, "final", 2020),
        (5, 5, 4, _ts(1), _ts(1), 0, 30, "final", 2020),
        (6, 6, 4, _ts(2), _ts(2), 10, 30, "final", 2020),
        (7, 7, 4, _ts(3), _ts(3), None, None, "dnp", 2020),      # not a game
        (8, 8, None, _ts(3), _ts(3), 40, 30, "final", 2020),     # no player
    ]
    roster = spark.createDataFrame([(1,), (2,), (3,), (4,)], "player_id long")
    lines = _lines(spark, rows)
    totals = {r.player_id: (r.total_points, r.games_played)
              for r in players.player_totals(lines, roster).collect()}
    assert totals == {1: (0, 0), 2: (59, 2), 3: (55, 2), 4: (10, 2)}
    avg = {r.player_id: r.average_points
           for r in players.average_points(players.player_totals(lines, roster)).collect()}
    assert avg == {1: 0.0, 2: 29.5, 3: 27.5, 4: 5.0}
    running = sorted((r.player_id, r.game_number, r.running_points)
                     for r in players.running_totals(lines).where("player_id = 2").collect())
    assert running == [(2, 1, 24), (2, 2, 59)]


def test_running_sums_match_a_plain_window(spark):
    # A skewed key spread over many chunks must give the same prefix sums as one window.
    import random
    rnd = random.Random(7)
    rows = [(k, rnd.randint(0, 500), rnd.randint(-5, 40)) for k in [1] * 400 + [2] * 30 + [3]]
    df = spark.createDataFrame([(k, t, v, i) for i, (k, t, v) in enumerate(rows)],
                               "k long, t long, v long, i long")
    got = running_sums(df, "k", [F.col("t"), F.col("i")], F.floor(F.col("t") / 7),
                       {"s": F.col("v"), "n": F.lit(1)})
    got = {(r.k, r.i): (r.s, r.n) for r in got.collect()}
    want = {}
    for k in {r[0] for r in rows}:
        acc, n = 0, 0
        ordered = sorted(((rk, t, v, i) for i, (rk, t, v) in enumerate(rows) if rk == k),
                         key=lambda x: (x[1], x[3]))
        for key, t, v, i in ordered:
            acc += v
            n += 1
            want[(key, i)] = (acc, n)
    assert got == want


def test_streaks_and_rolling_against_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = []
    lid = 0
    for pid in (1, 2, 3):
        for g in range(60 if pid == 1 else 12):
            lid += 1
            pts = rnd.choice([5, 20, 25, 31, None]) if pid != 3 else 19
            rows.append((lid, 1000 + g, pid, _ts(g // 2), _ts(g), pts, 30, "final", 2020))
    # a rescrape with corrected points and an exact repeat
    rows.append((lid + 1, 1000, 1, _ts(0), _ts(100), 40, 30, "final", 2020))
    rows.append(rows[-1])
    lines = _lines(spark, rows)
    current = {}
    for r in rows:
        key = (r[1], r[2])
        if key not in current or (r[4], r[0]) > (current[key][4], current[key][0]):
            current[key] = r
    by_player = {}
    for r in sorted(current.values(), key=lambda r: (r[3], r[1])):
        if r[5] is not None:
            by_player.setdefault(r[2], []).append(r)
    want_streak, want_roll = {}, {}
    for pid, games in by_player.items():
        best = None
        i = 0
        while i < len(games):
            if games[i][5] >= 20:
                j = i
                while j < len(games) and games[j][5] >= 20:
                    j += 1
                cand = (j - i, games[i][1], sum(g[5] for g in games[i:j]))
                if best is None or cand[0] > best[0]:
                    best = cand
                i = j
            else:
                i += 1
        if best:
            want_streak[pid] = best
        for n, g in enumerate(games):
            window = games[max(0, n - 9): n + 1]
            want_roll[(pid, g[1])] = (sum(x[5] for x in window), len(window))
    got_streak = {r.player_id: (r.longest_streak, r.streak_start_game_id, r.streak_points)
                  for r in players.scoring_streaks(lines).collect()}
    assert got_streak == want_streak
    got_roll = {(r.player_id, r.game_id): (r.rolling_points, r.rolling_games)
                for r in players.rolling_average(lines).collect()}
    assert got_roll == want_roll


def test_quantiles_are_actual_values_within_rank_tolerance(spark, sf01):
    from courtbook.jobs import stats
    from courtbook.operators.lines import current_lines
    from courtbook.sources.tables import read_table
    import math
    got = {r.player_id: r for r in stats.player_points_quantiles(spark, sf01).collect()}
    cur = current_lines(read_table(spark, sf01, "game_lines")).where("points is not null")
    values = {}
    for r in cur.select("player_id", "points").collect():
        values.setdefault(r.player_id, []).append(r.points)
    for pid, pts in values.items():
        pts.sort()
        n = len(pts)
        assert got[pid].games == n
        for q, v in ((0.5, got[pid].p50), (0.9, got[pid].p90)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(pts) if x == v]
            assert ranks, (pid, q, v)
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_players_estimate_within_five_percent(spark, sf01):
    from courtbook.jobs import stats
    import duckdb
    got = {r.season: r.players for r in stats.distinct_players_per_season_approx(spark, sf01).collect()}
    exact = dict(duckdb.sql(
        f"select season, count(distinct player_id) from '{sf01}/game_lines.parquet' "
        "where player_id is not null group by 1").fetchall())
    assert set(got) == set(exact)
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n


def test_array_summary_and_flattening(spark):
    rows = [
        (1, "a", [24, 35, 42], [38, 42, 45]),
        (2, "b", [25, 30], [40, 38]),
        (3, None, None, None),
        (4, "d", [10, 20], [15]),
        (5, "e", [10], [-5]),
        (6, "f", [1, None], [3]),
        (7, "g", [], []),
    ]
    df = spark.createDataFrame(rows, "record_id long, player_name string, points array<bigint>, minutes array<bigint>")
    got = {r.record_id: (r.total_points, r.total_minutes, r.games, r.efficiency)
           for r in arrays.array_summary(df).collect()}
    assert got[1][:3] == (101, 125, 3) and got[1][3] == pytest.approx(0.808)
    assert got[2][3] == pytest.approx(55 / 78)
    assert got[3] == (0, 0, 0, 0.0)
    assert got[4] == (30, 15, 2, 2.0)
    assert got[5] == (10, -5, 1, 0.0)
    assert got[6] == (None, 3, 2, None)
    flat = sorted((r.record_id, r.game_no, r.points, r.minutes)
                  for r in arrays.arrays_to_games(df.withColumn("player_id", F.lit(1)).withColumn("season", F.lit(2020))).collect())
    assert [x for x in flat if x[0] == 4] == [(4, 1, 10, 15), (4, 2, 20, None)]
    assert not [x for x in flat if x[0] in (3, 7)]


def test_last_running_total_equals_totals(spark, sf01):
    # The running figures after each player's last game agree with the plain totals,
    # the busiest (skewed) player included.
    from courtbook.sources.tables import read_table

    lines = read_table(spark, sf01, "game_lines")
    last = (players.running_totals(lines).groupBy("player_id")
            .agg(F.max(F.struct("game_number", "running_points")).alias("last"))
            .select("player_id", F.col("last.game_number").alias("games"),
                    F.col("last.running_points").alias("points")))
    totals = players.player_totals(lines).select(
        "player_id", F.col("games_played").alias("games"), F.col("total_points").alias("points"))
    a = sorted(tuple(r) for r in last.collect())
    b = sorted(tuple(r) for r in totals.collect())
    assert a == b and any(r[0] == 77 for r in a)
