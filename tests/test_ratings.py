"""Team ratings on small seasons made up for the tests."""

import datetime as dt

import pytest

from courtbook.operators.teams import team_ratings

DAY = dt.datetime(2020, 1, 1)


def season(spark, games, year=2020):
    """One line per team and game; ``games`` lists (team, points, team, points)."""
    rows = [(10 * g + k, 1000 * year + g, 100 + team, team, year, points, DAY)
            for g, game in enumerate(games) for k, (team, points) in enumerate(zip(game[::2], game[1::2]))]
    return spark.createDataFrame(rows, "line_id long, game_id long, player_id long, team_id long, season int, points long, scraped_at timestamp_ntz")


def test_ratings_solve_the_linked_equations(spark):
    games = [(1, 90, 2, 80), (2, 70, 3, 75), (1, 88, 3, 80), (1, 60, 2, 66), (3, 50, 4, 40), (8, 100, 9, None), (5, 30)]
    rows = {r.team_id: r for r in team_ratings(season(spark, games)).collect()}
    assert set(rows) == {1, 2, 3, 4, 8, 9}  # a game with one team doesn't count
    opponents = {t: [b if a == t else a for a, _, b, _ in games[:6] if t in (a, b)] for t in rows}
    for team, row in rows.items():
        met = [rows[o].rating for o in opponents[team]]
        assert row.games == len(met) and row.schedule == pytest.approx(sum(met) / len(met))
        assert row.rating == pytest.approx(row.average_margin + row.schedule)
    assert sum(rows[t].rating for t in (1, 2, 3, 4)) == pytest.approx(0)
    assert (rows[8].rating, rows[9].rating) == (pytest.approx(50), pytest.approx(-50))  # met only each other
    assert rows[1].average_margin == pytest.approx((10 + 8 - 6) / 3)


def test_seasons_are_apart_and_may_be_empty(spark):
    both = season(spark, [(1, 10, 2, 0)]).union(season(spark, [(1, 0, 2, 10)], 2021))
    assert {(r.season, r.team_id): round(r.rating, 6) for r in team_ratings(both).collect()} == {
        (2020, 1): 5, (2020, 2): -5, (2021, 1): -5, (2021, 2): 5}
    assert team_ratings(both.limit(0)).count() == 0
