"""Season pages checked against box-score lines and arrays, on small tables made up for the tests."""

import datetime as dt
from courtbook.operators import pages as ops

DAY = dt.datetime(2020, 1, 5, 19)


def page(*rows):
    cells = "".join(f"<tr><td>{rk}<td>{date}<td>AAA<td>{opp}<td>30:00<td>2<td>5<td>{pts}" for rk, date, opp, pts in rows)
    return ("<table id=pgl_basic><thead><tr><th>Rk<th>Date<th>Tm<th>Opp<th>MP<th>FG<th>FGA<th>PTS</thead>"
            f"<tbody>{cells}</table>")


def fetches(spark, *rows):
    return spark.createDataFrame(
        [(k, url, None, html, status, DAY + dt.timedelta(days=k), 1) for k, (url, html, status) in enumerate(rows)],
        "fetch_id long, url string, selector string, html string, http_status int, fetched_at timestamp_ntz, batch_id long")


def box_scores(spark, *rows):
    return spark.createDataFrame(
        [(k, k, player, team, opp, 2020, day, points, DAY) for k, (player, team, opp, day, points) in enumerate(rows)],
        "line_id long, game_id long, player_id long, team_id long, opp_team_id long, season int, "
        "tipoff_at timestamp_ntz, points long, scraped_at timestamp_ntz")


def sources(spark):
    url = "https://a.example/players/d/doe01/gamelog/2020"
    pages = fetches(spark, (url, page((1, "2020-01-01", "BBB", 99)), 200),
                    (f"{url}/?x=1#top", page((1, "2020-01-01", "BBB", 7), (2, "2020-01-03", "@BBB", 9), (3, "2020-01-04", "BBB", ""),
                                             (4, "2020-01-09", "BBB", 1)), 200),
                    (url, "broken", 500), (url.replace("doe01", "roe01"), page(), 200), (url.replace("doe01", "nobody"), page((1, "2020-01-01", "BBB", 2)), 200))
    players = spark.createDataFrame([(1, "d/doe01"), (2, "d/doe01"), (3, "d/roe01"), (4, "d/poe01")], "player_id long, slug string")
    teams = spark.createDataFrame([(10, "AAA"), (11, "BBB")], "team_id long, abbrev string")
    lines = box_scores(spark, (1, 10, 11, dt.datetime(2020, 1, 1, 20), 5), (1, 10, 11, dt.datetime(2020, 1, 1, 14), 7),
                       (1, 10, 11, dt.datetime(2020, 1, 3, 20), 8), (1, 10, 11, dt.datetime(2020, 1, 4, 20), None),
                       (1, 11, 10, dt.datetime(2020, 1, 9, 20), 1), (None, 10, 11, DAY, 4), (4, 10, 11, DAY, 4))
    return pages, players, teams, lines


def test_game_log_is_checked_game_by_game(spark):
    pages, players, teams, lines = sources(spark)
    games = ops.parse_gamelogs(ops.newest_gamelog_pages(pages))
    got = {(r.player_id, r.rk): (r.points, r.is_home, r.box_score) for r in ops.player_game_log(games, players, lines, teams).collect()}
    assert got == {
        (1, 1): (7, True, "same"), (1, 2): (9, False, "differs"), (1, 3): (None, True, "same"), (1, 4): (1, True, "missing"),
        (2, 1): (7, True, "missing"), (2, 2): (9, False, "missing"), (2, 3): (None, True, "missing"), (2, 4): (1, True, "missing")}


def test_sources_that_cover_a_season_without_a_game(spark):
    pages, players, _, lines = sources(spark)
    newest = ops.newest_gamelog_pages(pages)
    games = ops.parse_gamelogs(newest)
    read = newest.selectExpr("regexp_extract(url, '/players/(.+)/gamelog', 1) AS slug", "2020 AS season")
    arrays = spark.createDataFrame([(1, 1, 2020, [5, 7, 8, 1]), (2, 1, 2020, [5, 7, None, 8, 1]), (3, 3, 2020, None), (4, 3, 2019, [2])],
                                   "record_id long, player_id long, season int, points array<long>")
    got = {(r[0], r[1]): tuple(r[2:]) for r in ops.season_source_check(lines, read, games, players, arrays).collect()}
    assert got == {(1, 2020): (4, 21, 3, 17, 4, 21, False), (2, 2020): (None, None, 3, 17, None, None, None),
                   (3, 2020): (None, None, 0, 0, 0, 0, True), (3, 2019): (None, None, None, None, 1, 2, None),
                   (4, 2020): (1, 4, None, None, None, None, None)}
