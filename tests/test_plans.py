"""Physical plans: filters reach the scan, statistics stay in the JVM, repeats are
trimmed before shuffles, and the skewed per-player work is not one window per player."""

import tempfile

from courtbook.jobs import stats
from courtbook.operators.lines import current_lines
from courtbook.operators.players import running_totals
from courtbook.sources.layered import LayeredTable
from courtbook.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_filter_is_pushed_down(spark, sf001):
    table = LayeredTable(spark, tempfile.mkdtemp(), "box_scores")
    table.append(read_table(spark, sf001, "game_lines"))
    table.promote()
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(table.scan("season BETWEEN 2001 AND 2003 AND points >= 30"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(points,30)" in pushed[0]


def test_statistics_run_without_python(spark, sf001):
    for job in (stats.player_totals, stats.player_efficiency, stats.player_running_totals,
                stats.player_rolling_average, stats.player_scoring_streaks, stats.top_scorers_per_season,
                stats.team_season_standings, stats.team_head_to_head, stats.player_home_away_splits,
                stats.player_array_summary):
        plan = plan_of(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_latest_line_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(current_lines(read_table(spark, sf001, "game_lines")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(stats.top_scorers_per_season(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_running_totals_never_window_raw_rows_by_player_alone(spark, sf001):
    # Only per-(player, day) totals are windowed by player; windows over the rows
    # themselves are partitioned by player and chunk, so one busy player spreads out.
    plan = plan_of(running_totals(read_table(spark, sf001, "game_lines")))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    over_rows = [line for line in windows if "sum(_v_" in line]
    over_totals = [line for line in windows if "sum(_t_" in line]
    assert over_rows and over_totals
    for line in over_rows:
        assert "_chunk" in line.split("specifiedwindowframe")[0], line


def test_season_filter_prunes_published_partitions(spark, sf001):
    table = LayeredTable(spark, tempfile.mkdtemp(), "box_scores", partition_by=("season",))
    table.append(read_table(spark, sf001, "game_lines"))
    table.promote()
    plan = plan_of(table.scan("season BETWEEN 2001 AND 2003 AND points >= 30"))
    scan = [line for line in plan.split("\n") if "PartitionFilters" in line]
    assert scan and "season" in scan[0].split("PartitionFilters")[1].split("]")[0]
    assert table.production().count() == read_table(spark, sf001, "game_lines").count()


def test_replay_never_shuffles_the_lines(spark, sf001):
    # Lines are joined to the broadcast schedule and counted map-side; only per-call
    # partial counts cross the shuffle. The scan reads just the columns predicates use.
    from courtbook.plans.staging_replay import load_outcomes

    df = load_outcomes(read_table(spark, sf001, "stage_actions"),
                       read_table(spark, sf001, "game_lines"), "box_scores")
    lines = plan_of(df).split("\n")
    scan = next(i for i, line in enumerate(lines) if "game_lines.parquet" in line)
    above = lines[:scan]
    exchange = max(i for i, line in enumerate(above) if "Exchange" in line)
    between = "\n".join(lines[exchange + 1:scan])
    assert "BroadcastHashJoin" in between and "partial_count" in between
    assert "line_id" not in lines[scan].split("ReadSchema")[0].split("FileScan parquet")[1]
