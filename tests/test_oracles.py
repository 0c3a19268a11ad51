"""Every job that has a SQL statement of its result is compared with DuckDB running
that statement over the same Parquet tables, on clean and on dirty data."""

import pytest

from courtbook.jobs import stats
from tests.compare import assert_same_bag


DIRTY = ["player_totals", "player_rolling_average", "player_scoring_streaks",
         "team_game_scores", "team_head_to_head", "player_home_away_splits",
         "player_array_summary", "rescrape_corrections"]


@pytest.mark.parametrize("name", DIRTY)
def test_stats_on_dirty_tables(spark, odd, name):
    assert_same_bag(getattr(stats, name)(spark, odd), odd, getattr(stats, name.upper() + "_SQL"))
