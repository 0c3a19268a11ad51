"""Column lists of the scraper's tables, in their stored order."""

GAME_LINE_COLUMNS = [
    "line_id", "batch_id", "game_id", "player_id", "team_id", "opp_team_id",
    "season", "tipoff_at", "is_home", "minutes", "points", "fg_made", "fg_att",
    "fg3_made", "ft_made", "ft_att", "rebounds", "assists", "status", "scraped_at",
]

PAGE_CACHE_COLUMNS = [
    "fetch_id", "url", "selector", "html", "http_status", "fetched_at", "batch_id",
]

SOURCE_FILE_COLUMNS = ["file_id", "repo", "path", "text", "loaded_at", "batch_id"]

# Status values a box-score line may carry once trimmed and lower-cased.
LINE_STATUSES = ["final", "dnp", "inactive", "error"]

# The last season a player without a recorded last season is assumed to play.
CURRENT_SEASON = 2024
