"""Page acquisition and extraction: frontier, cache keys, fetch plan, parsing.

Selecting pages (newest version, uncached URLs, failures) is plain Spark.
Parsing HTML runs per page in Python workers over Arrow batches
(``mapInPandas``); typing and casting the extracted strings is Spark again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtbook.functions.columns import cache_key
from courtbook.functions.html import extract_tables, parse_html, select_texts
from courtbook.operators.lines import current_lines
from courtbook.schema import CURRENT_SEASON
from courtbook.session import ship_package

# Base of every game-log URL the scraper requests.
GAMELOG_BASE_URL = "https://stats.hoopsledger.example/players/"


def gamelog_url(base_url: str, slug: Column, season: Column) -> Column:
    return F.concat(F.lit(base_url), slug, F.lit("/gamelog/"), season.cast("string"))


def page_frontier(players: DataFrame, base_url: str = GAMELOG_BASE_URL,
                  last_season: int = CURRENT_SEASON) -> DataFrame:
    """One game-log URL per player and season of the player's inclusive range.

    A reversed range (first after last) fails the job: ``sequence`` would
    silently count down instead.
    """
    last = F.coalesce(F.col("last_season"), F.lit(last_season))
    checked = players.withColumn(
        "_last",
        F.when(F.col("first_season") > last,
               F.raise_error(F.concat(F.lit("reversed season range for player "),
                                      F.col("player_id").cast("string"))))
        .otherwise(last),
    )
    seasons = checked.select(
        "player_id", "slug",
        F.explode(F.sequence(F.col("first_season"), F.col("_last"))).alias("season"),
    )
    return seasons.select(
        "player_id", F.col("season").cast("int").alias("season"),
        gamelog_url(base_url, F.col("slug"), F.col("season")).alias("url"),
    )


def with_cache_key(pages: DataFrame, url: str = "url", selector: str | None = "selector") -> DataFrame:
    sel = F.col(selector) if selector else F.lit("")
    return pages.withColumn("cache_key", cache_key(F.col(url), sel))


def latest_pages(cache: DataFrame) -> DataFrame:
    """Newest successful fetch per cache key (latest fetched_at, then largest fetch_id).

    ``row_number() = 1`` is planned as a partial group limit, so a page fetched
    many times is reduced to one row per partition before the shuffle.
    """
    keyed = cache if "cache_key" in cache.columns else with_cache_key(cache)
    newest = Window.partitionBy("cache_key").orderBy(
        F.col("fetched_at").desc(), F.col("fetch_id").desc()
    )
    return (
        keyed.where(F.col("http_status") == 200)
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def fetch_plan(frontier: DataFrame, cache: DataFrame, override: bool = False) -> DataFrame:
    """Frontier rows whose page has no successful cached fetch (all when ``override``)."""
    planned = with_cache_key(frontier, selector=None)
    if override:
        return planned
    # Distinct keys, combined map-side, so a page fetched many times is one row.
    cached = with_cache_key(cache).where(F.col("http_status") == 200).select("cache_key").distinct()
    return planned.join(cached, "cache_key", "left_anti")


def fetch_error_report(cache: DataFrame) -> DataFrame:
    """Keys whose newest fetch failed, with the failures since the last success.

    Two aggregates per key: the last fetch and last success, then the count
    of fetches after that success. Fetches recorded twice count once.
    """
    fetches = with_cache_key(cache).select(
        "cache_key", "fetch_id", "fetched_at", "http_status", "url"
    ).dropDuplicates(["fetch_id"])
    order = F.struct("fetched_at", "fetch_id")
    per_key = fetches.groupBy("cache_key").agg(
        F.max(F.struct("fetched_at", "fetch_id", "http_status", "url")).alias("last"),
        F.max(F.when(F.col("http_status") == 200, order)).alias("last_ok"),
    ).where(F.col("last.http_status") != 200)
    after = fetches.join(per_key.select("cache_key", "last_ok"), "cache_key").where(
        F.col("last_ok").isNull() | (order > F.col("last_ok"))
    ).groupBy("cache_key").agg(F.count(F.lit(1)).alias("failed_attempts"))
    return per_key.join(after, "cache_key").select(
        "cache_key",
        F.col("last.url").alias("url"),
        F.col("last.http_status").alias("last_status"),
        "failed_attempts",
    )


# ------------------------------------------------------------- extraction

def spread_for_parsing(pages: DataFrame, key: str = "cache_key") -> DataFrame:
    """Hash-spread pages over enough tasks for CPU-bound parsing in Python.

    Pages reach the parser after a shuffle that adaptive execution sizes by
    bytes, which for pages means very few, long tasks. An explicit partition
    count (at least the cluster's parallelism and the shuffle setting) keeps
    every core parsing. Keys are unique here, so the spread is even.
    """
    spark = pages.sparkSession
    n = max(spark.sparkContext.defaultParallelism * 2,
            int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return pages.repartition(n, key)


TABLE_CELL_SCHEMA = T.StructType([
    T.StructField("cache_key", T.StringType()),
    T.StructField("table_index", T.IntegerType()),
    T.StructField("row_index", T.IntegerType()),
    T.StructField("col_index", T.IntegerType()),
    T.StructField("header", T.StringType()),
    T.StructField("value", T.StringType()),
])


# Rows handed back to Spark per Arrow batch by the page parsers below.
PARSED_ROWS_PER_BATCH = 10_000


def in_frames(rows, columns: list[str], size: int | None = None):
    """Group a lazy stream of row tuples into pandas frames of at most ``size`` rows.

    Parsers emit rows one page at a time; handing them back in frames of
    bounded size (PARSED_ROWS_PER_BATCH by default) keeps a worker's memory
    bounded however many rows the pages of one input batch hold.
    """
    size = size or PARSED_ROWS_PER_BATCH
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) >= size:
            yield pd.DataFrame(chunk, columns=columns)
            chunk = []
    if chunk:
        yield pd.DataFrame(chunk, columns=columns)


ARROW_TYPES = {T.StringType(): pa.string(), T.IntegerType(): pa.int32()}


def _pages_of(batches):
    """(cache_key, html) one by one: the rest of a batch stays in Arrow's memory, never copied to Python strings."""
    for batch in batches:
        for key, html in zip(batch.column("cache_key"), batch.column("html")):
            if html.is_valid:
                yield key.as_py(), html.as_py()


def _in_batches(rows, schema: T.StructType):
    """Group a lazy stream of row tuples into Arrow batches of at most PARSED_ROWS_PER_BATCH rows."""
    arrow = pa.schema([(f.name, ARROW_TYPES[f.dataType]) for f in schema])
    rows = iter(rows)
    while chunk := list(islice(rows, PARSED_ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), arrow)], schema=arrow)


def _cell_rows(batches):
    for key, html in _pages_of(batches):
        for table in extract_tables(parse_html(html)):
            heads = table.column_headers()
            width = len(heads)
            for r, row in enumerate(table.body):
                for c in range(width):
                    yield key, table.index, r, c, heads[c], row[c] if c < len(row) else None


def _cells_batches(batches):
    return _in_batches(_cell_rows(batches), TABLE_CELL_SCHEMA)


def html_table_cells(pages: DataFrame) -> DataFrame:
    """One row per body slot of every table: cache_key, table/row/col index, header, value."""
    ship_package(pages.sparkSession)
    return spread_for_parsing(pages.select("cache_key", "html")).mapInArrow(_cells_batches, TABLE_CELL_SCHEMA)


SELECT_SCHEMA = T.StructType([
    T.StructField("cache_key", T.StringType()),
    T.StructField("selector", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

# The selectors a game-log page is summarised by.
PAGE_SELECTORS = ["title", "h1", "div.ad", "nav a"]


def html_select(pages: DataFrame, selectors: list[str] = PAGE_SELECTORS) -> DataFrame:
    """Text of elements matching each CSS selector, one row per match, per page."""
    wanted = list(selectors)

    def matches(batches):
        for key, html in _pages_of(batches):
            for sel, pos, text in select_texts(parse_html(html), wanted):
                yield key, sel, pos, text

    def run(batches):
        return _in_batches(matches(batches), SELECT_SCHEMA)

    ship_package(pages.sparkSession)
    return spread_for_parsing(pages.select("cache_key", "html")).mapInArrow(run, SELECT_SCHEMA)


def parse_pages(pages: DataFrame, parser: Callable[[str], Iterable[dict]], fields: T.StructType,
                carry: Sequence[str] = ("cache_key", "url")) -> DataFrame:
    """Rows a caller-supplied parser extracts from each page, run in Python workers.

    ``parser(html)`` yields one dict per extracted row, keyed by the names of
    ``fields`` (a missing key gives NULL; values must suit the field types).
    Output: the ``carry`` columns, ``row_no`` (the row's position among its
    page's rows, from 0), the fields, and ``error``: NULL on parsed rows, set on
    one row per page whose parser raised, whose rows are then left out. Pages
    travel in Arrow batches; filter them before this step, as Spark cannot push
    filters through Python.
    """
    ship_package(pages.sparkSession)
    carry = list(carry)
    names = fields.fieldNames()
    schema = T.StructType(
        [pages.schema[c] for c in carry]
        + [T.StructField("row_no", T.IntegerType())]
        + list(fields.fields)
        + [T.StructField("error", T.StringType())]
    )
    blank = [None] * len(names)

    def parsed(batches):
        for pdf in batches:
            for values in zip(*(pdf[c] for c in carry), pdf["html"]):
                head, html = values[:-1], values[-1]
                try:
                    rows = list(parser(html)) if html is not None else []
                except Exception as exc:  # a page that cannot be parsed is reported, not dropped silently
                    yield (*head, None, *blank, f"{type(exc).__name__}: {exc}")
                    continue
                for i, row in enumerate(rows):
                    yield (*head, i, *[row.get(n) for n in names], None)

    def run(batches):
        return in_frames(parsed(batches), schema.fieldNames())

    return spread_for_parsing(pages.select(*carry, "html"), carry[0]).mapInPandas(run, schema)


# Leaf header names of the game-log table's columns, as printed on the page.
GAMELOG_COLUMNS = {"Rk": "rk", "Date": "date", "Tm": "team", "Opp": "opp",
                   "MP": "mp", "FG": "fg", "FGA": "fga", "PTS": "pts"}
GAMELOG_TABLE_ID = "pgl_basic"
DID_NOT_PLAY = "Did Not Play"

# The game-log table's cells, as text, in the order of GAMELOG_COLUMNS.
GAMELOG_FIELDS = T.StructType([T.StructField(v, T.StringType()) for v in GAMELOG_COLUMNS.values()])


def gamelog_rows(html: str):
    """The cells of the page's first 'pgl_basic' table, one dict per body row.

    Keys are the values of GAMELOG_COLUMNS; rows repeating the header ('Rk'
    in the first cell) are skipped; a page without such a table gives no rows.
    """
    tables = [t for t in extract_tables(parse_html(html)) if t.attrs.get("id") == GAMELOG_TABLE_ID]
    if not tables:
        return
    table = tables[0]
    leaf = []
    for c in range(table.width()):
        names = [row[c] for row in table.header if c < len(row) and row[c] is not None]
        leaf.append(names[-1] if names else None)
    index = {name: leaf.index(name) for name in GAMELOG_COLUMNS if name in leaf}
    for row in table.body:
        values = {field: row[index[name]] if name in index and index[name] < len(row) else None
                  for name, field in GAMELOG_COLUMNS.items()}
        if values["rk"] == "Rk":
            continue
        yield values


def _count(c: Column) -> Column:
    return F.regexp_replace(c, ",", "").try_cast("bigint")


def parse_gamelogs(pages: DataFrame, parser: Callable[[str], Iterable[dict]] = gamelog_rows) -> DataFrame:
    """Typed game rows from each page's first 'pgl_basic' table, plus parse errors.

    ``parser`` gives a page's cells as text, as ``gamelog_rows`` does.

    Returns columns cache_key, slug, season, rk, game_date, team, opp, is_home,
    minutes, fg_made, fg_att, points and error (NULL on parsed rows; set on one
    row per page that failed). 'Did Not Play' rows have NULL minutes, field
    goals and points; minutes 'MM:SS' become whole minutes.
    """
    raw = parse_pages(pages, parser, GAMELOG_FIELDS)
    url_parts = "(?i)/players/(.+?)/gamelog/([0-9]+)"
    dnp = F.col("mp") == DID_NOT_PLAY
    minutes = F.when(F.col("mp").contains(":"), _count(F.substring_index("mp", ":", 1))).otherwise(
        _count(F.col("mp"))
    )
    return raw.select(
        "cache_key",
        F.nullif(F.regexp_extract("url", url_parts, 1), F.lit("")).alias("slug"),
        F.nullif(F.regexp_extract("url", url_parts, 2), F.lit("")).try_cast("int").alias("season"),
        F.col("rk").try_cast("int").alias("rk"),
        F.try_to_date("date").alias("game_date"),
        F.col("team"),
        F.regexp_replace("opp", "^@", "").alias("opp"),
        (~F.coalesce(F.col("opp").startswith("@"), F.lit(False))).alias("is_home"),
        F.when(dnp, F.lit(None)).otherwise(minutes).alias("minutes"),
        F.when(dnp, F.lit(None)).otherwise(_count(F.col("fg"))).alias("fg_made"),
        F.when(dnp, F.lit(None)).otherwise(_count(F.col("fga"))).alias("fg_att"),
        F.when(dnp, F.lit(None)).otherwise(_count(F.col("pts"))).alias("points"),
        "error",
        "row_no",
    )


# Season game-log pages: the player's slug (which has a slash) and the season stand in the path.
GAMELOG_PATH = r"^[^?#]*/players/([^?#]+)/gamelog/([0-9]+)/?(?:[?#].*)?$"


def newest_gamelogs(fetches: DataFrame) -> DataFrame:
    """slug, season, url and fetched_at of the newest successful fetch of each season page.

    Hosts, queries, fragments and a closing slash don't tell pages apart. Ties on the
    time go to the largest fetch_id. Page bodies aren't read.
    """
    ok = fetches.where((F.col("http_status") == 200) & F.col("url").rlike(GAMELOG_PATH))
    return (
        ok.groupBy(F.regexp_extract("url", GAMELOG_PATH, 1).alias("slug"),
                   F.regexp_extract("url", GAMELOG_PATH, 2).cast("int").alias("season"))
        .agg(F.max(F.struct("fetched_at", "fetch_id", "url")).alias("newest"))
        .select("slug", "season", "newest.url", "newest.fetched_at")
    )


def stale_gamelogs(fetches: DataFrame, players: DataFrame, lines: DataFrame) -> DataFrame:
    """Season pages whose player had games after the fetch, with their number and last tip-off.

    Only the lines of players with a page are ranked for their current version.
    """
    pages = newest_gamelogs(fetches).join(players.select("player_id", "slug").distinct(), "slug")
    own = lines.select("game_id", "player_id", "line_id", "scraped_at", "season", "tipoff_at").join(
        pages.select("player_id").distinct(), "player_id", "left_semi")
    return (
        current_lines(own).join(pages, ["player_id", "season"])
        .where(F.col("tipoff_at") > F.col("fetched_at"))
        .groupBy("player_id", "season", "url", "fetched_at")
        .agg(F.count("*").alias("games_since"), F.max("tipoff_at").alias("last_tipoff_at"))
    )


def newest_gamelog_pages(fetches: DataFrame) -> DataFrame:
    """The newest successful fetch of each season page, with its body and ``cache_key``.

    Pages are told apart as in ``newest_gamelogs``.
    """
    page = [F.regexp_extract("url", GAMELOG_PATH, group) for group in (1, 2)]
    newest = Window.partitionBy(*page).orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    ok = fetches.where((F.col("http_status") == 200) & F.col("url").rlike(GAMELOG_PATH))
    return with_cache_key(ok.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank"))


def player_game_log(games: DataFrame, players: DataFrame, lines: DataFrame, teams: DataFrame) -> DataFrame:
    """Game rows read from pages, per player with the page's slug, checked against the box-score lines.

    ``box_score`` is 'missing' without a current line of the same day, team and opponent, 'same' if any
    such line has equal points (none on both sides counts as equal), else 'differs'.
    """
    own = games.join(players.select("player_id", "slug").distinct(), "slug")
    abbrev = teams.select("team_id", "abbrev")
    known = (
        current_lines(lines.select("game_id", "player_id", "line_id", "scraped_at", "tipoff_at", "team_id", "opp_team_id", "points")
                      .join(own.select("player_id").distinct(), "player_id", "left_semi"))
        .join(abbrev.toDF("team_id", "team"), "team_id").join(abbrev.toDF("opp_team_id", "opp"), "opp_team_id")
        .groupBy("player_id", F.to_date("tipoff_at").alias("game_date"), "team", "opp")
        .agg(F.collect_set(F.struct("points")).alias("scores"))
    )
    agrees = F.exists("scores", lambda score: score["points"].eqNullSafe(F.col("points")))
    return own.join(known, ["player_id", "game_date", "team", "opp"], "left").select(
        "player_id", "season", "rk", "game_date", "team", "opp", "is_home", "minutes", "fg_made", "fg_att", "points",
        F.when(F.col("scores").isNull(), "missing").when(agrees, "same").otherwise("differs").alias("box_score"))


def season_source_check(lines: DataFrame, read_pages: DataFrame, games: DataFrame, players: DataFrame,
                        arrays: DataFrame) -> DataFrame:
    """Games and points of each player's season in box-score lines, season pages and per-season arrays.

    ``read_pages(slug, season)`` lists the pages that could be read and ``games`` their game rows. A source
    that covers a season without a game has 0 there, one that doesn't cover it NULL. ``agree`` is
    NULL where only one source covers the season. Games without points don't count.
    """
    totals = [F.count("points").alias("games"), F.coalesce(F.sum("points"), F.lit(0)).alias("points")]
    slugs = players.select("player_id", "slug").distinct()
    newest = arrays.groupBy("player_id", "season").agg(F.max(F.struct("record_id", "points"))["points"].alias("scores"))
    scores = F.filter(F.coalesce("scores", F.array().cast("array<bigint>")), lambda p: p.isNotNull())
    sources = {
        "line": current_lines(lines.select("game_id", "player_id", "line_id", "scraped_at", "season", "points"))
        .groupBy("player_id", "season").agg(*totals),
        "page": read_pages.select("slug", "season", F.lit(None).cast("bigint").alias("points"))
        .union(games.select("slug", "season", "points")).groupBy("slug", "season").agg(*totals)
        .join(slugs, "slug").select("player_id", "season", "games", "points"),
        "array": newest.select("player_id", "season", F.size(scores).cast("bigint").alias("games"),
                               F.aggregate(scores, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("points")),
    }
    found = reduce(DataFrame.unionByName, (rows.withColumn("source", F.lit(name)) for name, rows in sources.items()))
    figures = [F.max(F.when(F.col("source") == name, F.col(c))).alias(f"{name}_{c}") for name in sources for c in ("games", "points")]
    same = F.count_distinct("games", "points") == 1
    return found.groupBy("player_id", "season").agg(*figures, F.when(F.count("*") > 1, same).alias("agree"))
