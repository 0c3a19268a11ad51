"""The whole page ingest: plan, fetch, cache, parse and stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.jobs.pages import stage_gamelogs
from courtbook.operators.fetch import fetch_pages
from courtbook.operators.pages import fetch_plan, page_frontier, with_cache_key
from courtbook.sources.layered import LayeredTable
from courtbook.sources.page_cache import PageCache


def fetch_into_cache(spark: SparkSession, plan: DataFrame, cache: PageCache, fetch, batch_id: int,
                     log_path: str, lanes_per_host: int = 4, min_interval_s: float = 0.0) -> DataFrame:
    """Fetch the plan once, keep a log of every attempt, cache the successes.

    The fetch results are written before anything reads them, so fetching
    happens once per planned URL even though two consumers (log and cache)
    use the result. Returns the attempt log read back.
    """
    fetched = fetch_pages(plan, fetch, batch_id, lanes_per_host, min_interval_s)
    fetched.write.mode("overwrite").parquet(log_path)
    attempts = spark.read.parquet(log_path)
    cache.write(attempts)
    return attempts


def ingest_pages(spark: SparkSession, players: DataFrame, cache: PageCache, root: str,
                 fetch: Callable[[str], tuple[int, str]], batch_id: int, override: bool = False,
                 lanes_per_host: int = 4, min_interval_s: float = 0.0) -> tuple[LayeredTable, DataFrame]:
    """List frontier pages, fetch the uncached ones, cache them, parse and stage game logs.

    Returns the staging table (dataset ``season_logs``) and the fetch log.
    A second run with nothing new fetches and stages nothing, also after a promotion: the page
    versions read so far are on record. Those that failed to parse are tried again.
    """
    frontier = with_cache_key(page_frontier(players), selector=None)
    stored = cache.read()
    if stored is None:
        plan = frontier
    else:
        plan = fetch_plan(frontier.drop("cache_key"),
                          stored.withColumn("http_status", F.lit(200)), override=override)
    attempts = fetch_into_cache(spark, plan, cache, fetch, batch_id, f"{root}/fetch_log/batch={batch_id}",
                                lanes_per_host, min_interval_s)
    wanted = frontier.select("cache_key").distinct()
    pages = cache.latest().join(wanted, "cache_key", "left_semi")
    table, _ = stage_gamelogs(spark, pages, root)
    return table, attempts
