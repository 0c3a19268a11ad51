"""Fetching planned pages with a caller-supplied function, politely per host.

URLs are spread over ``lanes_per_host`` lanes per host and each lane is one
task that waits ``min_interval_s`` between its requests, so a host sees at
most ``lanes_per_host / min_interval_s`` requests per second however large the
plan, while a site with most of the URLs is still fetched by several tasks.
Fetching is a side effect that Spark may repeat when it retries a task, so
callers write the result once (see ``PageCache.write``) and parse from there;
the fetch_id of a planned URL is a hash of its key and batch, identical on
every retry, which lets the cache drop repeats.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtbook.operators.pages import in_frames
from courtbook.session import ship_package

FETCH_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("cache_key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("selector", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("error", T.StringType()),
])

# Status recorded when the fetch function raises instead of answering.
FETCH_FAILED = 599
# Fetched pages handed back to Spark per Arrow batch.
PAGES_PER_FRAME = 500


def fetch_pages(plan: DataFrame, fetch: Callable[[str], tuple[int, str]], batch_id: int,
                lanes_per_host: int = 4, min_interval_s: float = 0.0) -> DataFrame:
    """Call ``fetch(url) -> (http_status, html)`` for every planned row (url, cache_key).

    A raising fetch gives status 599 and the error text; such rows and other
    failures are returned so callers can report them, but are never cached.
    """
    ship_package(plan.sparkSession)
    host = F.lower(F.coalesce(F.try_parse_url(F.col("url"), F.lit("HOST")), F.lit("")))
    lanes = max(1, int(lanes_per_host))
    planned = (
        plan.select("url", "cache_key")
        .withColumn("host", host)
        .withColumn("lane", F.pmod(F.xxhash64("url"), F.lit(lanes)))
        .withColumn("fetch_id", F.xxhash64("cache_key", F.lit(batch_id)))
    )
    partitions = max(1, plan.sparkSession.sparkContext.defaultParallelism)
    spread = planned.repartition(partitions, "host", "lane").sortWithinPartitions("host", "lane")

    def fetched(batches):
        last_call: dict[tuple[str, int], float] = {}
        for pdf in batches:
            for url, key, host_name, lane, fetch_id in zip(
                    pdf["url"], pdf["cache_key"], pdf["host"], pdf["lane"], pdf["fetch_id"]):
                slot = (host_name, int(lane))
                wait = last_call.get(slot, 0.0) + min_interval_s - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last_call[slot] = time.monotonic()
                try:
                    status, html, error = *fetch(url), None
                except Exception as exc:  # the failure is recorded, not raised
                    status, html, error = FETCH_FAILED, None, f"{type(exc).__name__}: {exc}"
                yield (int(fetch_id), key, url, "", int(status), html,
                       pd.Timestamp.now(tz="UTC").tz_localize(None), batch_id, error)

    def run(batches):
        # Whole pages are large: hand them back a few hundred at a time.
        return in_frames(fetched(batches), FETCH_SCHEMA.fieldNames(), size=PAGES_PER_FRAME)

    return spread.mapInPandas(run, FETCH_SCHEMA)
