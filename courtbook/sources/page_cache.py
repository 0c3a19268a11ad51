"""The page cache: every successful fetch, stored once, newest version wins on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.operators.pages import latest_pages, with_cache_key
from courtbook.sources.files import MadeFolders, folder_names, is_complete

CACHE_COLUMNS = ["fetch_id", "cache_key", "url", "selector", "html", "fetched_at", "batch_id"]


class PageCache:
    """Parquet-backed store of fetched pages below ``root``, for a single writer.

    A refetch adds a new version next to the old one (never concatenated onto
    it); readers pick the newest per cache key. Failed fetches are not stored,
    and a fetch delivered twice (same fetch_id) is stored once, also across
    runs, so rewriting a batch after a retry adds nothing. ``purge`` drops superseded versions:
    the newest ones are written to the next ``gen=<n>`` folder, which counts once it is complete.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.path = f"{root.rstrip('/')}/page_cache"
        self._made = MadeFolders(spark)

    def _generation(self) -> int | None:
        numbers = [int(name[4:]) for name in folder_names(self.spark, self.path) if name.startswith("gen=")]
        return max((n for n in numbers if is_complete(self.spark, self._folder(n))), default=None)

    def _folder(self, generation: int) -> str:
        return f"{self.path}/gen={generation}"

    def read(self) -> DataFrame | None:
        generation = self._generation()
        return None if generation is None else self.spark.read.parquet(self._folder(generation))

    def write(self, fetches: DataFrame) -> None:
        """Append successful fetches (fetch_id, url, selector, html, fetched_at, batch_id)."""
        ok = (
            with_cache_key(fetches.where(F.col("http_status") == 200))
            .dropDuplicates(["fetch_id"])
            .select(*CACHE_COLUMNS)
        )
        stored = self.read()
        if stored is not None:
            ok = ok.join(stored.select("fetch_id"), "fetch_id", "left_anti")
        generation = self._generation()
        if generation is None:
            self._made.add(self._folder(0))
        ok.write.mode("append").parquet(self._folder(generation or 0))

    def stored(self) -> DataFrame:
        df = self.read()
        if df is None:
            raise ValueError("the page cache is empty")
        return df

    def latest(self) -> DataFrame:
        """Newest stored version per cache key."""
        return latest_pages(self.stored().withColumn("http_status", F.lit(200)))

    def purge(self) -> int:
        """Keep only the newest version of each page; ``latest`` stays the same.

        The superseded files are removed if this handle wrote them, else they are left unread.
        Returns the number of versions dropped; a second call finds none and writes nothing.
        """
        generation, stored = self._generation(), self.read()
        if stored is None:
            return 0
        dropped = stored.count() - stored.select("cache_key").distinct().count()
        if dropped:
            folder = self._folder(generation + 1)
            self.latest().select(*CACHE_COLUMNS).write.mode("overwrite").parquet(self._made.add(folder))
            self._made.remove_except({folder})
        return dropped
