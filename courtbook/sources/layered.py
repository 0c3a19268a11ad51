"""A table with a reviewable staging layer and an append-only production layer.

Scraped rows are first staged, where they can be read back, replaced or
deleted by predicate, and then promoted to production in one step. The layout
is a folder convention over Parquet for a single writer per table::

    <root>/<name>/staging/gen=<g>/write=<n>/   rows staged by step n in generation g
    <root>/<name>/production/_load_id=<g>/...  rows promoted from generation g (then
                                                by the table's partition columns, if any)
    <root>/<name>/_log/                         one JSON row per committed step

Only writes named in the log count, so an append that was stopped leaves nothing behind and can
be run again. A batch may carry a name: delivered again under that name it adds nothing, also
after its rows were deleted or promoted. Streams name their micro-batches and so share the
table with batch loads.

Parquet files cannot be edited in place, so a delete writes the surviving rows
as the next generation and switches to it; the old generation is left intact
until the new one is complete, and ``purge`` removes it for good. Promotion overwrites the production load named
after the staging generation and only then opens a new, empty generation, so
a promotion stopped half-way and run again neither loses nor doubles rows.
All row movement is done by Spark jobs; only the small log passes the driver.
"""

from __future__ import annotations

import re
import threading
import time
from collections.abc import Callable
from functools import wraps

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtbook.sources.files import MadeFolders

_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
LOAD_COLUMN = "_load_id"

_LOG_SCHEMA = "seq BIGINT, gen BIGINT, production_version BIGINT, action STRING, at DOUBLE, folder STRING, batch STRING"


class SchemaConflict(ValueError):
    """A batch gives an existing column a different type."""


def _is_blank(predicate: str | Column | None) -> bool:
    return predicate is None or (isinstance(predicate, str) and predicate.strip() == "")


def predicate_column(predicate: str | Column) -> Column:
    """A trusted Spark SQL condition string (outer spaces trimmed) or a Column."""
    return F.expr(predicate.strip()) if isinstance(predicate, str) else predicate


def is_true(predicate: str | Column) -> Column:
    """TRUE only where the predicate is TRUE; NULL and FALSE both give FALSE."""
    return F.coalesce(predicate_column(predicate), F.lit(False))


def _one_at_a_time(method: Callable) -> Callable:
    """Steps of one handle never overlap, so a stream may append while a review goes on."""

    @wraps(method)
    def locked(self, *args, **kwargs):
        with self._lock:
            return method(self, *args, **kwargs)

    return locked


class LayeredTable:
    """Handle on one staged/production table below ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str,
                 partition_by: tuple[str, ...] = ()) -> None:
        """``partition_by``: columns whose values name the folders of each production
        load, so reads filtering on them skip the other folders (partition pruning).
        They must stay the same for the life of the table, as every load is read together."""
        if not _NAME.fullmatch(name):
            raise ValueError(f"invalid table name {name!r}")
        for column in partition_by:
            if not _NAME.fullmatch(column):
                raise ValueError(f"invalid partition column {column!r}")
        self.spark = spark
        self.name = name
        self.partition_by = tuple(partition_by)
        self.path = f"{root.rstrip('/')}/{name}"
        self._lock = threading.RLock()
        self._made = MadeFolders(spark)
        self._folders: list[str] = []  # the staged rows' folders in the current generation
        self._seq = 0
        self._gen = 0
        self._production_version = 0
        self._schema: T.StructType | None = None
        self._cached: DataFrame | None = None
        self._cached_write = None
        self._load_log()

    # ------------------------------------------------------------ layout
    @property
    def staging_path(self) -> str:
        return f"{self.path}/staging"

    @property
    def production_path(self) -> str:
        return f"{self.path}/production"

    def load_path(self, load_id: int) -> str:
        return f"{self.production_path}/{LOAD_COLUMN}={load_id}"

    @property
    def generation(self) -> int:
        return self._gen

    @property
    def production_version(self) -> int:
        return self._production_version

    # --------------------------------------------------------------- log
    def _load_log(self) -> None:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.path}/_log")
            last = log.orderBy(F.col("seq").desc()).limit(1).collect()
        except AnalysisException:
            last = []
        if last:
            row = last[0]
            self._seq, self._gen = row["seq"], row["gen"]
            self._production_version = row["production_version"]
            writes = log.where((F.col("gen") == self._gen) & F.col("folder").isNotNull())
            self._folders = [r["folder"] for r in writes.select("folder").collect()]
            staged = self._read_staging()
            self._schema = staged.schema if staged is not None else None

    def _commit(self, action: str, folder: str | None = None, batch: str | None = None) -> None:
        self._seq += 1
        row = [(self._seq, self._gen, self._production_version, action, time.time(), folder, batch)]
        self.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").json(
            f"{self.path}/_log"
        )

    # ------------------------------------------------------------ schema
    def _merge_schema(self, incoming: T.StructType) -> T.StructType:
        """Check ``incoming`` against the staged schema and return their union."""
        if self._schema is None:
            return incoming
        known = {f.name.lower(): f for f in self._schema.fields}
        fields = list(self._schema.fields)
        for f in incoming.fields:
            old = known.get(f.name.lower())
            if old is None:
                fields.append(f)
            elif old.dataType != f.dataType:
                raise SchemaConflict(
                    f"column {f.name!r} is {old.dataType.simpleString()} in {self.name}, "
                    f"batch has {f.dataType.simpleString()}"
                )
        return T.StructType(fields)

    # ------------------------------------------------------------- reads
    def _reader(self):
        """A Parquet reader for this table's files.

        With the schema known (every write goes through this handle), it is
        given to the reader: files lacking newer columns read them as NULL and
        no job has to open every file footer to merge schemas. Only a handle
        opened on an existing table merges them, once.
        """
        if self._schema is not None:
            return self.spark.read.schema(self._schema)
        return self.spark.read.option("mergeSchema", "true")

    def _read_staging(self) -> DataFrame | None:
        if not self._folders:
            return None
        return self._reader().parquet(*(f"{self.staging_path}/{folder}" for folder in self._folders))

    def has_batch(self, batch: str) -> bool:
        """Whether a batch of this name was ever staged."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.path}/_log")
        except AnalysisException:
            return False
        return not log.where(F.col("batch") == batch).isEmpty()

    def staged(self) -> DataFrame:
        """All rows currently staged, for review; bag semantics, no order."""
        df = self._read_staging()
        if df is not None:
            return df
        if self._schema is None:
            raise ValueError(f"{self.name} has never been staged; its schema is unknown")
        return self.spark.createDataFrame([], self._schema)

    def production(self) -> DataFrame:
        """All production rows; the load bookkeeping column is hidden."""
        try:
            df = self._reader().option("basePath", self.production_path).parquet(self.production_path)
        except AnalysisException:
            if self._schema is None:
                raise ValueError(f"{self.name} has no production rows and no schema yet")
            return self.spark.createDataFrame([], self._schema)
        return df.drop(LOAD_COLUMN)

    def scan(self, predicate: str | Column | None = None) -> DataFrame:
        """Production rows where ``predicate`` is TRUE (all rows when it is blank).

        Read straight from the files, so the filter reaches the Parquet scan;
        rows where the predicate is NULL are left out.
        """
        df = self.production()
        # A plain condition: where() already drops NULL results, and unlike a
        # coalesce() around it, it can be pushed into the Parquet scan.
        return df if _is_blank(predicate) else df.where(predicate_column(predicate))

    def read(self, predicate: str | Column | None = None, force_refresh: bool = False) -> DataFrame:
        """Production rows where ``predicate`` is TRUE, served from a kept copy.

        The whole table is kept (memory, spilling to disk) and the filter is
        applied on top, so a filtered read never shapes a later unfiltered one.
        The copy is dropped and re-read on request and after every production write,
        those of other handles included; lost blocks are recomputed from the files.
        """
        last_write = self._last_production_write()
        if force_refresh or self._cached is None or self._cached_write != last_write:
            if self._cached is not None:
                self._cached.unpersist()
            # Spark serves any query with the plan of a kept copy from that copy. The extra
            # column gives this one a plan of its own, so scan() always reads the files.
            self._cached = self.production().withColumn("_kept_at", F.lit(last_write)).persist(
                StorageLevel.MEMORY_AND_DISK)
            self._cached_write = last_write
        kept = self._cached.drop("_kept_at")
        return kept if _is_blank(predicate) else kept.where(predicate_column(predicate))

    def _last_production_write(self) -> int | None:
        """The log's number of the newest production write by any handle."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.path}/_log")
        except AnalysisException:
            return None
        return log.where("action = 'production-written'").agg(F.max("seq")).first()[0]

    # ------------------------------------------------------------ writes
    def _write_staged(self, rows: DataFrame, gen: int) -> str:
        folder = f"gen={gen}/write={self._seq + 1}"
        rows.write.mode("overwrite").parquet(self._made.add(f"{self.staging_path}/{folder}"))
        return folder

    @_one_at_a_time
    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Stage rows; the first batch creates the table from its schema.

        A ``batch`` name makes the call repeatable: rows once staged under it are never staged again.

        Columns missing from a batch read back as NULL and new columns are
        added; a batch giving an existing column another type is refused
        before anything is written.
        """
        merged = self._merge_schema(rows.schema)
        if batch is not None and self.has_batch(batch):
            return
        folder = self._write_staged(rows, self._gen)
        self._schema = merged
        self._folders.append(folder)
        self._commit("append", folder, batch)

    def _next_generation(self, rows: DataFrame, action: str) -> None:
        folder = self._write_staged(rows, self._gen + 1)
        self._gen += 1
        self._folders = [folder]
        self._commit(action, folder)

    @_one_at_a_time
    def delete_where(self, predicate: str | Column | None) -> None:
        """Remove staged rows where the predicate is TRUE; blank removes all."""
        if _is_blank(predicate):
            self.truncate()
            return
        survivors = self.staged().where(~is_true(predicate))
        self._next_generation(survivors, "delete")

    @_one_at_a_time
    def replace_where(self, predicate: str | Column | None, rows: DataFrame) -> None:
        """Delete staged rows where the predicate is TRUE, then stage ``rows``.

        A blank predicate deletes nothing. Replacement rows need not satisfy
        the predicate; production is not touched. Done as one write.
        """
        if _is_blank(predicate):
            self.append(rows)
            return
        merged = self._merge_schema(rows.schema)
        survivors = self.staged().where(~is_true(predicate))
        self._next_generation(survivors.unionByName(rows, allowMissingColumns=True), "replace")
        self._schema = merged

    @_one_at_a_time
    def replace_matching(self, keys: DataFrame, rows: DataFrame) -> None:
        """Stage ``rows`` in place of the staged rows whose values occur in ``keys``.

        ``keys`` has one or more of the table's columns. Run again, it adds nothing.
        """
        if self._schema is None:
            self.append(rows)
            return
        merged = self._merge_schema(rows.schema)
        survivors = self.staged().join(keys.distinct(), keys.columns, "left_anti")
        self._next_generation(survivors.unionByName(rows, allowMissingColumns=True), "replace")
        self._schema = merged

    @_one_at_a_time
    def truncate(self) -> None:
        """Empty staging; its schema stays readable and later appends work."""
        self._next_generation(self.staged().limit(0), "truncate")

    @_one_at_a_time
    def write_production_load(self) -> None:
        """First half of a promotion: (over)write this generation's production load."""
        rows = self.staged()
        if self.partition_by:
            # Gathers each folder's rows in few files; adaptive execution splits large ones.
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(
            self._made.add(self.load_path(self._gen)))
        self._commit("production-written")

    @_one_at_a_time
    def open_next_generation(self) -> None:
        """Second half of a promotion: continue with an empty staging generation."""
        self._production_version += 1
        self._next_generation(self.staged().limit(0), "promote")

    @_one_at_a_time
    def promote(self) -> None:
        """Append every staged row to production (no upsert), then empty staging.

        Retry-safe: run again after a stop between the two halves, the same
        production load is rewritten, with any rows staged meanwhile.
        """
        self.write_production_load()
        self.open_next_generation()

    @_one_at_a_time
    def promote_reviewed(self, reject: str | Column) -> None:
        """Delete staged rows where ``reject`` is TRUE and promote the rest as one step.

        Rows that a stream stages meanwhile wait for the next review.
        """
        self.delete_where(reject)
        self.promote()

    @_one_at_a_time
    def purge(self) -> int:
        """Remove staged data that was deleted, replaced or promoted from storage for good.

        What readers see stays as it is, but frames of staged rows that were taken before the
        last delete, replace or promotion can no longer be read. Only folders that this handle
        wrote itself are removed. Returns their number; a second call removes nothing.
        """
        needed = {f"{self.staging_path}/{folder}" for folder in self._folders}
        return self._made.remove_except(needed | {p for p in self._made if p.startswith(self.production_path)})
