"""Replaying a staging action log as one set of Spark jobs.

The log records calls made against a staged table: ``append`` and ``replace``
add one load batch of lines, ``delete`` and ``replace`` remove staged rows where
a predicate is true, ``truncate`` empties staging and ``promote`` moves
everything staged to production. Applying the calls one by one would rewrite
staging once per delete. Instead, every added row's fate is decided directly.

Calls that empty staging (truncate, promote, delete without predicate) cut the
log into *epochs*. A row added in an epoch is removed when a later predicate
call of the same epoch is true for it; otherwise the call that closes the
epoch decides: a promotion moves it to production, any other closing call
drops it, and in the still open epoch it stays staged.

Positions and epochs come from running counts over the log (chunked by day,
so the log is never sorted in one task). For each add call the distinct
conditions used later in its epoch are listed from the log alone, through
each condition's last use per epoch.

A log grows by loading the same batches again and by naming ever more games and players in its
conditions, so neither is paid for line by line. Conditions such as ``game_id = 7`` are looked up by
value in a join; only the others are evaluated, once per line. Lines of a batch that meet the same conditions
share their fate: it is decided once per such *kind* of line and add call, and a line that
several calls leave in a layer is kept once, with its number of copies.
Conditions are the log's own SQL, parsed by Spark on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtbook.operators.prefix import running_sums
from courtbook.session import checkpoint_root, work_dir
from courtbook.sources.layered import is_true

ADDING = ("append", "replace")


def normalised_log(actions: DataFrame, dataset: str) -> DataFrame:
    """One dataset's log: repeats of an action_id dropped, action lower-cased, blank predicates NULL."""
    pred = F.trim(F.col("predicate"))
    return (
        actions.where(F.col("dataset") == dataset)
        .dropDuplicates(["action_id"])
        .select(
            "action_id", "issued_at", F.lower(F.trim("action")).alias("action"),
            F.when(pred != "", pred).alias("predicate"), "batch_id", "issued_by",
        )
    )


# A condition that one column equals a whole number: the column and the number.
EQUALS = r"(?i)^([a-z_][a-z0-9_]*)\s*=\s*([0-9]{1,18})$"


def _met_conditions(removals: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` with ``_met``: the conditions of ``removals`` that are true for each."""
    found = removals.select("column", F.when(F.col("column").isNull(), F.col("test")).alias("text")).distinct().collect()
    tested, met = lines, []
    for column in sorted(r["column"] for r in found if r["column"]):
        value = f"_{column}_named"
        named = removals.where(F.col("column") == column).select(F.col("value").alias(value)).distinct()
        tested = tested.join(named, F.col(column) == F.col(value), "left")
        met.append(F.concat(F.lit(f"{column}="), F.col(value)))
    met += [F.when(is_true(text), F.lit(text)) for text in sorted(r["text"] for r in found if r["text"])]
    return tested.select(*lines.columns, F.array_compact(F.array(*met)).cast("array<string>").alias("_met"))


def _replayed(actions: DataFrame, lines: DataFrame, dataset: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(tested, fates, adds): the added lines, what became of each kind of them, and the add calls.

    ``tested`` has the lines of every batch that the log adds, once each, with ``_met``. ``fates``
    has a row per add call and kind of line (``batch_id``, ``_met``): the call's ``add_seq``, the
    kind's number of lines, ``n``, and their ``fate``: 'deleted' (a later condition of the epoch
    is true for them), 'cleared' (the epoch was closed by a truncate or a delete without
    predicate), 'promoted', or 'staged' (the epoch is still open).
    ``adds`` has one row per add call: add_seq, action_id, issued_at, issued_by, action, batch_id.
    """
    log = normalised_log(actions, dataset)
    whole = [f.name.lower() for f in lines.schema if isinstance(f.dataType, T.IntegralType)]
    column = F.lower(F.regexp_extract("predicate", EQUALS, 1))
    clears = F.col("action").isin("truncate", "promote") | (
        (F.col("action") == "delete") & F.col("predicate").isNull())
    typed = log.select(
        "*", F.lit(dataset).alias("dataset_key"), clears.alias("clears"),
        F.when(column.isin(whole), column).alias("column"),
        F.when(column.isin(whole), F.regexp_extract("predicate", EQUALS, 2)).try_cast("bigint").alias("value"),
    )
    # The numbered log feeds several joins below; a checkpoint in the session's shared
    # checkpoint folder computes it once and cuts its lineage.
    checkpoint_root(log.sparkSession)
    numbered = running_sums(
        typed, "dataset_key", [F.col("issued_at"), F.col("action_id")], F.to_date("issued_at"),
        {"seq": F.lit(1).cast("bigint"), "cleared": F.col("clears").cast("bigint")},
    ).checkpoint()

    # Epoch e is closed by the (e+1)-th clearing call; other calls belong to epoch 'cleared'.
    closes = numbered.where("clears").select(
        (F.col("cleared") - 1).alias("epoch"), F.col("seq").alias("close_seq"),
        (F.col("action") == "promote").alias("close_promotes"),
    )
    removals = numbered.where(
        ~F.col("clears") & F.col("action").isin("delete", "replace") & F.col("predicate").isNotNull()
    ).select(
        F.col("cleared").alias("epoch"), F.col("seq").alias("event_seq"), "column", "value",
        F.coalesce(F.concat("column", F.lit("="), "value"), "predicate").alias("test"),
    )
    adds = numbered.where(F.col("action").isin(*ADDING) & F.col("batch_id").isNotNull()).select(
        F.col("cleared").alias("epoch"), F.col("seq").alias("add_seq"),
        "action_id", "issued_at", "issued_by", "action", "batch_id",
    )
    # A condition matters to an add call when its last use in the epoch comes later;
    # each call's list is then a set of distinct conditions, bounded like them.
    last_use = removals.groupBy("epoch", "test").agg(F.max("event_seq").alias("last_seq"))
    later = adds.join(last_use, "epoch").where(F.col("last_seq") > F.col("add_seq")).groupBy(
        "add_seq").agg(F.collect_set("test").alias("later"))
    schedule = _written(adds.join(later, "add_seq", "left").join(closes, "epoch", "left").select(
        "batch_id", "add_seq", F.coalesce("later", F.array().cast("array<string>")).alias("later"),
        "close_seq", "close_promotes",
    ), "add_schedule")

    added = lines.join(schedule.select("batch_id"), "batch_id", "left_semi")
    tested = _met_conditions(removals, added)
    fate = (
        F.when(F.arrays_overlap("later", "_met"), F.lit("deleted"))
        .when(F.col("close_seq").isNull(), F.lit("staged"))
        .when(F.col("close_promotes"), F.lit("promoted"))
        .otherwise(F.lit("cleared"))
    )
    kinds = tested.groupBy("batch_id", "_met").agg(F.count(F.lit(1)).alias("n"))
    fates = kinds.join(schedule, "batch_id").select("batch_id", "_met", "add_seq", "n", fate.alias("fate"))
    return tested, fates, adds.drop("epoch")


def _written(rows: DataFrame, name: str) -> DataFrame:
    """Written out, rows have a known size, from which the planner picks their join with the lines."""
    path = f"{work_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def kept_lines(actions: DataFrame, lines: DataFrame, dataset: str) -> DataFrame:
    """Lines that the log leaves in a ``layer``, 'staging' or 'production', and their number of ``copies``.

    ``lines`` must carry ``batch_id``. A line has as many copies as add calls left it there; repeated
    lines have a row each.
    """
    tested, fates, _ = _replayed(actions, lines, dataset)
    layer = F.when(F.col("fate") == "staged", F.lit("staging")).when(F.col("fate") == "promoted", F.lit("production"))
    copies = _written(fates.select("batch_id", "_met", layer.alias("layer")).where("layer IS NOT NULL")
                      .groupBy("batch_id", "_met", "layer").agg(F.count(F.lit(1)).alias("copies")), "kept_kinds")
    return tested.join(copies, ["batch_id", "_met"]).select(*lines.columns, "layer", "copies")


def repeated(rows: DataFrame) -> DataFrame:
    """Every row as often as its ``copies`` say."""
    copy = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return rows.withColumn("_copy", copy).drop("_copy", "copies")


def fates(actions: DataFrame, lines: DataFrame, dataset: str) -> DataFrame:
    """Lines added by the log with ``layer`` 'staging' or 'production' (removed rows dropped).

    ``lines`` must carry ``batch_id``; each add call contributes every line of
    its batch, once per call, repeats included.
    """
    return repeated(kept_lines(actions, lines, dataset))


def load_outcomes(actions: DataFrame, lines: DataFrame, dataset: str) -> DataFrame:
    """Per add call (append or replace) of the log: where its rows ended up.

    Columns: action_id, issued_at, issued_by, action, batch_id, rows_added, and of those
    rows_deleted (removed by a later predicate call in review), rows_cleared
    (dropped by a truncate or an unconditional delete), rows_promoted and
    rows_staged (still awaiting review). The four parts add up to rows_added.
    Counts combine map-side per kind of line, so a large batch is never gathered.
    """
    _, fates, adds = _replayed(actions, lines, dataset)

    def count_of(fate: str) -> Column:
        return F.sum(F.when(F.col("fate") == fate, F.col("n"))).alias(f"rows_{fate}")

    counts = fates.groupBy("add_seq").agg(
        F.sum("n").alias("rows_added"),
        *[count_of(f) for f in ("deleted", "cleared", "promoted", "staged")],
    )
    zero = F.lit(0).cast("bigint")
    return adds.join(counts, "add_seq", "left").select(
        "action_id", "issued_at", "issued_by", "action", "batch_id",
        *[F.coalesce(c, zero).alias(c) for c in
          ("rows_added", "rows_deleted", "rows_cleared", "rows_promoted", "rows_staged")],
    )
