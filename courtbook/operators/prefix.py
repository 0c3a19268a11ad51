"""Running (prefix) sums along an ordered key that never gather a key in one task.

A window partitioned by player would send all of a player's rows to one task;
one player may hold a large share of all rows. Instead every key's rows are cut
into chunks by a column that rises with the order (a calendar day, by default):

1. per (key, chunk) totals, an ordinary aggregate with map-side combine;
2. per key, the running total of earlier chunks, a window over chunk totals
   (bounded by the number of chunks, e.g. days, not by rows);
3. per (key, chunk), the running total inside the chunk, a window whose
   partitions are single chunks spread over many tasks;
4. the two added after a join on (key, chunk).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_chunk(ts_col: str) -> Column:
    """Calendar day of a timestamp: the default chunk for game-ordered keys."""
    return F.to_date(F.col(ts_col))


def running_sums(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    chunk: Column,
    sums: dict[str, Column],
) -> DataFrame:
    """Add, per name in ``sums``, the inclusive running sum of its expression.

    ``order`` must sort rows within a key and ``chunk`` must never decrease
    along that order. Rows that tie on ``order`` get consecutive positions in
    an arbitrary order among themselves.
    """
    names = list(sums)
    staged = df.select("*", chunk.alias("_chunk"), *[e.alias(f"_v_{n}") for n, e in sums.items()])

    totals = staged.groupBy(key, "_chunk").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names]
    )
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        key, "_chunk",
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names],
    )

    inside = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.select("*", *[F.sum(f"_v_{n}").over(inside).alias(f"_l_{n}") for n in names])
    joined = local.join(offsets, [key, "_chunk"], "inner")
    keep = [c for c in df.columns if c not in names]
    return joined.select(*keep, *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).alias(n) for n in names])
