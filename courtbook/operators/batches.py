"""Newest load batch per storage layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_batch_rows(layers: DataFrame) -> DataFrame:
    """Rows of each layer that belong to that layer's largest batch_id.

    Input columns: layer, batch_id, row_id. The per-layer maximum has one row
    per layer, a size fixed by the number of layers, so it is broadcast and
    the rows are filtered map-side without shuffling them.
    """
    newest = layers.groupBy("layer").agg(F.max("batch_id").alias("batch_id"))
    return layers.join(F.broadcast(newest), ["layer", "batch_id"], "left_semi").select(
        "layer", "batch_id", "row_id"
    )


def layer_progress(layers: dict[str, DataFrame]) -> DataFrame:
    """How far each named layer has got: layer, newest_batch_id, newest_rows, total_rows.

    Rows are counted per batch before anything is brought together. An empty layer
    gives a row with NULL, 0 and 0. Where a layer has a column ``copies``, a row counts that often.
    """

    def progress(name: str, rows: DataFrame) -> DataFrame:
        copies = F.col("copies") if "copies" in rows.columns else F.lit(1)
        newest = F.max(F.when(F.col("batch_id").isNotNull(), F.struct("batch_id", "count")))
        return rows.groupBy("batch_id").agg(F.sum(copies).alias("count")).agg(newest.alias("newest"), F.sum("count").alias("total")).select(
            F.lit(name).alias("layer"), F.col("newest.batch_id").alias("newest_batch_id"),
            F.coalesce("newest.count", F.lit(0)).alias("newest_rows"), F.coalesce("total", F.lit(0)).alias("total_rows"))

    return reduce(DataFrame.unionByName, (progress(name, rows) for name, rows in layers.items()))


def storage_by_batch(layers: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per layer and batch, the rows that readers see and the rows still stored.

    ``layers`` gives each layer's live and stored rows; a batch may occur in only one of them.
    """
    counted = [
        rows.select("batch_id", F.lit(layer).alias("layer"), F.lit(int(not stored)).alias("live"), F.lit(int(stored)).alias("stored"))
        for layer, pair in layers.items() for stored, rows in enumerate(pair)
    ]
    return reduce(DataFrame.union, counted).groupBy("layer", "batch_id").agg(
        F.sum("live").alias("live_rows"), F.sum("stored").alias("stored_rows"))
