"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.llm.storage import stored


def component_labels(links: DataFrame, name: str) -> DataFrame:
    """``(node, label)`` for every node of ``links(a, b)``; linked nodes share a label.

    Nodes are longs, ideally hash values. In each pass a node moves to the smallest
    node within two steps of it and the links are redrawn between the nodes moved
    to. The graph shrinks until no link is left; a star vanishes in one pass and a
    chain of hashed nodes loses a constant share of its length. Links to the node
    itself are dropped; an empty table gives an empty result.
    """
    links = stored(_tidy(links.select("a", "b")), name)
    moves: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        step = both.join(near.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("m").alias("m"))
        move = stored(step.join(near.withColumnRenamed("m", "own"), "a")
                      .select(F.col("a").alias("node"), F.least("m", "own").alias("label")), name)
        moves.append(move)
        ends = links.join(move.toDF("a", "x"), "a").join(move.toDF("b", "y"), "b")
        links = stored(_tidy(ends.select(F.col("x").alias("a"), F.col("y").alias("b"))), name)
    if not moves:
        return links.toDF("node", "label")
    labels = moves.pop()
    while moves:
        labels = (moves.pop().withColumnRenamed("label", "via")
                  .join(labels.toDF("via", "label"), "via", "left")
                  .select("node", F.coalesce("label", "via").alias("label")))
    return labels


def _tidy(links: DataFrame) -> DataFrame:
    return (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())
