"""Links between the members of index buckets, without listing all pairs.

An index puts rows that may be alike under a common key. Buckets may be hot, so
``cells`` cuts a large one into chunks and deals every pair of chunks to its own
cell. ``tree_links`` then looks at the rows of a cell in one task and returns only
links that join parts not yet connected there: fewer than it has members, however
many pairs are alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def cells(rows: DataFrame, member: str, chunk_rows: int) -> DataFrame:
    """Add ``cell`` to ``rows``, so that (key, cell) has about ``2 * chunk_rows`` rows at most
    and any two rows of one ``key`` meet in some cell."""
    hot = (rows.groupBy("key").count().where(F.col("count") > chunk_rows)
           .select("key", F.ceil(F.col("count") / chunk_rows).alias("chunks")))
    chunks = F.coalesce("chunks", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64(member), chunks)
    return (rows.join(hot, "key", "left")
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
            .withColumn("cell", F.least("own", "other") * 2**31 + F.greatest("own", "other"))
            .drop("chunks", "own", "other"))


def by_cell(rows: DataFrame) -> DataFrame:
    """Bring the rows of each (key, cell) together in one task, next to each other."""
    return rows.repartition("key", "cell").sortWithinPartitions("key", "cell")


def whole_cells(batches: Iterator[pa.RecordBatch], rows_at_once: int = 1_000_000) -> Iterator[pa.Table]:
    """Join Arrow batches of ``by_cell`` into tables of about so many rows that never split a (key, cell)."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows >= rows_at_once:
            table = pa.Table.from_batches(held)
            key, cell = (table[c].to_numpy() for c in ("key", "cell"))
            cut = int(np.flatnonzero((key != key[-1]) | (cell != cell[-1]))[-1:].sum() + 1)
            if (key[0], cell[0]) != (key[-1], cell[-1]):
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
                rows = sum(b.num_rows for b in held)
    if held:
        yield pa.Table.from_batches(held)


def cell_numbers(table: pa.Table) -> np.ndarray:
    """Number the (key, cell) groups of a table from ``whole_cells``."""
    key, cell = (table[c].to_numpy() for c in ("key", "cell"))
    return np.concatenate(([0], np.cumsum((key[1:] != key[:-1]) | (cell[1:] != cell[:-1]))))


def tree_links(group: np.ndarray, node: np.ndarray,
               alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of links that connect all alike rows of each group.

    ``group`` is sorted; ``node`` numbers the members from 0, one member may stand
    in several groups. ``alike(i, j)`` judges rows pairwise; pairs already connected
    through earlier links aren't judged again.
    """
    root = np.arange(int(node.max(initial=-1)) + 1)
    left: list[int] = []
    right: list[int] = []
    first = np.flatnonzero(group[1:] == group[:-1])
    step = 1
    while first.size:
        second = first + step
        apart = root[node[first]] != root[node[second]]
        i, j = first[apart], second[apart]
        if i.size:
            close = alike(i, j)
            i, j = i[close], j[close]
        if i.size:
            parent: dict[int, int] = {}

            def find(x: int, parent: dict[int, int] = parent) -> int:
                while x in parent:
                    if parent[x] in parent:
                        parent[x] = parent[parent[x]]
                    x = parent[x]
                return x

            for p, q, x, y in zip(i.tolist(), j.tolist(), root[node[i]].tolist(), root[node[j]].tolist(), strict=True):
                x, y = find(x), find(y)
                if x != y:
                    parent[max(x, y)] = min(x, y)
                    left.append(p)
                    right.append(q)
            moved = np.arange(root.size)
            moved[list(parent)] = [find(x) for x in list(parent)]
            root = moved[root]
        step += 1
        first = first[first + step < group.size]
        first = first[group[first + step] == group[first]]
    return np.array(left, np.int64), np.array(right, np.int64)
