"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned from a sample turns vectors into bits that keep their angles. Codes
are cut into substrings, each with its own index. Codes within ``r`` bits of a query agree
with it to ``r // m`` bits in one of the ``m`` substrings, so probing the indexes
with that many flips finds every one; cosines of the vectors then rank them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtbook.llm.storage import stored

_SUBSTRING_BITS = 16
_TURNS = 30


def usable(vector: Column) -> Column:
    """Whether a vector has numbers only and isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of unit vectors and the rotation under which signs lose least (iterative quantization)."""
    mean = sample.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov((sample - mean).T).reshape(len(mean), -1))
    projected = (sample - mean) @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(0).normal(size=axes.shape))
    for _ in range(_TURNS):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return mean, axes @ turn


def codes(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Codes as rows of 16-bit substrings; missing bits are 0."""
    bits = np.packbits((vectors - mean) @ rotation > 0, axis=1)
    return np.pad(bits, ((0, 0), (0, bits.shape[1] % 2))).view(">u2").astype(np.uint16)


def learn_radius(sample: np.ndarray, coded: np.ndarray, k: int, recall: float) -> int:
    """The code distance that holds ``recall`` of the sample's own ``k`` nearest pairs.

    In the whole table the nearest vectors are nearer than in the sample, so it finds more there.
    """
    asked = slice(0, min(500, len(sample)))
    near = sample[asked] @ sample.T
    np.fill_diagonal(near, -2)
    nearest = np.argsort(-near, axis=1)[:, :k]
    distance = np.bitwise_count(coded[asked, None] ^ coded[nearest]).sum(axis=2)
    return int(np.quantile(distance, recall, method="higher"))


class SubstringIndex:
    """One block of unit vectors, found through each substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> None:
        self.ids, self.vectors, self.mean, self.rotation = ids, vectors, mean, rotation
        self.coded = coded = codes(vectors, mean, rotation)
        self.order = [np.argsort(part, kind="stable") for part in coded.T]
        self.edges = [np.searchsorted(part[order], np.arange((1 << _SUBSTRING_BITS) + 1)) for part, order in zip(coded.T, self.order, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes within ``radius`` bits."""
        probes = flips(min(radius // len(code), _SUBSTRING_BITS))
        found = np.zeros(len(self.coded), bool)
        for part, order, edges in zip(code, self.order, self.edges, strict=True):
            keys = probes ^ part
            low, n = edges[keys], edges[keys + np.int64(1)] - edges[keys]
            low, n = low[n > 0], n[n > 0]
            found[order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]] = True
        places = np.flatnonzero(found)
        return places[np.bitwise_count(self.coded[places] ^ code).sum(axis=1) <= radius]

    def nearest(self, asked: np.ndarray, vectors: np.ndarray, k: int, radius: int) -> list[pa.Array]:
        """``(query id, id, cosine)`` of the ``k`` nearest within ``radius``, or in the narrowest wider one that holds so many."""
        found = []
        for query, vector, code in zip(asked, vectors, codes(vectors, self.mean, self.rotation), strict=True):
            reach = radius
            while True:
                places = self.within(code, reach)
                places = places[self.ids[places] != query]
                if len(places) >= k or reach >= _SUBSTRING_BITS * len(code):
                    break
                reach += len(code)
            score = (self.vectors[places] * vector).sum(axis=1)
            best = np.lexsort((self.ids[places], -score))[:k]
            found.append((np.full(len(best), query), self.ids[places][best], score[best]))
        return [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]


_FLIPS: dict[int, np.ndarray] = {}


def flips(most: int) -> np.ndarray:
    """All 16-bit masks with at most so many bits set."""
    if most not in _FLIPS:
        _FLIPS[most] = np.array([sum(1 << b for b in bits) for n in range(most + 1)
                                 for bits in combinations(range(_SUBSTRING_BITS), n)], np.int64)
    return _FLIPS[most]


def nearest(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = 0.98, sample_rows: int = 20_000, block_rows: int = 50_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for every query row.

    ``queries`` is the condition on ``vectors`` that picks the queries. The rotation and the
    search radius are learned from ``sample_rows`` rows at most; every row is indexed once, in
    blocks of about ``block_rows``, and the queries are sent to the blocks. Where a
    block has fewer than ``k`` codes in the radius, it is widened until there are enough, so a
    query gets all candidates if there are fewer than ``k``. Scores are cosines in double
    precision; ties go to the smaller id. Vectors that are null, zero, hold null or
    non-finite components, or differ in length from most take no part. Rows with a query's
    own id aren't its candidates, and repeated rows count once.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"), queries.alias("asked"))
            .where(F.col("vec_id").isNotNull() & usable(F.col("v"))).dropDuplicates(["vec_id", "v"]))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = stored(rows.where(F.size("v") == lengths[0]["n"]), "vectors")
    total = rows.count()
    share = min(1.0, 1.2 * sample_rows / total)
    sample = unit(np.array([r["v"] for r in rows.select("v").sample(share, seed=1).limit(sample_rows).collect()]
                           or [rows.first()["v"]]))
    mean, rotation = learn_rotation(sample)
    radius = learn_radius(sample, codes(sample, mean, rotation), k, recall)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, index = -1, [], None
        for block, asking, ids, vectors in _runs(batches):
            own = unit(vectors)
            if not asking:
                if block != number:
                    number, held, index = block, [], None
                held.append((ids, own))
            elif block == number:
                if index is None:
                    index = SubstringIndex(*map(np.concatenate, zip(*held, strict=True)), mean, rotation)
                    held = []
                yield pa.RecordBatch.from_arrays(index.nearest(ids, own, k, radius), ["query_id", "vec_id", "score"])

    blocks = -(-total // block_rows)
    indexed = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asking"), "vec_id", "v")
    asked = rows.where("asked").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asking"), "vec_id", "v")
    # A block's vectors come first and its queries after them, so that only the vectors are held.
    found = (indexed.unionByName(asked).repartitionById(blocks, "block").sortWithinPartitions("block", "asking")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Consecutive rows ``(block, asking, id, vector)`` that agree in the first two, as arrays."""
    for batch in batches:
        if not batch.num_rows:
            continue
        block, asking, ids = (column.to_numpy(zero_copy_only=False) for column in batch.columns[:3])
        vectors = batch.column(3).flatten().to_numpy().reshape(len(ids), -1)
        edges = np.flatnonzero((block[1:] != block[:-1]) | (asking[1:] != asking[:-1])) + 1
        for start, stop in pairwise([0, *edges.tolist(), len(ids)]):
            yield int(block[start]), bool(asking[start]), ids[start:stop], vectors[start:stop]
