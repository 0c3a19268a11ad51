"""Best-fit packing of tokenized documents into sequences of a fixed size.

Documents and gaps are ordered by size. In each step the documents of one size, largest
first, go to the tightest gaps that hold them; ranks settle which document gets
which gap, the gaps shrink, and the next step follows. Documents of one size are
interchangeable, so the steps work on how many there are of each size, and the rank
that a document has among its equals, counted on the cluster, tells its place.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtbook.llm.storage import stored

#: Unicode white space, as the tokenizer's split pattern understands it.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: Runs that the split pattern never joins: each is tokenized on its own, so it can be remembered.
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: The tokenizer's own split pattern.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"
_REMEMBERED = 400_000


class _ChunkIds(dict):
    """Little-endian 32-bit token ids of text chunks, remembered up to a bound."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encode = tiktoken.Encoding("bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.end = np.array([len(ranks)], "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = self[chunk] = np.array(self.encode(chunk), "<u4").tobytes()
        return ids

    def of(self, text: str) -> bytes:
        parts = text.split(_END_OF_TEXT)
        return self.end.join(b"".join(map(self.__getitem__, _CHUNK.findall(part))) for part in parts)


@lru_cache(maxsize=1)
def _chunk_ids(ranks: bytes) -> _ChunkIds:
    return _ChunkIds({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """The byte-level BPE's rank file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_pieces(docs: DataFrame, ranks: bytes, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ids and a closing 0, cut into pieces of ``size`` with the odd one first.

    ``part`` and ``nth`` number the pieces of each length within a task; store the result
    before using them.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = _chunk_ids(ranks), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column(1)):
                ids = known.of(text.as_py() or "") + bytes(4)
                total = len(ids) // 4
                starts = [0, *range(total % size or size, total, size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    rows.append((k, piece, a, b - a, zlib.crc32(memoryview(ids)[4 * a: 4 * b]), seen[b - a]))
                    seen[b - a] += 1
            table = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[0])), pa.array(table[1].astype(np.int32)), *map(pa.array, table[2:]),
                 pa.array(np.full(len(rows), part))], ["id", "piece", "start", "length", "crc", "nth", "part"])

    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, crc long, nth long, part long")


def best_fit(counts: dict[int, int], size: int) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first rank, pieces per sequence, first sequence, offset).

    ``counts`` has the number of pieces by length. A run of sequences with the same gap is
    filled at once. Filling more than halves its gap, so there are few rows, however many pieces.
    """
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    placed: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def add(gap: int, first: int, n: int) -> None:
        if n and gap:
            if gap not in runs:
                insort(gaps, gap)
                runs[gap] = []
            runs[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                gap, first, n = size, sequences, -(-left // (size // length))
                sequences += n
            each = min(gap // length, left)
            used = min(n, left // each)
            placed.append((length, rank, each, first, size - gap))
            add(gap - each * length, first, used)
            add(gap, first + used, n - used)
            rank += used * each
            left -= used * each
    return np.array(placed, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, ranks: bytes, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    Only documents of over ``size`` tokens are cut. Sequences are filled from offset 0
    without gaps. Null and empty texts are a single closing token. Repeated rows are
    packed as often as they occur.
    """
    pieces = stored(token_pieces(docs, ranks, size, id_col, text_col), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = best_fit(counts, size)
    # Rows are found by length and rank together; ranks stay far below 2**50.
    order = np.lexsort((places[:, 1], places[:, 0]))
    places = places[order]
    keys = (places[:, 0] << 50) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            _, first_rank, each, first, offset = places[np.searchsorted(keys, (length << 50) + rank, "right") - 1].T
            nth = rank - first_rank
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(first + nth // each), pa.array(offset + nth % each * length)],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "part"]).select(
        "id", "piece", "start", "length", "crc", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, f"id {pieces.schema['id'].dataType.simpleString()}, piece int, start long, length long, "
                                    "ids_crc32 long, sequence_id long, offset long")
