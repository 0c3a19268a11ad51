"""Near-duplicate documents by SimHash fingerprints and deletion variants.

Two fingerprints that differ in at most ``k`` bits, cut into ``k // 2 + 1``
segments, have a segment that differs in at most one bit. Every segment is
therefore indexed once per bit with that bit wiped out: an equality join on these
variants meets each pair that can link, and the full distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.llm.buckets import by_cell, cell_numbers, cells, tree_links, whole_cells
from courtbook.llm.components import component_labels
from courtbook.llm.storage import stored
from courtbook.llm.words import lower_words, shingle_hashes

_SEED = 42
_BITS = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The text's 64-bit SimHash as a signed number; 0 without words."""
    hashes = shingle_hashes(lower_words(text), shingle_words, _SEED)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``(id, fp)`` for every row, from the whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, f"id {docs.schema[id_col].dataType.simpleString()}, fp long")


def segment_masks(max_bits: int) -> list[int]:
    """For each of the 64 bits, the mask of its segment without that bit."""
    edges = np.linspace(0, _BITS, max_bits // 2 + 2).astype(int).tolist()
    return [((1 << b) - (1 << a)) & ~(1 << bit) for a, b in zip(edges, edges[1:], strict=False)
            for bit in range(a, b)]


def fingerprint_links(distinct: DataFrame, max_bits: int, chunk_rows: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` holds each ``fp`` once. Of fingerprints that are connected through
    others, not every pair is listed.
    """
    masks = np.array(segment_masks(max_bits), np.uint64)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A key is a hash of the wiped segment and the bit's place; the distance check removes chance meetings.
        place = np.arange(1, _BITS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            fps = batch.column(0).to_numpy()
            keys = ((fps.view(np.uint64)[:, None] & masks) ^ place).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(fps, _BITS))], ["key", "fp"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            fp = table["fp"].to_numpy()
            _, node = np.unique(fp, return_inverse=True)
            i, j = tree_links(cell_numbers(table), node, lambda i, j, fp=fp: np.bitwise_count((fp[i] ^ fp[j]).view(np.uint64)) <= max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(fp[i]), pa.array(fp[j])], ["a", "b"])

    index = distinct.select("fp").mapInArrow(variants, "key long, fp long")
    return by_cell(cells(index, "fp", chunk_rows)).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits. Texts that are null, empty or blank have fingerprint 0 and link
    like any other. Repeated rows are returned as often as they occur. Null ids are
    never the smallest; a component with null ids only has a null ``component_id``.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "simhash-distinct")
    labels = component_labels(fingerprint_links(distinct, max_bits), "simhash-links")
    labelled = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("label", "fp").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    members = labelled.join(smallest, "label").select("fp", "component_id")
    return prints.join(members, "fp").select("id", "fp", "component_id")
