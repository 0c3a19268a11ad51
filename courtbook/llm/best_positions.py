"""Ranked lexical search by the best position algorithm.

The documents are dealt to shards. In each shard every term of the queries has an impact list: its
documents by falling contribution to a score. A query reads its terms' lists from the top, all to
the same depth. Each document met is looked up in the query's other lists at once, which
gives its whole score and marks its place in every list. The best position of a list is the end of
its unbroken run of marked places from the top. No document still unseen can score more than the
contributions at the best positions add up to, so reading stops when that sum lies
strictly below the last score of the result; at equality an unseen document might win the tie.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtbook.llm.storage import stored

#: Maps A-Z to a-z and every ASCII character that is no letter or digit to a space.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Maximal runs of ASCII letters and digits and all other characters beyond ASCII, A-Z lowered."""
    return text.translate(_FOLD).split() if text else []


class ImpactLists:
    """The impact lists of one shard, with an index for direct access by document."""

    def __init__(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Postings, each (row, term) once, by ascending row."""
        by_row = np.argsort(term, kind="stable")
        term = term[by_row]
        self.starts = np.searchsorted(term, np.arange(term.max(initial=-1) + 2))
        self.row_index = row[by_row]
        order = np.lexsort((-impact[by_row], term))
        self.rows, self.impacts = self.row_index[order], impact[by_row][order]
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order))

    def span(self, term: int) -> tuple[int, int]:
        return (int(self.starts[term]), int(self.starts[term + 1])) if term + 1 < len(self.starts) else (0, 0)

    def find(self, span: tuple[int, int], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``rows`` are in the list, and their places in order of impact."""
        own = self.row_index[span[0]: span[1]]
        at = np.minimum(np.searchsorted(own, rows), len(own) - 1)
        hit = own[at] == rows
        return hit, self.places[span[0] + at[hit]]


def top_rows(lists: ImpactLists, terms: dict[int, int], limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``limit`` best rows with a score above 0; ties go to the smaller row.

    ``terms`` gives how often each term counts.
    """
    spans = {t: lists.span(t) for t in terms}
    used = [(spans[t], n) for t, n in terms.items() if spans[t][0] < spans[t][1]]
    marked = [np.zeros(b - a + 1, bool) for (a, b), _ in used]
    best = [0] * len(used)
    met = np.empty(0, np.int64)
    rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    depth, step = 0, limit
    while any(depth < b - a for (a, b), _ in used):
        read = np.unique(np.concatenate([lists.rows[a + depth: min(a + depth + step, b)] for (a, b), _ in used]))
        new = np.setdiff1d(read, met, assume_unique=True)
        met = np.union1d(met, new)
        total = np.zeros(len(new), np.int64)
        bound = 0
        for k, (span, n) in enumerate(used):
            hit, places = lists.find(span, new)
            total[hit] += n * lists.impacts[places]
            marked[k][places - span[0]] = True
            best[k] += int(np.argmin(marked[k][best[k]:]))
            if best[k] < span[1] - span[0]:
                bound += n * int(lists.impacts[span[0] + best[k] - 1])
        rows, scores = np.concatenate((rows, new[total > 0])), np.concatenate((scores, total[total > 0]))
        first = np.lexsort((rows, -scores))[:limit]
        rows, scores = rows[first], scores[first]
        if len(rows) == limit and bound < scores[-1]:
            break
        depth, step = depth + step, 2 * step
    return rows, scores


def _postings(docs: DataFrame, id_col: str, text_col: str, numbers: dict[bytes, int]) -> DataFrame:
    """``(id, n, terms, counts)`` of every document with a term: its length and the query terms in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, lengths, terms, counts = [], [], [], []
            for k, text in enumerate(batch.column(1)):
                words = terms_of(text.as_py())
                if words:
                    known = np.array([x for x in map(numbers.get, words) if x is not None], np.int32)
                    found, times = np.unique(known, return_counts=True)
                    keep.append(k)
                    lengths.append(len(words))
                    terms.append(found)
                    counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep, pa.int64())), pa.array(lengths, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))], ["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(count, f"id {docs.schema[id_col].dataType.simpleString()}, n long, terms array<int>, counts array<long>")


def _search_block(docs: DataFrame, items: list[tuple], id_col: str, text_col: str, item_type: str, limit: int,
                  shard_postings: int) -> DataFrame:
    queries = [Counter(terms_of(text.encode())) for _, text in items]
    numbers = {term: k for k, term in enumerate(sorted(set().union(*queries)))}
    asked = [{numbers[t]: n for t, n in q.items()} for q in queries]
    found = stored(_postings(docs, id_col, text_col, numbers), "search-postings")
    n_docs, n_terms = found.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    # One row per term of the block's queries.
    for term, df in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= shard_postings:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            # Rows in the order of their ids, so that ties go to the smaller id.
            shard = shard.take(pc.sort_indices(shard, [("id", "ascending")], null_placement="at_start")).combine_chunks()
            lengths, terms, counts = shard["n"].to_numpy(), shard["terms"].combine_chunks(), shard["counts"].combine_chunks()
            row = np.repeat(np.arange(len(shard)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
            term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            norm = 75 + 25 * lengths * n_docs // n_terms
            lists = ImpactLists(row, term, weights[term] * (10**9 * tf // (1000 * tf + 12 * norm[row])))
            for k, (item_id, _) in enumerate(items):
                rows, scores = top_rows(lists, asked[k], limit)
                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k] * len(rows), pa.int32()), pa.array([item_id] * len(rows), item_arrow),
                         shard["id"].combine_chunks().take(pa.array(rows)), pa.array(scores)], ["item", "item_id", "id", "score"])

    item_arrow = pa.int64() if item_type in ("bigint", "int", "smallint", "tinyint") else pa.string()
    id_type = docs.schema[id_col].dataType.simpleString()
    best = found.mapInArrow(search, f"item int, item_id {'long' if item_arrow == pa.int64() else 'string'}, id {id_type}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).select("item_id", "rank", "id", "score")


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           query_col: str = "text", limit: int = 20, block_chars: int = 4_000_000, shard_postings: int = 4_000_000) -> DataFrame:
    """``(item_id, rank, id, score)``: the ``limit`` best documents of every item with a score above 0.

    Items are searched in blocks of about ``block_chars`` characters, so what a task holds of them is
    bounded however many there are; a shard holds about ``shard_postings`` postings. Null and
    empty documents match nothing, nor do items without a term. Repeated documents are ranked each
    on its own; repeated items, equal in id and text, are answered once. Ties go to the smaller
    id, null first. Item ids are whole numbers or else returned as text.
    """
    item_type = items.schema[item_col].dataType.simpleString()
    queries = stored(items.select(F.col(item_col).alias("item_id"), F.col(query_col).alias("text")).where("text IS NOT NULL").distinct(), "search-items")
    blocks = max(1, math.ceil((queries.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    if item_type not in ("bigint", "int", "smallint", "tinyint"):
        queries = queries.withColumn("item_id", F.col("item_id").cast("string"))
    found = [stored(_search_block(docs, [tuple(r) for r in queries.where(block == b).collect()], id_col, text_col, item_type,
                                  limit, shard_postings), "search-results") for b in range(blocks)]
    return reduce(DataFrame.union, found)
