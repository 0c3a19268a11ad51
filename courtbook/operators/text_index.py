"""Substring search from a stored index of three-letter pieces.

The index lists, for every piece of three characters, the texts that hold it, lower-cased. A
text holds a search string only if it holds all of its pieces, so a search reads the lists of a few
pieces and then only the texts they have in common. The last pieces of a text are shorter,
which lets strings of one or two characters be found as the beginnings of pieces.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3


def pieces(text: Column) -> Column:
    """The distinct pieces of a text, one starting at each character."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"(?s)(?=(.{{1,{PIECE}}}))"), F.lit(1)))


def write_text_index(texts: DataFrame, id_col: str, text_col: str, path: str) -> None:
    """Write the index ``(piece, id)`` of ``texts``, sorted so that a search skips the other pieces' files."""
    index = texts.select(F.explode(pieces(F.col(text_col))).alias("piece"), F.col(id_col).alias("id"))
    index.repartitionByRange("piece", "id").sortWithinPartitions("piece").write.mode("overwrite").parquet(path)


def texts_with(index: DataFrame, searches: Sequence[str]) -> DataFrame:
    """``(search, id)`` of the texts that hold all pieces of a search string.

    They include every text that holds the string itself, whatever its case. An empty string finds nothing.
    """
    found = [index.select(F.lit("").alias("search"), "id").limit(0)]
    for search in dict.fromkeys(s for s in searches if s):
        lowered = search.lower()
        asked = {lowered[k: k + PIECE] for k in range(len(lowered) - PIECE + 1)}
        rows = index.where(F.col("piece").isin(*asked) if asked else F.col("piece").startswith(lowered))
        needed = max(1, len(asked))
        found.append(rows.groupBy("id").agg(F.count_distinct("piece").alias("n")).where(F.col("n") >= needed)
                     .select(F.lit(search).alias("search"), "id"))
    return reduce(DataFrame.union, found)
