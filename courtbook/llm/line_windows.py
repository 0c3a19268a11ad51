"""Removal of repeated passages by overlapping windows of three lines.

A window of three consecutive lines that occurs again, anywhere in the table, is a
repeated passage. Its first occurrence stays; the lines under all later ones are
removed. Only hashes are grouped and joined, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.llm.expressions import WHITE, array_or_empty, document_key, has_word, let, rewrite_texts

_LINES = 3


def _worded_lines(lines: Column) -> Column:
    """Lines with words, trimmed, each with its place among all lines."""
    placed = F.transform(lines, lambda line, i: F.struct(F.btrim(line, F.lit(WHITE)).alias("line"), i.alias("i")))
    return F.filter(placed, lambda x: has_word(x["line"]))


def _windows(lines: Column) -> Column:
    """``(k, h1, h2)`` of every window; two 64-bit hashes keep chance matches out of large tables."""

    def hashed(found: Column) -> Column:
        starts = array_or_empty(F.size(found) >= _LINES, 0, F.size(found) - _LINES)

        def window(k: Column) -> Column:
            run = [F.get(found, k + n)["line"] for n in range(_LINES)]
            return F.struct(k.alias("k"), F.xxhash64(*run).alias("h1"),
                            F.xxhash64(F.lit(_LINES), *reversed(run)).alias("h2"))

        return F.transform(starts, window)

    return let(_worded_lines(lines), hashed)


def _without(lines: Column, windows: Column) -> Column:
    """``lines`` without those under the window numbers given."""

    def rest(found: Column) -> Column:
        covered = F.flatten(F.transform(windows, lambda k: F.transform(
            F.sequence(k, k + _LINES - 1), lambda n: F.get(found, n)["i"])))
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
        return F.transform(left, lambda i: F.get(lines, i))

    return let(_worded_lines(lines), rest)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``; every row and column stays.

    Occurrences are ordered by id, then text hash, then place. A later occurrence
    that overlaps the first in the same text is left alone. Lines are compared
    without white space at their ends, and lines without words are skipped. Texts of
    fewer than three lines with words, null ones too, come back unchanged. Rows alike
    in id and text are one document and share its result; null ids come first.
    """
    found = (docs.select(document_key(id_col, text_col).alias("doc"), F.explode(_windows(F.split(text_col, "\n"))).alias("w"))
             .select("doc", "w.*"))
    first = (found.groupBy("h1", "h2").agg(F.min(F.struct("doc", "k")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    later = (found.join(first, ["h1", "h2"])
             .where((F.col("doc") != F.col("first.doc")) | (F.col("k") >= F.col("first.k") + _LINES))
             .groupBy("doc").agg(F.collect_set("k").alias("cut")))
    return rewrite_texts(docs, id_col, text_col, later, lambda text, cut: let(
        F.split(text, "\n"), lambda lines: F.array_join(_without(lines, cut), "\n")))
