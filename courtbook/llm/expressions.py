"""Column expressions shared by the operators that run without Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: the characters that part words.
WHITE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where a lambda in it runs per element."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The text's words, parted by ASCII white space."""
    for char in WHITE[1:]:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    rest = text
    for char in chars:
        rest = F.replace(rest, F.lit(char), F.lit(""))
    return F.length(text) - F.length(rest)


def has_word(line: Column) -> Column:
    return F.length(F.btrim(line, F.lit(WHITE))) > 0


def array_or_empty(condition: Column, start: int, stop: Column) -> Column:
    """``start .. stop``, or no numbers where ``condition`` fails."""
    return F.when(condition, F.sequence(F.lit(start), stop)).otherwise(F.array().cast("array<int>"))


def document_key(id_col: str, text_col: str) -> Column:
    """What tells documents apart: id and text hash, as a struct ``(id, t)``."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("t"))


def rewrite_texts(docs: DataFrame, id_col: str, text_col: str, cuts: DataFrame,
                  rewrite: Callable[[Column, Column], Column]) -> DataFrame:
    """``docs`` with ``rewrite(text, cut)`` as the text of those named in ``cuts(doc, cut)``.

    ``doc`` is a ``document_key``. Rows travel as one struct, so no column of theirs can
    clash with one of ``cuts``.
    """
    row, doc = F.col("row"), F.col("doc")
    text = row[text_col]
    same = row[id_col].eqNullSafe(doc["id"]) & (F.xxhash64(text) == doc["t"])
    joined = docs.select(F.struct(*docs.columns).alias("row")).join(cuts, same, "left")
    new_text = F.when(doc.isNull(), text).otherwise(rewrite(text, F.col("cut")))
    return joined.select(*((new_text if c == text_col else row[c]).alias(c) for c in docs.columns))
