"""Fill-in-the-middle training texts, kept as piece tables until they are written out.

A document is a list of pieces: descriptors ``(buffer, start, end)`` over two buffers that never
change, the text and the sentinels. A cut splits a descriptor in two, an arrangement puts
descriptors in another order with a sentinel before each part, and the inverse order restores
the document. Characters are copied once, when the result is written; digests read the
buffers piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTINELS = ("<P>", "<M>", "<S>")  # before the prefix, the middle and the suffix
#: The order of prefix (0), middle (1) and suffix (2) in each form.
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"
_ROWS_AT_ONCE = 500


class Piece(NamedTuple):
    buffer: int
    start: int
    end: int


_TEXT, _MARKS = 0, 1
_MARK_BUFFER = "".join(SENTINELS)
_MARK_PIECES = tuple(Piece(_MARKS, _MARK_BUFFER.index(s), _MARK_BUFFER.index(s) + len(s)) for s in SENTINELS)


def cut(piece: Piece, places: Sequence[int]) -> list[Piece]:
    """Split a descriptor at ascending ``places``, counted in its buffer."""
    edges = [piece.start, *places, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(edges, edges[1:], strict=False)]


def arrange(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return [piece for part in ARRANGEMENTS[form] for piece in (_MARK_PIECES[part], parts[part])]


def disarrange(output: str, form: str) -> list[Piece]:
    """Descriptors over ``output`` that give the document back: its parts without sentinels, in text order."""
    found: dict[int, Piece] = {}
    start = end = len(output)
    for part in reversed(ARRANGEMENTS[form]):
        start = output.rindex(SENTINELS[part], 0, end)
        found[part] = Piece(_TEXT, start + len(SENTINELS[part]), end)
        end = start
    return [found[part] for part in sorted(found)]


def written(pieces: Sequence[Piece], text: str) -> str:
    buffers = (text, _MARK_BUFFER)
    return "".join(buffers[p.buffer][p.start:p.end] for p in pieces)


def digest(pieces: Sequence[Piece], text: str) -> str:
    """Hex SHA-256 of the pieces' UTF-8 bytes, read from the buffers one after the other."""
    buffers, total = (text, _MARK_BUFFER), hashlib.sha256()
    for p in pieces:
        total.update(buffers[p.buffer][p.start:p.end].encode())
    return total.hexdigest()


def choose(doc_id: object, text: str, seed: int, arranged_percent: int, spm_percent: int) -> tuple[str, list[int]]:
    """The form of a document and the ends of its prefix and middle, drawn from its id and length."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[k: k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(s in text for s in SENTINELS) or h[2] % 100 >= arranged_percent:
        return PLAIN, []
    return "spm" if h[3] % 100 < spm_percent else "psm", sorted(x % (len(text) + 1) for x in h[:2])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   arranged_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """``(id, n, form, prefix_chars, middle_chars, output, output_sha256)`` for every row.

    ``arranged_percent`` of the documents are cut at two places and arranged, of these
    ``spm_percent`` with the suffix first. The choice depends on the seed, the id and the
    length alone, so equal rows have equal results whatever task sees them. Lengths are in code
    points. Null and empty texts and those that hold a sentinel stay plain: their output is
    the text, their part lengths are null. A null id counts as an empty one.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(at, _ROWS_AT_ONCE)
                rows = []
                for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    text = value.as_py() or ""
                    form, places = choose(doc_id, text, seed, arranged_percent, spm_percent)
                    parts = cut(Piece(_TEXT, 0, len(text)), places)
                    pieces = parts if form == PLAIN else arrange(parts, form)
                    sizes = [None, None] if form == PLAIN else [p.end - p.start for p in parts[:2]]
                    rows.append((len(text), form, *sizes, written(pieces, text), digest(pieces, text)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        transform, f"id {docs.schema[id_col].dataType.simpleString()}, n long, form string, prefix_chars long, "
                   "middle_chars long, output string, output_sha256 string")


def restore_texts(arranged: DataFrame) -> DataFrame:
    """``arranged`` with ``output`` replaced by ``text`` and ``restored_sha256``, from ``output`` and ``form`` alone.

    Other columns pass through. The result of ``fill_in_middle`` gives the documents' exact texts,
    an empty one for a null text.
    """
    rest = [c for c in arranged.columns if c not in ("output", "text", "restored_sha256")]

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(at, _ROWS_AT_ONCE)
                texts, digests = [], []
                for output, form in zip(batch.column(len(rest)), batch.column(len(rest) + 1), strict=True):
                    text, form = output.as_py() or "", form.as_py()
                    pieces = [Piece(_TEXT, 0, len(text))] if form == PLAIN else disarrange(text, form)
                    texts.append(written(pieces, text))
                    digests.append(digest(pieces, text))
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], pa.array(texts, pa.string()), pa.array(digests, pa.string())],
                                                 [*rest, "text", "restored_sha256"])

    schema = ", ".join([*(f"`{c}` {arranged.schema[c].dataType.simpleString()}" for c in rest), "text string", "restored_sha256 string"])
    return arranged.select(*rest, "output", F.col("form").alias("_form")).mapInArrow(restore, schema)
