"""SentencePiece encoding and decoding as the cheapest path through a weighted transducer.

Three machines are compiled into one. The normaliser reads a space and writes a mark, and
writes one before the text. The pieces read their characters and write an id. Byte fallback
reads any character without a piece and writes an id for each of its bytes. Composed with
a text, they give arcs between places of the text, and the cheapest path in the tropical
semiring (costs add up along a path, the least one wins) is the segmentation.

An id costs 1. A byte-pair model joins neighbours in a fixed order, so two pieces can only
follow each other if that order wouldn't have joined them otherwise; after any other
piece, an arc costs infinity.

Words that weren't met before are encoded together: each step of the search is taken for all of them at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = "▁"
# No piece reaches from letters to other characters, so each run is a text of its own.
_UNIT = regex.compile(r"[ ▁]*[\p{L}\p{M}]+|[ ▁]*[^\p{L}\p{M} ▁]+|[ ▁]+")
_WRITES = ""  # the key of what a state writes when a piece ends there; all other keys are characters
_REMEMBERED = 300_000
_PAIR_SLOTS = 21  # bits of a slot's number
_TEXT_AT_ONCE, _NEW_AT_ONCE = 2_000_000, 200_000  # characters
_PLACES_TOGETHER, _FEW = 64, 100  # beyond so many places, or for so few words, each goes on alone
_NO_CHAR = (1 << 21) - 1
_INFINITE = np.iinfo(np.int32).max


def normaliser() -> dict[str, str]:
    """What the normaliser writes for the characters that it changes; it has one state."""
    return {" ": _SPACE}


def piece_machine(pieces: Iterable[str]) -> dict:
    """The start of a machine that reads pieces; each state leads from characters to further states."""
    start: dict = {}
    for piece in pieces:
        state = start
        for char in piece:
            state = state.setdefault(char, {})
        state[_WRITES] = piece
    return start


def compose(first: dict[str, str], second: dict) -> dict:
    """A machine that reads what ``first`` reads and does what ``second`` does with the result."""
    states = [second]
    while states:
        state = states.pop()
        states += [after for char, after in state.items() if char != _WRITES]
        state.update({char: state[written] for char, written in first.items() if written in state})
    return second


def _portions(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    """``texts`` in lists that end once they have ``chars`` characters."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size >= chars:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


class _Arrays:
    """A machine as arrays, so that many places of a text can take a step at once."""

    def __init__(self, start: dict, ids: dict[str, int]) -> None:
        numbers, states, steps, writes = {id(start): 0}, [start], [], [-1]
        for state in states:
            for char, after in state.items():
                if char == _WRITES:
                    continue
                if id(after) not in numbers:
                    numbers[id(after)] = len(states)
                    states.append(after)
                    writes.append(ids.get(after.get(_WRITES), -1))
                steps.append((numbers[id(state)] << 21 | ord(char), numbers[id(after)]))
        self.keys, self.after = np.array(sorted(steps), np.int64).T.copy()
        self.writes = np.array(writes, np.int64)

    def arcs(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece that can be read somewhere in ``chars``."""
        at, state, found, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), [], 0
        while len(at):
            key = state << 21 | chars[at + length]
            step = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = self.keys[step] == key
            at, state, length = at[fits], self.after[step[fits]], length + 1
            written = self.writes[state]
            ends = written >= 0
            found.append((at[ends], at[ends] + length, written[ends]))
        starts, ends, ids = map(np.concatenate, zip(*found, strict=True))
        return starts, ends, ids


class PieceTransducer:
    """Encoder and decoder of one byte-pair model, given as the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        if spm.normalize("Ａ ﬁ  b ") != f"{_SPACE}Ａ{_SPACE}ﬁ{_SPACE}{_SPACE}b{_SPACE}":
            raise ValueError("only models that keep characters as they are, and mark the start, are supported")
        usual = [i for i in range(spm.get_piece_size()) if not (spm.is_control(i) or spm.is_unknown(i) or spm.is_byte(i) or spm.is_unused(i))]
        self.ids = {spm.id_to_piece(i): i for i in usual}
        if any(not _UNIT.fullmatch(piece) for piece in self.ids):
            raise ValueError("pieces that reach over a space or the end of a word aren't supported")
        self.scores = {piece: spm.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [spm.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = {i: piece.replace(_SPACE, " ").encode() for piece, i in self.ids.items()}
        self.texts |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.machine = _Arrays(compose(normaliser(), piece_machine(self.ids)), self.ids)
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.first_char = spm.get_piece_size()  # from here on, numbers stand for characters without a piece
        self.pairs = np.full(1 << _PAIR_SLOTS, -1, np.int64)
        self.stay_apart = lru_cache(maxsize=1 << 16)(self._stay_apart)
        self.units: dict[str, bytes] = {}

    def _piece(self, number: int) -> str:
        return self.pieces[number] if number < self.first_char else chr(number - self.first_char)

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether joining the characters of both pieces in the model's order leaves these two.

        Answers are remembered, each in the one slot of its pair, where a later pair may replace it.
        """
        pair = left << 24 | right
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _PAIR_SLOTS)).astype(np.int64)
        known = self.pairs[slot]
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            pairs, where = np.unique(pair[new], return_inverse=True)
            apart = [self._stay_apart(p >> 24, p & 0xFFFFFF) for p in pairs.tolist()]
            known[new] = pair[new] << 1 | np.array(apart, np.int64)[where]
            self.pairs[slot[new]] = known[new]
        return (known & 1).astype(bool)

    def _stay_apart(self, left: int, right: int) -> bool:
        before = self._piece(left)
        parts, border = [*before, *self._piece(right)], len(before)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self.scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return border == 1 and len(parts) == 2
            if at == border - 1:
                return False
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
            border -= at < border

    def shortest_paths(self, units: list[str]) -> list[bytes]:
        """The ids on the cheapest path through the composition with each of the texts without inner spaces.

        All open paths to a place end in the same piece, so a place needs only one state.
        """
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        stops = np.cumsum(sizes + 1) - 1  # the place after each text
        chars = np.frombuffer("\n".join([*units, ""]).encode("utf-32-le"), "<u4").astype(np.int64)
        chars[stops] = _NO_CHAR
        inside = np.arange(len(chars)) - np.repeat(stops - sizes, sizes + 1)

        starts, ends, ids = self.machine.arcs(chars)
        alone = chars != _NO_CHAR
        alone[starts[ends == starts + 1]] = False
        alone = np.flatnonzero(alone)  # byte fallback
        in_bytes = 1 + sum((chars[alone] >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
        starts, ends = np.concatenate([starts, alone]), np.concatenate([ends, alone + 1])
        costs = np.concatenate([np.ones(len(ids), np.int64), in_bytes])
        ids = np.concatenate([ids, chars[alone] + self.first_char])

        order = np.argsort(inside[starts].astype(np.min_scalar_type(sizes.max())), kind="stable")
        starts, ends, ids, costs = starts[order], ends[order], ids[order], costs[order]
        bounds = np.searchsorted(inside[starts], np.arange(min(sizes.max(), _PLACES_TOGETHER) + 1)).tolist()
        cost, last, before = np.full(len(chars), _INFINITE, np.int64), np.zeros(len(chars), np.int64), np.zeros(len(chars), np.int64)
        cost[stops - sizes] = 0
        for a, b in zip(bounds, bounds[1:], strict=False):  # arcs from the first place of every text, then from the second...
            start, end, piece = starts[a:b], ends[a:b], ids[a:b]
            total = cost[start] + costs[a:b]
            taken = np.flatnonzero(total < cost[end])
            if a:
                taken = taken[self.may_follow(last[start[taken]], piece[taken])]
            end = end[taken]
            cost[end], last[end], before[end] = total[taken], piece[taken], start[taken]

        if bounds[-1] < len(starts):  # the rest of long texts
            cost, last, before = cost.tolist(), last.tolist(), before.tolist()
            for start, end, piece, more in zip(*(arcs[bounds[-1]:].tolist() for arcs in (starts, ends, ids, costs)), strict=True):
                total = cost[start] + more
                if total < cost[end] and self.stay_apart(last[start], piece):
                    cost[end], last[end], before[end] = total, piece, start
            last, before = np.array(last), np.array(before)

        on_path, at = np.zeros(len(chars), bool), stops
        while len(at) > _FEW:
            on_path[at] = True
            at = before[at]
            at = at[inside[at] > 0]
        for place in at.tolist():
            while inside[place]:
                on_path[place] = True
                place = before[place]
        return self._split(last[on_path], np.cumsum(on_path)[stops])

    def _split(self, path: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """The ids of each text, with characters without a piece as their bytes."""
        chars = np.flatnonzero(path >= self.first_char)
        if len(chars):
            coded = [[self.bytes[b] for b in self._piece(number).encode()] for number in path[chars].tolist()]
            sizes = np.ones(len(path), np.int64)
            sizes[chars] = [*map(len, coded)]
            path, spelt = np.repeat(path, sizes), np.repeat(path >= self.first_char, sizes)
            path[spelt] = np.concatenate(coded)
            stops = np.cumsum(sizes)[stops - 1]
        data, bounds = path.astype("<u4").tobytes(), [0, *(4 * stops).tolist()]
        return [data[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        known = self.units
        for portion in _portions(texts, _TEXT_AT_ONCE):
            split = [_UNIT.findall(" " + text) if text else [] for text in portion]  # read as a space, the mark before the text
            if len(known) >= _REMEMBERED:
                known.clear()
            for new in _portions(set().union(*split).difference(known), _NEW_AT_ONCE):
                known.update(zip(new, self.shortest_paths(new), strict=True))
            for units in split:
                yield np.frombuffer(b"".join(map(known.__getitem__, units)), "<u4")

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; a ``▁`` in the original comes back as a space."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode(errors="replace")


@lru_cache(maxsize=1)
def transducer(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with an array ``ids`` in place of ``text_col``; null and empty texts have no ids."""
    return _apply(docs, text_col, "ids array<int>", lambda texts: [pa.array(
        [ids.astype(np.int32) for ids in transducer(model).encode_all(t or "" for t in texts)], pa.list_(pa.int32()))])


def decode_ids(docs: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``text`` in place of ``ids_col``; null ids count as none."""
    return _apply(docs, ids_col, "text string", lambda rows: [pa.array(
        [transducer(model).decode(np.array(ids or [], np.int64)) for ids in rows], pa.string())])


def encode_and_check(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``n_ids``, ``ids_crc32`` and ``restored`` in place of ``text_col``.

    ``ids`` are those of ``encode_texts``. ``restored`` tells whether decoding gives back
    the text, a missing one as empty.
    """

    def encode(texts: list[str | None]) -> list[pa.Array]:
        coder, rows = transducer(model), []
        for text, ids in zip(texts, coder.encode_all(t or "" for t in texts), strict=True):
            rows.append((ids.astype(np.int32), len(ids), zlib.crc32(ids.tobytes()), coder.decode(ids) == (text or "").replace(_SPACE, " ")))
        ids, *others = zip(*rows, strict=True)
        return [pa.array(ids, pa.list_(pa.int32())), *map(pa.array, others)]

    return _apply(docs, text_col, "ids array<int>, n_ids long, ids_crc32 long, restored boolean", encode)


def _apply(docs: DataFrame, column: str, made: str, work) -> DataFrame:
    """Replace ``column`` by what ``work`` makes of its values; columns of the new names give way."""
    names = [field.split()[0] for field in made.split(", ")]
    rest = [c for c in docs.columns if c != column and c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024)):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *work(part.column(len(rest)).to_pylist())], names=[*rest, *names])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema)
    return docs.select(*rest, F.col(column)).mapInArrow(run, ", ".join(filter(None, (kept, made))))
