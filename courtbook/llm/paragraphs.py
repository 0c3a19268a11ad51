"""Repeated paragraphs, near copies included, by MinHash banding.

Paragraphs are taken at two levels. Lines find copies with a changed word here and there. Below them,
the ends of a paragraph are set by its own words: it is a sentence, short sentences in a row, or a part of
a long text without sentence ends. A passage is therefore cut alike wherever it stands,
inside a longer line or wrapped over short ones. Banded MinHash signatures of
word shingles choose which paragraphs to compare, the exact Jaccard similarity decides, and
linked paragraphs form groups. The first paragraph of a group stays in the table; later ones are
cut from their texts where enough of them stand in a row. Equal paragraphs are compared once,
however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtbook.llm.buckets import by_cell, cell_numbers, cells, tree_links, whole_cells
from courtbook.llm.components import component_labels
from courtbook.llm.expressions import WHITE, document_key, rewrite_texts
from courtbook.llm.storage import stored

_SEED = 7
_MIX = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_CLOSES = np.isin(np.arange(256), list(b"\"')]"))
#: A sentence of so many words is a paragraph of its own.
_SENTENCE_WORDS = 8
#: Text without a paragraph's end for so many words on both sides is cut after about every 16th word.
_LONG_WORDS = 12
_HASHED_CUTS = np.uint64(15)
#: Lines of so many words are paragraphs, too.
_LINE_WORDS = 20
_TEXTS_AT_ONCE = 64
#: A task remembers about so many paragraphs that have keys already.
_REMEMBERED = 1 << 17


@dataclass
class Paragraphs:
    """The paragraphs of some texts."""

    row: np.ndarray  # which text
    first: np.ndarray  # number of the first word in its text
    end: np.ndarray  # number of the word after the last
    start: np.ndarray  # where the first word starts, in characters
    stop: np.ndarray  # where the word after the paragraph starts, or the text ends
    pid: np.ndarray
    check: np.ndarray
    is_line: np.ndarray  # else it ends where its words say
    listed: np.ndarray  # whether a line is listed among the others, too
    at: np.ndarray  # where its shingles start in ``shingles``
    size: np.ndarray  # how many it has
    shingles: np.ndarray

    def sets(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of some paragraphs, one after the other, and where those of each start."""
        size = self.size[which]
        starts = np.cumsum(size) - size
        return self.shingles[np.repeat(self.at[which] - starts, size) + np.arange(size.sum())], starts


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _combined(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each run of word hashes between two of ``edges``."""
    size = np.diff(edges)
    places = _mixed(np.arange(1, size.max() + 1, dtype=np.uint64)) | np.uint64(1)
    weighted = words * places[np.arange(len(words)) - np.repeat(edges[:-1], size)]
    return tuple(_mixed(np.add.reduceat(h, edges[:-1])).view(np.int64) for h in (weighted, weighted ^ (weighted >> np.uint64(31))))


def split_paragraphs(texts: list[bytes | None], shingle_words: int) -> Paragraphs | None:
    """The paragraphs of UTF-8 texts that have a shingle; None without any word. Case and white space don't matter."""
    joined = b"\n".join(t or b"" for t in texts)
    lowered = joined.lower()
    words = lowered.split()
    if not words:
        return None
    raw = np.frombuffer(lowered, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _IS_SPACE[raw], [True]))))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    sizes = np.array([len(t or b"") for t in texts])
    text_start = np.cumsum(sizes + 1) - sizes - 1
    first_word = np.searchsorted(starts, text_start)

    last, before = raw[ends - 1], raw[np.maximum(ends - 2, 0)]
    sentences = np.flatnonzero(_ENDS_SENTENCE[last] | (_CLOSES[last] & _ENDS_SENTENCE[before])) + 1
    cuts = np.unique(np.concatenate((first_word, sentences, [0, len(words)])))
    long = np.diff(cuts) >= _SENTENCE_WORDS
    cuts = np.concatenate((cuts[:1], cuts[1:-1][long[:-1] | long[1:] | np.isin(cuts[1:-1], first_word)], cuts[-1:]))
    hashed = np.flatnonzero((hashes[:-1] & _HASHED_CUTS) == 0) + 1
    after = np.searchsorted(cuts, hashed)
    far = (cuts[after] - hashed >= _LONG_WORDS) & (hashed - cuts[after - 1] >= _LONG_WORDS)
    cuts = np.union1d(cuts, hashed[far])
    lines = np.unique(np.concatenate(([0], np.searchsorted(starts, np.flatnonzero(raw == 10)), [len(words)])))
    at = np.searchsorted(cuts, lines[:-1])
    listed = (cuts[at] == lines[:-1]) & (cuts[np.minimum(at + 1, len(cuts) - 1)] == lines[1:])

    levels = []
    for edge, least, again in ((cuts, shingle_words, np.zeros(len(cuts) - 1, bool)), (lines, _LINE_WORDS, listed)):
        keep = np.diff(edge) >= least
        pid, check = _combined(hashes, edge)
        levels.append([c[keep] for c in (edge[:-1], edge[1:], pid, check, np.full(len(pid), edge is lines), again)])
    first, end, pid, check, is_line, listed = map(np.concatenate, zip(*levels, strict=True))

    shingles = np.zeros(max(0, len(words) - shingle_words + 1), np.uint64)  # sums of word hashes, weighted by place
    for k in range(shingle_words):
        shingles += hashes[k: k + len(shingles)] * (_mixed(np.array([k + 1], np.uint64)) | np.uint64(1))

    row = np.searchsorted(first_word, first, side="right") - 1
    start, stop = starts[first], np.minimum(np.append(starts, len(raw))[end], (text_start + sizes)[row])
    if not joined.isascii():
        chars = np.concatenate(([0], np.cumsum((np.frombuffer(joined, np.uint8) & 0xC0) != 0x80)))
        start, stop, text_start = chars[start], chars[stop], chars[text_start]
    return Paragraphs(row, first - first_word[row], end - first_word[row], start - text_start[row], stop - text_start[row],
                      pid, check, is_line, listed, first, end - first - shingle_words + 1, _mixed(shingles))


def tune_bands(similarity: float, recall: float = 0.995, max_hashes: int = 64) -> tuple[int, int]:
    """The most selective (bands, rows) that find pairs of just ``similarity`` with ``recall``.

    More rows in a band let fewer unlike pairs meet; as many rows are taken as the
    bands that ``recall`` then needs allow within ``max_hashes``.
    """
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-similarity**rows))) if similarity < 1 else 1
        if bands * rows <= max_hashes:
            best = (max(1, bands), rows)
    return best


def band_keys(flat: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each non-empty shingle set; the sets lie one after the other in ``flat``."""
    odd = np.random.default_rng(_SEED).integers(1, 1 << 63, (2, bands * rows), np.uint64) | np.uint64(1)
    keys = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band + 1, np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            mixed = (flat ^ odd[0, k]) * odd[1, k]
            mixed ^= mixed >> np.uint64(32)
            key = (key ^ np.minimum.reduceat(mixed * _MIX, starts)) * _MIX
            key ^= key >> np.uint64(29)
        keys[:, band] = key
    return keys


def _paragraphs(docs: DataFrame, similarity: float, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """Every paragraph: its document, first and next word, place in characters, two hashes and band keys.

    A line that is one sentence is there twice, the second time ``listed``.
    A paragraph met shortly before in the same task has no keys, nor has one so short that only an equal
    one is similar enough.
    """
    least = next(n for n in range(1, 1 << 20) if n >= similarity * (n + 1) or similarity == 1)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed: set[int] = set()
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                found = split_paragraphs(batch.column(1).to_pylist(), shingle_words)
                if found is None or not len(found.pid):
                    continue
                new = []
                if len(indexed) > _REMEMBERED:
                    indexed.clear()
                for k, (node, size) in enumerate(zip((found.pid ^ found.is_line).tolist(), found.size.tolist(), strict=True)):
                    if size >= least and node not in indexed:
                        indexed.add(node)
                        new.append(k)
                sizes = np.zeros(len(found.pid) + 1, np.int32)
                keys = np.empty(0, np.int64)
                if new:
                    sizes[np.array(new) + 1] = bands
                    # Lines have keys of their own, or every line would meet the sentences in it.
                    keys = (band_keys(*found.sets(np.array(new)), bands, rows).view(np.int64) ^ (found.is_line[new] * 0x5851F42D4C957F2D)[:, None]).ravel()
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(keys))
                columns = (found.first, found.end, found.start, found.stop, found.pid, found.check, found.listed)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found.row)), *map(pa.array, columns), lists], names)

    names = ["doc", "n", "end", "start", "stop", "pid", "check", "listed", "keys"]
    numbers = ", ".join(f"{c} long" for c in names[1:-2])
    return docs.mapInArrow(compute, f"doc {docs.schema['doc'].dataType.simpleString()}, {numbers}, listed boolean, keys array<long>")


def _shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(pid, shingles)`` of the paragraphs named in ``pids`` of ``docs(text, pids)``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                wanted = set(batch.column(1).flatten().to_pylist())
                found = split_paragraphs(batch.column(0).to_pylist(), shingle_words)
                own = {pid: k for k, pid in enumerate(found.pid.tolist()) if pid in wanted} if found else {}
                sets = [np.unique(found.shingles[found.at[k]: found.at[k] + found.size[k]]).view(np.int64) for k in own.values()]
                yield pa.RecordBatch.from_arrays([pa.array(list(own), pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["pid", "shingles"])

    return docs.mapInArrow(compute, "pid long, shingles array<long>")


def paragraph_meetings(paragraphs: DataFrame) -> DataFrame:
    """``(key, pid)`` of all paragraphs that share a band key with a different one."""
    bucket = Window.partitionBy("key")
    return (paragraphs.select("pid", F.explode("keys").alias("key"))
            .withColumn("low", F.min("pid").over(bucket)).withColumn("high", F.max("pid").over(bucket))
            .where("low < high").select("key", "pid").distinct())


def paragraph_links(docs: DataFrame, met: DataFrame, carriers: DataFrame, similarity: float, shingle_words: int,
                    chunk_rows: int = 1024) -> DataFrame:
    """Links ``(a, b)`` that connect all paragraphs in ``met`` of at least ``similarity``.

    ``carriers(pid, doc)`` names a document of each of them, whose text is read again.
    """
    wanted = carriers.groupBy("doc").agg(F.collect_set("pid").alias("pids")).select(F.col("doc").alias("carrier"), "pids")
    same = docs["doc"]["id"].eqNullSafe(wanted["carrier"]["id"]) & docs["doc"]["t"].eqNullSafe(wanted["carrier"]["t"])
    sets = _shingles(docs.join(wanted, same).select("text", "pids"), shingle_words).dropDuplicates(["pid"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches, 50_000):
            pid = table["pid"].to_numpy()
            values = table["shingles"].combine_chunks()
            flat, edges = values.values.to_numpy(), values.offsets.to_numpy()
            _, node = np.unique(pid, return_inverse=True)

            def alike(i: np.ndarray, j: np.ndarray, flat: np.ndarray = flat, edges: np.ndarray = edges) -> np.ndarray:
                found = np.zeros(len(i), bool)
                for k, (a, b) in enumerate(zip(i.tolist(), j.tolist(), strict=True)):
                    x, y = flat[edges[a]: edges[a + 1]], flat[edges[b]: edges[b + 1]]
                    if min(len(x), len(y)) >= similarity * max(len(x), len(y)):
                        both = np.sort(np.concatenate((x, y)), kind="stable")
                        common = np.count_nonzero(both[1:] == both[:-1])
                        found[k] = common >= similarity * (len(both) - common)
                return found

            i, j = tree_links(cell_numbers(table), node, alike)
            yield pa.RecordBatch.from_arrays([pa.array(pid[i]), pa.array(pid[j])], ["a", "b"])

    return by_cell(cells(met, "pid", chunk_rows).join(sets, "pid")).mapInArrow(link, "a long, b long")


def remove_repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                               shingle_words: int = 5, min_words: int = 20, recall: float = 0.95, max_hashes: int = 6) -> DataFrame:
    """``docs`` with repeated paragraphs cut from ``text_col``; every row and column stays.

    Of a group of equal or similar paragraphs, the first by id, text hash and place stays. Later
    ones are cut where they make up ``min_words`` or more in a row, interrupted by less than a
    shingle at a time; shorter repeats, such as a common phrase, are left alone. A passage that
    occurs twice in a text stays there once. Rows alike in id and text are one document and share
    its result; null ids come first and null texts stay null.
    """
    texts = docs.select(document_key(id_col, text_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    found = stored(_paragraphs(texts, similarity, shingle_words, *tune_bands(similarity, recall, max_hashes)), "paragraphs")
    met = stored(paragraph_meetings(found), "paragraph-meetings")
    # Equal paragraphs agree in both hashes. Those without an equal or similar one go no further.
    copies = F.count(F.when(~F.col("listed"), 1))
    kept = stored(found.groupBy("pid", "check").agg(F.min(F.struct("doc", "n", "end")).alias("first"), copies.alias("copies"))
                  .join(met.select("pid", F.lit(True).alias("met")).distinct(), "pid", "left")
                  .where("copies > 1 OR met"), "paragraphs-kept")
    carriers = kept.where("met").select("pid", F.col("first.doc").alias("doc"))
    labels = component_labels(paragraph_links(texts, met, carriers, similarity, shingle_words), "paragraph-links")
    grouped = kept.join(labels.withColumnRenamed("node", "pid"), "pid", "left").select(
        "pid", "check", "first", "copies", F.coalesce("label", "pid").alias("label"),
        F.when(F.col("label").isNull(), F.col("check")).otherwise(0).alias("apart"))
    firsts = (grouped.groupBy("label", "apart").agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
              .where("copies > 1").drop("copies"))
    repeated = stored(grouped.drop("first", "copies").join(firsts, ["label", "apart"]).select("pid", "check", "first"), "paragraphs-repeated")
    # A line and its only long sentence may be alike: what overlaps the first occurrence belongs to it.
    later = (found.where("NOT listed").drop("listed", "keys").join(repeated, ["pid", "check"])
             .where((F.col("doc") != F.col("first.doc")) | (F.col("n") >= F.col("first.end"))))

    in_order = Window.partitionBy("doc").orderBy("n", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("n") - reached >= shingle_words, F.lit(True))
    runs = (later.select("doc", "n", "end", "start", "stop").withColumn("apart", apart.cast("int"))
            .withColumn("run", F.sum("apart").over(in_order))
            .groupBy("doc", "run").agg(F.min("n").alias("n"), F.max("end").alias("end"), F.min("start").alias("start"), F.max("stop").alias("stop"))
            .where(F.col("end") - F.col("n") >= min_words))
    cuts = runs.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cut"))
    return rewrite_texts(docs, id_col, text_col, cuts, _without)


def _without(text: Column, cut: Column) -> Column:
    """``text`` without the spans in ``cut``, which hold the white space after their words; at the text's end that before goes, too."""

    def kept(k: Column) -> Column:
        start = F.when(k == 0, 0).otherwise(F.get(cut, k - 1)["stop"])
        end = F.coalesce(F.get(cut, k)["start"], F.length(text))
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    rest = F.array_join(F.transform(F.sequence(F.lit(0), F.size(cut)), kept), "")
    return F.when(F.element_at(cut, -1)["stop"] == F.length(text), F.rtrim(rest, F.lit(WHITE))).otherwise(rest)
