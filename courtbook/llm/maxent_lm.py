"""Log-linear language model with hashed context features and a class-factored softmax.

``P(word | context) = P(class | context) * P(word | class, context)``. The class layer is a
maximum-entropy model over hashed features of the words before: unigram, bigram and two skips.
Tasks update its weights on their own documents and the updates are averaged, round by
round. The word layer is a maximum-entropy model, too: each word has a bias and a feature for every
kind of word that it was seen after. One such feature is active at a time, so the weights that give
each its smoothed count follow from corpus counts. Their table grows with the corpus; only those of
the most frequent words are sent to the tasks, the others meet their words in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.llm.storage import stored

_SHAPES = 2048
_CONTEXTS = 64
_FEATURES = 5
_END = np.uint64(0)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# A random number for each byte; A-Z have those of a-z.
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_BASE = 0xD1342543DE82EF95
_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class Settings:
    """``feature_rows`` hashed features have a weight for each of ``classes`` classes; words that
    make up more than one in ``frequent`` tokens have their counts sent to every task; each of ``rounds`` rounds learns from its own share
    of the training texts."""

    classes: int = 16
    feature_rows: int = 1 << 16
    frequent: int = 1 << 21
    rounds: int = 2
    rate: float = 0.5
    minibatch: int = 1 << 12


@dataclass(frozen=True)
class Tokens:
    """The words of a batch of texts in order, each text closed by an end token."""

    starts: np.ndarray
    hashes: np.ndarray
    shapes: np.ndarray

    @property
    def before(self) -> np.ndarray:
        """The kind of word before each token: one of ``_CONTEXTS``, by its last letters."""
        return np.concatenate(([0], self.shapes[:-1])) % _CONTEXTS


@dataclass(frozen=True)
class Frequent:
    """Sorted frequent words with their counts.

    Bit k of a word's ``kinds`` is set if it was seen after kind k of word. Its counts for these kinds stand in ``after``
    from ``first`` on, so that every task's copy takes little more than a number for each.
    """

    hashes: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    first: np.ndarray
    after: np.ndarray

    @classmethod
    def of(cls, words: pa.Table) -> Frequent:
        """From ``h``, ``c``, ``kinds`` and the list ``after``, in any order of words."""
        order = np.argsort(words["h"].to_numpy())
        length, after = pc.list_value_length(words["after"]).to_numpy().astype(np.int64), pc.list_flatten(words["after"]).to_numpy()
        return cls(*(words[k].to_numpy()[order] for k in ("h", "c", "kinds")), (np.cumsum(length) - length)[order],
                   after.astype(np.min_scalar_type(after.max(initial=0))))

    def look_up(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each token is here, its count, and its count after that kind of word."""
        c, n = np.zeros(len(hashes)), np.zeros(len(hashes))
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), c, n
        word = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        here = self.hashes[word] == hashes
        c[here] = self.counts[word[here]]
        kinds, bit = self.kinds[word].view(np.uint64), np.uint64(1) << before.astype(np.uint64)
        met = here & (kinds & bit != 0)
        n[met] = self.after[self.first[word[met]] + np.bitwise_count(kinds[met] & (bit[met] - np.uint64(1)))]
        return here, c, n


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(32)) * _MIX
    return keys ^ keys >> np.uint64(29)


@cache
def _powers(base: int, length: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(length, base, np.uint64))))


def tokens_of(texts: pa.Array) -> Tokens:
    """Lower-case words between ASCII white space; null texts have the end token only.

    A word's hash is a polynomial in its bytes, taken from running sums over all texts at once.
    """
    texts = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary()))
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]: ends[-1]]
    ends = ends[1:] - ends[0]
    inside = np.concatenate(([False], ~_SPACE[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_BASE, size)[: len(data)])))
    words = mixed((sums[last] - sums[first]) * _powers(pow(_BASE, -1, 1 << 64), size)[first])
    letters = [np.where(last - n >= first, _BYTES[data[np.maximum(last - n, 0)]], np.uint64(n)) * np.uint64(2 * n + 1) for n in (1, 2, 3)]
    shapes = 1 + (mixed(letters[0] ^ letters[1] ^ letters[2]) % np.uint64(_SHAPES - 1)).astype(np.int64)
    upto = np.searchsorted(first, ends)
    return Tokens(np.concatenate(([0], upto[:-1] + np.arange(1, len(upto)))), np.insert(words, upto, _END), np.insert(shapes, upto, 0))


def context_rows(tokens: Tokens, feature_rows: int) -> np.ndarray:
    """For every token, the rows of its features: last word, last two, and skips over one and two.

    Row 0 belongs to a feature that every token has, and isn't listed.
    """
    word, place = tokens.hashes, np.arange(len(tokens.hashes))
    since = place - np.repeat(tokens.starts, np.diff([*tokens.starts, len(place)]))
    back = [np.where(since >= n, word[np.maximum(place - n, 0)], np.uint64(n)) for n in (1, 2, 3)]
    keys = [back[0], back[0] * _MIX ^ back[1], back[1], back[2]]
    rows = []
    for n, key in enumerate(keys, 2):
        spread = (key ^ np.uint64(n)) * _MIX
        rows.append(((spread ^ spread >> np.uint64(32)) * _MIX >> np.uint64(20)).astype(np.int64) % (feature_rows - 1) + 1)
    return np.stack(rows)


def class_scores(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Logarithms of the class probabilities up to a constant, at most 0, a row for each token."""
    scores = weights.take(rows[0], axis=0)
    for feature in rows[1:]:
        scores += weights.take(feature, axis=0)
    scores += weights[0]
    scores -= scores.max(axis=1, keepdims=True)
    return scores


def class_logs(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each token's class."""
    scores = class_scores(weights, rows)
    own = scores[np.arange(len(classes)), classes]
    return own - np.log(np.exp(scores, out=scores).sum(axis=1))


def update(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One gradient step, smaller for features seen more often."""
    error = class_scores(weights, rows)
    np.exp(error, out=error)
    error /= -error.sum(axis=1, keepdims=True)
    error[np.arange(len(classes)), classes] += 1

    def move(touched: np.ndarray, n: np.ndarray, gradient: np.ndarray) -> None:
        seen[touched] += n
        step = rate / np.sqrt(seen[touched] * n) / _FEATURES * 2
        weights[touched] += step[:, None].astype(np.float32) * gradient

    move(np.array([0]), np.array([len(classes)]), error.sum(axis=0, keepdims=True))
    for feature in rows.astype(np.min_scalar_type(len(weights) - 1)):  # small integers are sorted fastest
        order = np.argsort(feature, kind="stable")
        ordered = feature[order]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        move(ordered[first].astype(np.int64), np.diff(first, append=len(order)), np.add.reduceat(error.take(order, axis=0), first))


def _map_texts(texts: DataFrame, schema: str, work, at_once: int = 512) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few texts at a time, fewer if they are long, keep the arrays small.
        def parts() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                step = max(1, min(at_once, _BATCH_BYTES * batch.num_rows // max(1, batch.nbytes)))
                yield from (batch.slice(at, step) for at in range(0, batch.num_rows, step))

        yield from work(parts())

    return texts.mapInArrow(run, schema)


def word_counts(training: DataFrame) -> DataFrame:
    """``(h, shape, c, after)`` of every word and the end token: ``after`` has its count ``n`` for each kind of word before.

    A shape is a hash of the last letters. Words are told apart by 64-bit hashes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = tokens_of(batch.column(0))
            before = tokens.before
            order = np.lexsort((before, tokens.hashes))
            h, kind = tokens.hashes[order], before[order]
            first = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (kind[1:] != kind[:-1]))))
            yield pa.RecordBatch.from_arrays([
                pa.array(h[first].view(np.int64)), pa.array(tokens.shapes[order[first]].astype(np.int16)), pa.array(kind[first].astype(np.int8)),
                pa.array(np.diff(first, append=len(order)))], ["h", "shape", "before", "n"])

    seen = _map_texts(training, "h long, shape short, before byte, n long", count).groupBy("h", "shape", "before").agg(F.sum("n").alias("n"))
    return stored(seen.groupBy("h", "shape").agg(F.sum("n").alias("c"), F.collect_list(F.struct("before", "n")).alias("after")), "word-counts")


def shape_classes(follows: np.ndarray, classes: int) -> np.ndarray:
    """A class for each shape, alike in the contexts that they follow; class 0 is the end token's."""
    weight = follows.sum(axis=1)
    profile = np.sqrt(follows / np.maximum(weight, 1)[:, None])
    seeds = [int(np.argmax(weight[1:])) + 1]
    far = np.full(len(weight), np.inf)
    for _ in range(classes - 2):  # the next seed is frequent and unlike the others
        far = np.minimum(far, ((profile - profile[seeds[-1]]) ** 2).sum(axis=1))
        seeds.append(int(np.argmax(far[1:] * np.sqrt(weight[1:]))) + 1)
    centres = profile[seeds]
    for _ in range(20):
        nearest = np.argmax(profile @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        for k in range(len(centres)):
            own = (nearest == k) & (weight > 0)
            if own.any():
                centres[k] = np.average(profile[own], axis=0, weights=weight[own])
    nearest += 1
    nearest[0] = 0
    return nearest


def train(training: DataFrame, classes: np.ndarray, settings: Settings) -> np.ndarray:
    """Weights of the class layer, after every training text (``text``, ``round``) was used once."""
    weights = np.zeros((settings.feature_rows, settings.classes), np.float32)
    names = [f"w{k}" for k in range(settings.classes)]
    for number in range(settings.rounds):

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            own, seen = start.copy(), np.zeros(len(start), np.int64)
            for batch in batches:
                tokens = tokens_of(batch.column(0))
                rows, target = context_rows(tokens, len(own)), classes[tokens.shapes]
                for at in range(0, len(target), settings.minibatch):
                    part = slice(at, at + settings.minibatch)
                    update(own, seen, rows[:, part], target[part], settings.rate)
            touched = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(touched), pa.array(seen[touched]), *(pa.array(own[touched, k].astype(float)) for k in range(own.shape[1]))],
                ["row", "n", *names])

        updates = _map_texts(training.where(F.col("round") == number).select("text"),
                             "row long, n long, " + ", ".join(f"{w} double" for w in names), learn)
        mean = updates.groupBy("row").agg(*((F.sum(F.col(w) * F.col("n")) / F.sum("n")).alias(w) for w in names)).toPandas()
        weights = weights.copy()
        weights[mean["row"].to_numpy(np.int64)] = mean[names].to_numpy(np.float32)
    return weights


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
          settings: Settings = Settings()) -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score every row's whole text.

    Returns id, held_out, n_tokens, n_known, train_tokens, base_score (add-one unigram model)
    and score, both as log10 of the text's probability. Unknown words of a class share the
    probability that words seen once have in it, in every context. Null and empty texts are an end token. Rows
    are scored one by one, repeated ones too. A null ``held_out`` counts as false. Without
    training rows the models are uniform over classes and every token is unknown.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    training = rows.where("not held_out").select("text", F.pmod(F.xxhash64("text"), F.lit(settings.rounds)).alias("round"))
    counts = word_counts(training.select("text"))
    # At most one row for each shape and kind of word before.
    follows = counts.select("shape", F.explode("after").alias("a")).groupBy("shape", "a.before").agg(
        F.sum("a.n").alias("n"), F.count("*").alias("v"), F.count_if(F.col("a.n") == 1).alias("once"), F.count_if(F.col("a.n") == 2).alias("twice")).toPandas()
    shape, before = follows["shape"].to_numpy(np.int64), follows["before"].to_numpy(np.int64)
    classes = shape_classes(np.bincount(shape * _CONTEXTS + before, follows["n"].to_numpy(float), _SHAPES * _CONTEXTS).reshape(_SHAPES, _CONTEXTS), settings.classes)
    weights = train(training, classes, settings)

    by_shape = counts.groupBy("shape").agg(F.sum("c").alias("n"), F.count("*").alias("v"), F.count_if(F.col("c") == 1).alias("once")).toPandas()
    sums = {k: np.bincount(classes[by_shape["shape"].to_numpy(np.int64)], by_shape[k].to_numpy(float), settings.classes) for k in ("n", "v", "once")}
    total, vocabulary = int(sums["n"].sum()), int(sums["v"].sum())
    unseen = (sums["once"] + 0.5) / (sums["n"] + 1)
    unseen[0] = 0 if sums["n"][0] else 1
    each = (1 - unseen) / np.maximum(sums["n"], 1)
    base = -np.log10(total + vocabulary + 1)

    # A context feature's count is lowered by ``discount``; what a context loses goes to all words of the class by their
    # biases. ``P = (max(n - discount, 0) + lent * bias) / times``, where ``times`` counts the class after such a word.
    once, twice = follows["once"].sum(), follows["twice"].sum()
    discount = float((once + 0.5) / (once + 2 * twice + 1))
    place = classes[shape] * _CONTEXTS + before
    times, kinds = (np.bincount(place, follows[k].to_numpy(float), settings.classes * _CONTEXTS) for k in ("n", "v"))
    lent, times = np.where(times > 0, discount * kinds, 1), np.maximum(times, 1)

    # Fewer than ``frequent`` words can each make up over one in ``frequent`` tokens.
    in_order = F.array_sort("after")
    kinds = F.aggregate("after", F.lit(0).cast("long"), lambda bits, a: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), a["before"].cast("int"))))
    top = docs.sparkSession.sparkContext.broadcast(Frequent.of(
        counts.where(F.col("c") * settings.frequent > total).select("h", "c", kinds.alias("kinds"), in_order["n"].alias("after")).toArrow()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            tokens = tokens_of(batch.column(2))
            rows, group = context_rows(tokens, len(weights)), classes[tokens.shapes]
            logs = np.concatenate([class_logs(weights, rows[:, at: at + settings.minibatch], group[at: at + settings.minibatch])
                                   for at in range(0, len(group), settings.minibatch)]) / np.log(10)
            own, before = tokens.hashes.view(np.int64), tokens.before
            place = group * _CONTEXTS + before
            here, c, n = top.value.look_up(own, before)
            inside = np.log10((np.maximum(n - discount, 0) + lent[place] * c * each[group]) / times[place], out=np.zeros(len(own)), where=here)
            add = lambda values: np.add.reduceat(values, tokens.starts)
            edges = np.concatenate(([0], np.cumsum(add((~here).astype(np.int64))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(batch.num_rows)), batch.column(0), batch.column(1),
                pa.array(np.diff([*tokens.starts, len(own)])), pa.array(add(here.astype(np.int64))), pa.array(add(np.log10(c + 1))), pa.array(add(inside + logs)),
                pa.ListArray.from_arrays(edges, pa.array(own[~here])), pa.ListArray.from_arrays(edges, pa.array(place[~here].astype(np.int32)))],
                ["row", "id", "held_out", "n_tokens", "n_known", "base", "score", "rare", "places"])
            row += batch.num_rows

    id_type = docs.schema[id_col].dataType.simpleString()
    measured = stored(_map_texts(rows, f"row long, id {id_type}, held_out boolean, n_tokens long, n_known long, base double, "
                                       "score double, rare array<long>, places array<int>", measure, at_once=128), "scores")
    top.destroy()
    places = docs.sparkSession.createDataFrame(
        [(k, k % _CONTEXTS, *map(float, (lent[k], times[k], each[k // _CONTEXTS], unseen[k // _CONTEXTS]))) for k in range(len(lent))],
        "place int, before int, lent double, times double, each double, unseen double")
    n = F.coalesce(F.get("after.n", F.array_position("after.before", F.col("before").cast("byte")).cast("int") - 1), F.lit(0))
    bias = F.coalesce(F.col("c") * F.col("each"), "unseen")
    rest = (measured.select("row", F.explode(F.arrays_zip("rare", "places")).alias("g")).select("row", F.col("g.rare").alias("h"), F.col("g.places").alias("place"))
            .join(counts.select("h", "c", "after"), "h", "left").join(F.broadcast(places), "place")
            .groupBy("row").agg(
                F.count("c").alias("more_known"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("more_base"),
                F.sum(F.log10((F.greatest(n - discount, F.lit(0.0)) + F.col("lent") * bias) / F.col("times"))).alias("more_score")))
    more = lambda name: F.coalesce(f"more_{name}", F.lit(0))
    return measured.join(rest, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + more("known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more("base") + F.col("n_tokens") * float(base)).alias("base_score"), (F.col("score") + more("score")).alias("score"))
