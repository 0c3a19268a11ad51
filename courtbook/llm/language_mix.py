"""Languages of documents as a mixture, inferred by expectation-maximisation.

Every character trigram of a document is taken to come from one of its languages. Given trigram
likelihoods per language, expectation-maximisation finds each language's share of the text.
Starting from the single likeliest language, another one joins the set only while the likelihood it
adds outweighs a penalty that grows with the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_ORDER = 3


def trigram_slots(text: str | None, slot_bits: int) -> np.ndarray:
    """The hash slot of every trigram of the text's letters; all else counts as one space between words."""
    words = _WORDS.findall((text or "").lower())
    if not words:
        return np.empty(0, np.int64)
    points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    key = (points[:-2] << np.uint64(42)) | (points[1:-1] << np.uint64(21)) | points[2:]
    return ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - slot_bits)).astype(np.int64)


@dataclass
class LanguageModel:
    """``chances[l, s]``: the chance of trigram slot ``s`` in language ``l``."""

    languages: list[str]
    chances: np.ndarray
    slot_bits: int

    def mixture(self, text: str | None, penalty: float = 3.0, rounds: int = 30) -> tuple[list[str], list[float]]:
        """The text's languages and their shares, largest first; none for a text without letters."""
        found, times = np.unique(trigram_slots(text, self.slot_bits), return_counts=True)
        if not len(found) or not self.languages:
            return [], []
        chances, n = self.chances[:, found], times.sum()
        single = np.log(chances) @ times
        chosen, shares, likelihood = [int(single.argmax())], np.ones(1), single.max()
        # Neighbouring trigrams share characters, so the evidence counts by the order less.
        least = _ORDER * penalty * np.log1p(n)
        while len(chosen) < len(self.languages):
            # The likelihood is concave in the shares: no language can add more than n * (pull - 1).
            pull = chances @ (times / (shares @ chances[chosen])) / n
            pull[chosen] = 0
            if n * (pull.max() - 1) <= least:
                break
            tried = [*chosen, int(pull.argmax())]
            part, share = chances[tried], np.append(shares * 0.9, 0.1)
            for _ in range(rounds):
                share_before, share = share, share * (part @ (times / (share @ part))) / n
                if np.abs(share - share_before).max() < 1e-3:
                    break
            new = np.log(share @ part) @ times
            if new - likelihood <= least:
                break
            chosen, shares, likelihood = tried, share / share.sum(), new
        order = np.argsort(-shares, kind="stable")
        return [self.languages[chosen[k]] for k in order], shares[order].tolist()


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", slot_bits: int = 18,
          added: float = 0.1) -> LanguageModel:
    """Count the trigrams of every labelled text by language.

    Rows without a text or a label don't count. The model has ``2 ** slot_bits`` numbers per language,
    whatever the corpus; that is several times the distinct trigrams of an alphabet. ``added`` is
    the count that every slot starts with.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, which = np.unique(np.array(batch.column(0).to_pylist(), object).astype(str), return_inverse=True)
            for k, name in enumerate(names.tolist()):
                slots = [trigram_slots(batch.column(1)[i].as_py(), slot_bits) for i in np.flatnonzero(which == k).tolist()]
                found, times = np.unique(np.concatenate(slots), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(times)], ["lang", "slot", "n"])

    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = rows.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique().tolist())
    counts = np.full((len(languages), 1 << slot_bits), added)
    counts[np.searchsorted(languages, totals["lang"].to_numpy(str)) if languages else [], totals["slot"].to_numpy(np.int64)] += totals["n"].to_numpy(float)
    return LanguageModel(languages, counts / counts.sum(axis=1, keepdims=True), slot_bits)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", penalty: float = 3.0) -> DataFrame:
    """``(id, lang_pred, score, languages, shares)`` for every row, from its whole text.

    ``lang_pred`` has the largest share, which is the ``score``. Texts that are null or have no
    letters are ``und`` with score 0 and no languages, and so is everything if the model has
    learned no language. Equal texts have equal results.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixed = [model.mixture(t.as_py(), penalty) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[0] if names else UNKNOWN for names, _ in mixed], pa.string()),
                 pa.array([min(1.0, shares[0]) if shares else 0.0 for _, shares in mixed], pa.float64()),
                 pa.array([names for names, _ in mixed], pa.list_(pa.string())), pa.array([s for _, s in mixed], pa.list_(pa.float64()))],
                ["id", "lang_pred", "score", "languages", "shares"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        predict, f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, languages array<string>, shares array<double>")


def learn_and_identify(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Learn from all labelled rows that aren't ``held_out``, and identify every row.

    Returns what ``identify`` does, with ``held_out`` (false where the condition is null).
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                      F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = learn(own.where(~F.col("held_out")))
    found = identify(own.select(F.struct("id", "held_out").alias("key"), "text"), model, "key")
    return found.select("id.*", "lang_pred", "score", "languages", "shares")
