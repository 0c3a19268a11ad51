"""Words and word shingles of UTF-8 texts, as the near-duplicate operators see them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash


def lower_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lowered; a missing text has none."""
    return text.lower().split() if text else []


def shingle_hashes(words: list[bytes], length: int, seed: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words joined by spaces, repeats included.

    Fewer words count as one shingle; no words give no hash.
    """
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    size = min(length, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)
    return np.array([digest(joined[a:b], seed) for a, b in spans], np.uint64)


def slices(items: list, size: int) -> Iterator[list]:
    for at in range(0, len(items), size):
        yield items[at: at + size]
