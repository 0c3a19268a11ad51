"""Corpus operators against plain versions of their rules, on rows made up for the tests."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from courtbook.llm import maxent_lm, warc_revisits
from courtbook.llm.line_windows import remove_repeated_lines
from courtbook.llm.quality_lines import judge
from courtbook.llm.simhash import fingerprints
from courtbook.llm.storage import stored


WHITE = " \t\n\x0b\f\r"


def plain_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def lowered_words(text):
    return plain_words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_fingerprint(text):
    words = lowered_words(text)
    shingles = [" ".join(words[k: k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count_of_bits(spark):
    rng = random.Random(21)
    texts = [" ".join(rng.choice(["Abc", "É", "x y", "漢字", "\x1cz", "the"]) + rng.choice(["", "\t", "\n\n"]) for _ in range(n)) for n in range(60)]
    rows = list(enumerate([*texts, None, "", " \n", "one two three", "same " * 5000, texts[9]]))
    got = {r.id: r.fp & (1 << 64) - 1 for r in fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: plain_fingerprint(t) for i, t in rows}


def test_archived_digests_and_revisits_match_plain_ones(spark, tmp_path):
    rng = random.Random(22)
    rows = [(k, "http://a.example/", rng.choice([b"", b"a", b"page \xff", b"long" * 100_000, bytes([k])])) for k in range(80)]
    records = spark.createDataFrame(rows, "id long, uri string, payload binary")
    archives = stored(warc_revisits.write_archives(warc_revisits.resolve_revisits(records), str(tmp_path)), "plain-warc")
    got = {r.id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc_revisits.read_archives(archives, str(tmp_path)).collect()}
    want = {}
    for k, _, payload in rows:
        first = min(i for i, _, other in rows if other == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want[k] = (len(payload), digest, "response", None) if first == k else (len(payload), digest, "revisit", first)
    assert got == want


def test_quality_figures_match_plain_counts(spark):
    rng = random.Random(23)
    words = ["the", "É#", "a|b", "漢字", "<x>", "\x1cz", "50%"]
    texts = ["".join(rng.choice(words[:rng.randint(1, 7)]) + rng.choice([" ", " ", "\n", " \t\n", "\n\n"]) for _ in range(n)) for n in range(0, 160, 4)]
    rows = list(enumerate([*texts, None, "", " \n", texts[9], "very long " * 20_000]))
    got = {r.id: r.quality for r in judge(spark.createDataFrame(rows, "id long, text string")).collect()}
    for k, text in rows:
        found = plain_words(text)
        windows = [tuple(found[n: n + 3]) for n in range(len(found) - 2)]
        count = Counter(windows)
        repeated = len({n + i for n, w in enumerate(windows) if count[w] > 1 for i in range(3)})
        lines = [line for line in (text or "").split("\n") if plain_words(line)]
        want = (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), repeated,
                len(found) < 50 or 100 * repeated > 50 * len(found))
        q = got[k]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == want, k
        assert not (q.kept and q.base_failed)


def test_base_score_matches_a_plain_unigram_model(spark):
    rng = random.Random(24)
    texts = [" ".join(rng.choice(["The", "the", "É", "漢字", "of", f"w{rng.randint(0, 99)}"]) for _ in range(n)) for n in range(70)]
    rows = list(enumerate([*texts, None, "", " \n", texts[9], texts[9], "long text " * 20_000]))
    got = {r.id: r for r in maxent_lm.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 3 == 0).collect()}
    end = object()
    tokens = {k: [*lowered_words(text), end] for k, text in rows}
    count = Counter(t for k, own in tokens.items() if k % 3 for t in own)
    total = sum(count.values())
    for k, own in tokens.items():
        base = sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in own)
        r = got[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k % 3 == 0, len(own), sum(count[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and -math.inf < r.score < 0


def test_frequent_words_keep_their_counts_in_little_memory():
    rng = random.Random(26)
    after = {h: {k: rng.randint(1, 70_000) for k in rng.sample(range(64), rng.randint(1, 64))} for h in rng.sample(range(-10**18, 10**18), 500)}
    bits = [sum(1 << k for k in own) for own in after.values()]
    words = maxent_lm.Frequent.of(pa.table({
        "h": list(after), "c": [sum(own.values()) for own in after.values()], "kinds": np.array(bits, np.uint64).view(np.int64),
        "after": [[own[k] for k in sorted(own)] for own in after.values()]}))
    asked = [(h, k) for h in [*after, 5, 10**18] for k in range(64)]
    here, c, n = words.look_up(np.array([h for h, _ in asked]), np.array([k for _, k in asked]))
    assert here.tolist() == [h in after for h, _ in asked]
    assert c.tolist() == [sum(after.get(h, {}).values()) for h, _ in asked]
    assert n.tolist() == [after.get(h, {}).get(k, 0) for h, k in asked]
    assert sum(a.nbytes for a in vars(words).values()) <= 4 * sum(map(len, after.values())) + 32 * len(after)


def test_repeated_lines_match_a_plain_search(spark):
    rng = random.Random(25)
    rows = [(k, "\n".join(rng.choice(["a", "b ", "\tc", "d", "", " "]) for _ in range(rng.randint(0, 14)))) for k in range(60)]
    got = {r.id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "id long, text string"), "id").collect()}
    first = {}
    for k, text in rows:
        lines = text.split("\n")
        worded = [n for n, line in enumerate(lines) if plain_words(line)]
        cut = set()
        for at in range(len(worded) - 2):
            places = worded[at: at + 3]
            doc, start = first.setdefault(tuple(lines[n].strip(WHITE) for n in places), (k, at))
            if doc != k or at >= start + 3:
                cut.update(places)
        assert got[k] == "\n".join(line for n, line in enumerate(lines) if n not in cut), k
