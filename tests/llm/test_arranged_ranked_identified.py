"""Fill-in-the-middle, ranked search and language mixtures against plain versions, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtbook.llm import best_positions, fill_in_middle, language_mix

SCHEMA = "doc_id long, text string, lang string, id string, n string, form string, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "i", "n", "f", "s") for i, t, lang in rows], SCHEMA)


def noise(rng, n):
    return "".join(rng.choice("abé漢🙂 <>PSM\n.") for _ in range(n))


def expected_form(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[k: k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return "plain", None, None, text or ""
    a, b = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if d % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_matches_slicing_and_restores(spark):
    rng = random.Random(1)
    rows = [(k, noise(rng, rng.randrange(40)), None) for k in range(300)]
    rows += [(None, "no id", None), (301, None, None), (302, "", None), (303, "has <M> inside", None), (304, noise(rng, 200_000), None), rows[0]]
    arranged = fill_in_middle.fill_in_middle(table(spark, rows))
    got = Counter((r.id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.output_sha256) for r in arranged.collect())
    want = Counter()
    for i, text, _ in rows:
        form, prefix, middle, output = expected_form(i, text)
        want[i, len(text or ""), form, prefix, middle, output, hashlib.sha256(output.encode()).hexdigest()] += 1
    assert got == want and {"plain", "psm", "spm"} == {row[2] for row in want}
    restored = fill_in_middle.restore_texts(arranged).select("id", "text", "restored_sha256").collect()
    assert Counter((r.id, r.text) for r in restored) == Counter((i, t or "") for i, t, _ in rows)
    assert all(r.restored_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in restored)
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(table(spark, rows).limit(0))).count() == 0


def brute_force(docs, items, limit):
    def terms(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered)

    bags = [(i, Counter(terms(t))) for i, t, _ in docs]
    bags = [(i, bag) for i, bag in bags if bag]
    total = sum(sum(bag.values()) for _, bag in bags)
    df = Counter(t for _, bag in bags for t in bag)
    found = []
    for item_id, text in items:
        scored = []
        for i, bag in bags:
            m = 75 + 25 * sum(bag.values()) * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if bag[t])
            if score > 0:
                scored.append((-score, -1 if i is None else i))
        found += [(item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(found)


@pytest.mark.parametrize("settings", [{}, {"block_chars": 60, "shard_postings": 40}])
def test_search_matches_brute_force(spark, settings):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(40)] + ["Été", "漢字", "a1", "STRASSE"]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([3, 10, 44])]) + rng.choice(["", ".", "-x", "\x85"]) for _ in range(n))
    docs = [(k, text(rng.randrange(1, 60)), None) for k in range(150)]
    docs += [(200 + k, docs[k % 3][1], None) for k in range(30)]  # copies tie
    docs += [(None, text(9), None), (300, None, None), (301, "", None), (302, "...", None), (303, "w1 " * 20_000, None)]
    items = [(k, text(12)) for k in range(8)] + [(20, "w1 w1 w1 w2"), (21, "nowhere"), (22, "")]
    asked = spark.createDataFrame([*items, items[0], (23, None)], "item_id long, text string")
    got = best_positions.search(table(spark, docs).repartition(3), asked, limit=7, **settings).collect()
    assert sorted((r.item_id, r["rank"], -1 if r.id is None else r.id, r.score) for r in got) == brute_force(docs, items, 7)
    assert best_positions.search(table(spark, docs).limit(0), asked).count() == 0
    assert best_positions.search(table(spark, docs), asked.limit(0)).count() == 0


def test_search_stops_before_the_ends_of_the_lists():
    rows = np.tile(np.arange(10_000), 2)
    impact = np.concatenate((np.arange(10_000)[::-1] ** 2, np.arange(10_000)[::-1] ** 2))
    lists = best_positions.ImpactLists(rows, np.repeat([0, 1], 10_000), impact)
    looked_up = []
    find = lists.find
    lists.find = lambda span, new: looked_up.append(len(new)) or find(span, new)
    best, scores = best_positions.top_rows(lists, {0: 1, 1: 2}, 5)
    assert best.tolist() == [0, 1, 2, 3, 4] and scores[0] == 3 * 9999**2 and sum(looked_up) < 100


ENGLISH = "the quick brown fox jumps over the lazy dog while seven other foxes watch with interest from their warm den".split()
GERMAN = "der schnelle braune fuchs springt über den faulen hund während sieben andere füchse aus ihrem bau neugierig zuschauen".split()
RUSSIAN = "быстрая лиса прыгает через ленивую собаку пока другие лисы смотрят".split()


def test_languages_and_mixtures(spark):
    rng = random.Random(3)
    text = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    tongues = {"en": ENGLISH, "de": GERMAN, "ru": RUSSIAN}
    rows = [(k, text(tongues[lang], 60), lang) for k, lang in enumerate(["en", "de", "ru"] * 30)]
    rows += [(100, text(GERMAN, 300) + " " + text(ENGLISH, 100), None), (101, None, "en"), (102, "12 -- 34", "en"), (103, "", None),
             (104, "Fuchs", None), (None, text(RUSSIAN, 20_000), None), rows[3]]
    got = language_mix.learn_and_identify(table(spark, rows), F.col("doc_id") % 3 == F.col("doc_id") % 5).collect()
    assert len(got) == len(rows)
    by_id = {r.id: r for r in got}
    assert all(by_id[i].lang_pred == lang and by_id[i].languages == [lang] for i, _, lang in rows[:90])
    assert by_id[100].languages == ["de", "en"] and abs(by_id[100].score - 0.75) < 0.1
    assert [(by_id[i].lang_pred, by_id[i].score) for i in (101, 102, 103)] == [("und", 0.0)] * 3
    assert (by_id[104].lang_pred, by_id[None].lang_pred, by_id[None].held_out) == ("de", "ru", False)
    unlabelled = language_mix.learn_and_identify(table(spark, [(1, "text", None)]), F.lit(False)).collect()
    assert [(r.lang_pred, r.score) for r in unlabelled] == [("und", 0.0)]
    assert language_mix.learn_and_identify(table(spark, []), F.lit(False)).count() == 0
