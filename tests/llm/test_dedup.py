"""Deduplication operators and quality rules on small tables made up for the tests, odd rows included."""

import random
import textwrap

import pytest
from pyspark.sql import functions as F

from courtbook.llm.components import component_labels
from courtbook.llm.line_windows import remove_repeated_lines
from courtbook.llm.paragraphs import remove_repeated_paragraphs, tune_bands
from courtbook.llm.quality_lines import judge
from courtbook.llm.simhash import fingerprint, fingerprint_links, near_duplicates, segment_masks

SCHEMA = "doc_id long, text string, _id string"  # a column whose name an operator uses itself


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(60))
                    for _ in range(n)) + "."


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA)


def texts_of(df):
    assert df.columns == ["doc_id", "text", "_id"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.mark.parametrize("operator", [remove_repeated_lines, remove_repeated_paragraphs])
def test_rows_without_repeats_come_back(spark, operator):
    rows = [(None, "one\ntwo"), (1, None), (2, ""), (3, " \n\n"), (4, prose(1, 3000)), (4, prose(1, 3000)), (5, "a\nb\nc\n")]
    assert texts_of(operator(table(spark, rows))) == sorted(rows, key=str)
    assert operator(table(spark, [])).count() == 0


def test_line_windows(spark):
    got = dict(texts_of(remove_repeated_lines(table(spark, [
        (1, "a\nb\nc\nd"), (2, "x\n b \nc\n\nd\ne"), (3, "b\nc"), (4, "s\ns\ns\ns\ns"), (5, "p\nq\nr\np\nq\nr")]))))
    assert got == {1: "a\nb\nc\nd", 2: "x\n\ne", 3: "b\nc", 4: "s\ns\ns\ns\ns", 5: "p\nq\nr"}


def test_paragraph_copies(spark):
    passage, words = prose(2, 60), prose(2, 60).split()
    near = " ".join([*words[:30], "changed", *words[31:]])
    far = " ".join(w if k % 4 else "other" for k, w in enumerate(words))
    got = dict(texts_of(remove_repeated_paragraphs(table(spark, [
        (1, f"{prose(3, 30)}\n{passage}"), (2, f"{passage.upper()}\nshort line"), (3, f"{near}\n{far}"), (4, f"{passage}\n{passage}")]))))
    assert got == {1: f"{prose(3, 30)}\n{passage}", 2: "short line", 3: far, 4: ""}


def sentences(seed, n, words=12):
    return " ".join(prose(1000 * seed + k, words) for k in range(n))


def test_passages_inside_longer_lines_and_over_short_ones(spark):
    passage, unended = sentences(1, 6), prose(77, 90)[:-1]
    wrapped = "\n".join(textwrap.wrap(passage, 70))
    rows = [(1, f"{sentences(2, 5)} {passage} {sentences(3, 5)}"), (2, f"{sentences(4, 5)} {passage} {sentences(5, 5)}"),
            (3, f"{sentences(6, 3)}\n{wrapped}\n{sentences(7, 3)}"), (4, f"{sentences(8, 2)} {unended} {sentences(9, 2)}"),
            (5, f"{prose(10, 70)[:-1]} {unended} {prose(11, 70)}"), (6, f"{sentences(12, 3)} {prose(1000, 12)} {sentences(13, 3)}"),
            (7, f"é 漢字 {sentences(14, 2)}\n\n{passage}")]
    got = dict(texts_of(remove_repeated_paragraphs(table(spark, rows))))
    assert got[1] == rows[0][1] and got[4] == rows[3][1] and got[6] == rows[5][1]  # one common sentence is no passage
    assert got[2] == f"{sentences(4, 5)} {sentences(5, 5)}"
    assert got[3] == f"{sentences(6, 3)}\n{sentences(7, 3)}"
    assert got[5].startswith(prose(10, 70)[:-1]) and got[5].endswith(prose(11, 70)) and len(got[5].split()) < 140 + 40
    assert got[7] == f"é 漢字 {sentences(14, 2)}"


def test_removed_paragraphs_are_those_a_plain_comparison_finds(spark):
    """Every text is one line, so that lines can be compared pairwise by the Jaccard similarity of their shingles."""
    rng = random.Random(12)
    base = [prose(500 + k, 60).split() for k in range(12)]
    rows = []
    for k in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(60)] = "edit" + str(rng.randrange(1000))
        rows.append((k, " ".join(words)))
    sets = {i: {tuple(t.split()[k: k + 5]) for k in range(56)} for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = dict(texts_of(remove_repeated_paragraphs(table(spark, rows), recall=0.9999, max_hashes=40)))
    assert {i for i, t in got.items() if t == ""} >= {i for i, g in group.items() if g != i}
    assert all(got[i] == rows[i][1] for i in sets if not any(sets[i] & sets[j] for j in range(i)))


def test_bands_reach_the_recall():
    bands, rows = tune_bands(0.8)
    assert bands * rows <= 64 and 1 - (1 - 0.8**rows) ** bands >= 0.995


def test_simhash_groups(spark):
    text = prose(4, 400)
    rows = [(7, text), (3, text.upper()), (9, text + " More"), (4, prose(5, 400)), (None, text), (8, None), (6, ""), (5, " \n"), (7, text)]
    got = {(r.id, r.component_id) for r in near_duplicates(table(spark, rows)).collect()}
    assert got == {(7, 3), (3, 3), (9, 3), (4, 4), (None, 3), (8, 5), (6, 5), (5, 5)}
    assert near_duplicates(table(spark, rows)).count() == len(rows)
    assert near_duplicates(table(spark, [])).count() == 0
    assert fingerprint(None, 4) == 0 != fingerprint(b"word", 4)


@pytest.mark.parametrize("chunk_rows", [4096, 3])
def test_fingerprint_links_connect_what_brute_force_connects(spark, chunk_rows):
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(12)})
    signed = [p - (1 << 64) * (p >> 63) for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 4, chunk_rows)
    label = {r.node: r.label for r in component_labels(links, "test-links").collect()}
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    pairs = {(group[k], label.get(p, p)) for k, p in enumerate(signed)}
    assert len(pairs) == len(set(group)) == len({found for _, found in pairs})
    assert len(segment_masks(4)) == 64


def test_long_chains_are_one_component(spark):
    nodes = random.Random(7).sample(range(10**9), 300)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    labels = component_labels(links, "test-chain").collect()
    assert {r.node for r in labels} == set(nodes) and len({r.label for r in labels}) == 1


def test_quality_figures(spark):
    good = "\n".join(prose(k, 20) for k in range(4))
    menu = "home | news | sport | about | contact"
    rows = [(1, good), (2, f"{good}\n{menu}\nAll rights reserved."), (3, None), (4, ""), (5, "\n".join([menu] * 20)),
            (6, " ".join(f"{w}###" for w in good.split())), (7, "a b c x a b c")]
    got = {r.doc_id: r.quality for r in judge(table(spark, rows).withColumn("quality", F.lit(0))).collect()}
    assert got[1].kept and got[1].text == good and got[1].n_words == 80
    assert got[2].kept and got[2].text == good
    assert (got[3].n_words, got[3].text, got[3].kept) == (0, None, False) and got[4].text == ""
    assert (got[5].n_dup_lines, got[5].n_repeat_words, got[5].base_failed) == (19, 180, True)
    assert not got[6].kept and not got[6].base_failed and got[6].n_symbols == 240
    assert (got[7].n_repeat_words, got[7].word_chars) == (6, 7)


def test_clean_prose_keeps_all_its_words(spark):
    one_line = f"{prose(1, 40)} They read the terms of service once. {prose(2, 40)}"
    wrapped = "\n".join(textwrap.wrap(" ".join(f"{prose(k, 30)[:-1]} in London or Paris." for k in range(5)), 60))
    notices = "Privacy policy\n© 2020 A. All rights reserved.\nHome\nAbout us"
    got = {r.doc_id: r.quality for r in judge(table(spark, [(1, one_line), (2, wrapped), (3, f"{one_line}\n{notices}")])).collect()}
    assert [(got[k].kept, got[k].text) for k in (1, 2, 3)] == [(True, one_line), (True, wrapped), (True, one_line)]
