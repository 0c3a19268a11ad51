"""Archives, main texts, tokenizing, packing, search and scoring, on rows made up for the tests."""

import cProfile
import os
import pstats
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtbook.llm import binary_codes, packing, queries, warc_revisits
from courtbook.llm.line_blocks import extract_main_text, main_text
from courtbook.llm.maxent_lm import Settings, score
from courtbook.llm.piece_transducer import decode_ids, encode_texts, transducer
from courtbook.llm.storage import stored

ODD = ["", " ", "  two  spaces ", "Tab\tand\r\nlines\n\n\nend", "naïve café — 漢字 🙂 \x00\x1c\x85", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa",
       "it's we'll 'tis 12345 a1b2", "<|endoftext|> inside<|endoftext|>", "x" * 3000, "　wide　space "]


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def noise(seed, n=300):
    rng = random.Random(seed)
    return "".join(rng.choice("abcdeilnorst  ETA.,é漢\n1") for _ in range(n))


def test_archives_round_trip(spark, tmp_path):
    rows = [(4, "http://a/?q=1 2", b"same"), (2, None, b"same"), (9, "http://b", b"\r\n\r\nother\xff"), (7, "u", None), (5, "u", b""), (2, None, b"same")]
    records = spark.createDataFrame(rows, "id long, uri string, payload binary")
    archives = stored(warc_revisits.write_archives(warc_revisits.resolve_revisits(records), str(tmp_path), archive_bytes=300), "test-warc")
    got = sorted((r.id, r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload))
                 for r in warc_revisits.read_archives(archives, str(tmp_path), payloads=True).collect())
    assert got == [(2, "response", None, 4, b"same"), (2, "response", None, 4, b"same"), (4, "revisit", 2, 4, None),
                   (5, "response", None, 0, b""), (7, "revisit", 5, 0, None), (9, "response", None, 10, b"\r\n\r\nother\xff")]
    whole = warc_revisits.resolve_revisits(records, min_bytes=5)
    assert whole.where("refers_to IS NOT NULL").count() == 0
    assert warc_revisits.resolve_revisits(records.limit(0)).count() == 0


def test_main_text():
    page = """<html><head><title>T</title></head><body><header><h2>Site</h2></header><nav><a href=/>Menu</a></nav>
    <article class="post"><h1>Head &amp; line</h1><p>First <b>bold</b>\n text.<p>I.</p><aside>Side</aside><div class="ad">Buy</div>
    <form><input> Send</form><p>Last</p></article><div id="comments"><p>Nice!</p></div><footer>&copy;</footer></body>"""
    assert main_text(page) == "Head & line\n\nFirst bold text.\n\nI.\n\nLast"
    assert main_text(None) == main_text("") == main_text("<script>x</script>") == ""
    body = "<p>A sentence that is long enough to count as text of the page itself.</p>" * 4
    plain = f"<ul>{'<li><a href=x>Some link to another page of this site</a></li>' * 9}</ul><br><hr><hr><hr><hr>{body}"
    assert main_text(plain).count("\n\n") == 3 and "link" not in main_text(plain)


LONG = "A sentence that is long enough to count as text of the page itself, and then some more."


def test_main_text_keeps_short_blocks_of_unmarked_pages():
    menu = "<ul>" + "<li><a href=x>Some link to another page</a></li>" * 5 + "</ul>"
    blocks = ["Title", "By me", *[LONG] * 9, "Short.", "Yes.", LONG, "The end."]
    body = "".join(f"<div><div><p>{b}</p></div></div>" + "<div class=ad>Buy</div>" * (b == "Short.") for b in blocks)
    assert main_text(f"{menu}{body}{menu}<p>Imprint</p>") == "\n\n".join(blocks)
    assert main_text(f"<p>{LONG}</p>{menu}{body}") == "\n\n".join([LONG, *blocks])


@pytest.mark.parametrize("page", [
    "<head><title>T</title><meta charset=utf-8><body><article><p>{}</p></article>", "<head><title>T</title><article>{}</article>",
    "<article><svg class=i /><p>{}</p></article>", "<article><svg><path d=''/><text>x</text></svg>{}</article><svg/>"])
def test_main_text_with_omitted_end_tags(page):
    assert main_text(page.format(LONG)) == LONG


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article>{}</article><div class="sidebar">Side</div></div>', "<form><nav>Menu</nav><main>{}</main></form>",
    '<form id=page><div class="header-wide"><p>{}</p><div class="share">Share</div></div></form>',
    '<article>{}</article><div id=comments><article class=comment>Nice!</article></div><aside><article>Teaser</article></aside>'])
def test_main_text_inside_elements_named_like_surroundings(page):
    assert main_text(page.format(LONG)) == LONG


@pytest.mark.parametrize("page,text", [
    ("<p>Hello.</p>", "Hello."),
    ("<article><div class=article-header><h1>Title</h1></div><p class=share-price>Up 3%</p><p>{}</p></article>", "Title\n\nUp 3%\n\n{}"),
    ("<h1>Title</h1><p>{}</p><div id=comments>" + "<p>{}</p>" * 5 + "</div>", "Title\n\n{}"),
    ("<p>{}</p><p>{}</p><footer>" + "<p>{}</p>" * 5 + "</footer>", "{}\n\n{}"),
    ("<nav><a href=/>Home</a></nav><p>{}</p><div class=comment-list>{}</div><div class=site-footer>{}</div>", "{}"),
    ("<p>{}</p>" * 3 + "<div class='newsletter signup-box'>Sign up now</div><p>So it ended.</p>", "{}\n\n{}\n\n{}\n\nSo it ended.")])
def test_main_text_is_where_the_text_is(page, text):
    assert main_text(page.replace("{}", LONG)) == text.replace("{}", LONG)


def test_main_text_does_not_need_article_elements():
    """Pages made of a menu, paragraphs of any length and a footer: the paragraphs come back, marked or not."""
    rng = random.Random(14)
    for _ in range(200):
        blocks = [" ".join(["word"] * rng.randrange(1, 60)) for _ in range(rng.randrange(1, 9))]
        menu = "".join(f"<li><a href=x>{'link ' * rng.randrange(1, 5)}</a>" for _ in range(rng.randrange(3, 9)))
        body = "".join(f"<p>{b}" for b in blocks)
        for inner in (body, f"<article>{body}</article>"):
            assert main_text(f"<ul>{menu}</ul>{inner}<footer>{LONG}</footer>") == "\n\n".join(blocks)


def test_main_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>x</p>", "old"), (None, None, None)], "page_id long, html string, text string")
    assert extract_main_text(pages).columns == ["page_id", "text"] and extract_main_text(pages).count() == 2
    assert extract_main_text(pages.limit(0)).count() == 0
    again = extract_main_text(pages.union(pages).union(spark.createDataFrame([(2, "<p>" + "long text " * 200_000, None)], pages.schema)))
    assert sorted(len(r.text) for r in again.collect()) == [0, 0, 1, 1, 1_999_999]


def test_transducer_gives_the_models_own_ids():
    ours, theirs = transducer(model()), sentencepiece.SentencePieceProcessor(model_proto=model())
    for text in [*ODD, *map(noise, range(150))]:
        ids = ours.encode(text)
        assert ids.tolist() == theirs.encode(text), text
        assert ours.decode(ids) == text


def test_new_words_are_encoded_together():
    """A word that wasn't met before takes a step of the search with all others, not many calls of its own."""
    rng = random.Random(5)
    made_up = ["".join(rng.choices(["ba", "ler", "tion", "sch", "é"], k=6)) for _ in range(6000)]  # no real words
    ours, theirs = transducer(model()), sentencepiece.SentencePieceProcessor(model_proto=model())
    texts = [" ".join(made_up[at: at + 500]) for at in range(0, 6000, 500)]
    ours.units.clear()
    with cProfile.Profile() as profile:
        ids = [*ours.encode_all(texts)]
    assert [i.tolist() for i in ids] == theirs.encode(texts)
    assert pstats.Stats(profile).total_calls < 10 * len(set(made_up))
    long = ["".join(made_up[at: at + 50]) for at in range(0, 6000, 50)]
    assert [i.tolist() for i in ours.encode_all(long)] == theirs.encode(long)


def test_encoding_round_trip(spark):
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate([None, *ODD])], "doc_id long, text string, ids int")
    back = decode_ids(encode_texts(docs, model()), model())
    assert {r.doc_id: r.text for r in back.collect()} == dict(enumerate(["", *ODD]))


def test_every_document_gets_its_ids(spark, tmp_path):
    spark.createDataFrame([*enumerate(ODD), (None, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    theirs = sentencepiece.SentencePieceProcessor(model_proto=model())
    rows = {r.doc_id: r for r in queries.sentencepiece_ids(spark, str(tmp_path)).collect()}
    assert {k: r.ids for k, r in rows.items()} == {None: [], **{k: theirs.encode(t) for k, t in enumerate(ODD)}}
    assert all(r.restored and r.n_ids == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows.values())


def test_packing_places_every_token_once(spark):
    texts = [None, *ODD, *map(noise, range(60)), *[noise(1, 5)] * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack(docs, packing.tokenizer_ranks(), size=256).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 256
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    total = 0
    for doc_id, text in enumerate(texts):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.id == doc_id].sort_values("piece")
        assert [zlib.crc32(ids[a: a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist(), text
        assert own.length.sum() == len(ids) and set(own.length[1:]) <= {256}
        total += len(ids)
    gaps = []  # best fit, one piece at a time, largest first
    for length in sorted(rows.length, reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((256 if gap is None else gap) - length)
    assert rows.sequence_id.nunique() == len(gaps) and rows.length.sum() == total
    assert packing.pack(docs.limit(0), packing.tokenizer_ranks()).count() == 0


@pytest.fixture
def separate_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_nearest_vectors(spark, separate_partitions):
    rng = np.random.default_rng(8)
    own = rng.normal(size=(400, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(own)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None, *[1.0] * 15]), (903, [float("nan")] * 16), (904, [1.0]), (None, own[0].tolist()), rows[20]]
    found = binary_codes.nearest(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, block_rows=150).toPandas()
    own /= np.linalg.norm(own, axis=1)[:, None]
    near = own @ own.T
    np.fill_diagonal(near, -2)
    hits = sum(len(set(np.argsort(-near[q])[:5]) & set(g.vec_id)) for q, g in found.groupby("query_id"))
    assert len(found) == 100 and hits >= 90
    assert all(abs(near[r.query_id, r.vec_id] - r.score) < 1e-12 for r in found.itertuples())
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in binary_codes.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0)]
    assert binary_codes.nearest(few.limit(0), F.lit(True)).count() == 0


def test_language_model_beats_the_unigram_model(spark):
    rng = random.Random(9)
    tongues = ["the of and to in is".split(), "der die und den von zu".split()]
    texts = [" ".join(rng.choice(t) + rng.choice(["", "", "x"]) for _ in range(80)) for t in tongues for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, "Neverseen"), (None, " ")], "doc_id long, text string")
    rows = score(docs, F.col("doc_id") % 5 == 2, settings=Settings(minibatch=256)).toPandas()
    held = rows[rows.held_out & (rows.id < 1000)]
    assert len(rows) == len(texts) + 3 and held.score.sum() > 0.97 * held.base_score.sum() and np.isfinite(rows.score).all()
    last = rows.set_index("id").loc[1001]
    assert (last.n_tokens, last.n_known) == (2, 2) and rows.set_index("id").loc[1000].n_tokens == 1
    assert score(docs.limit(0), F.lit(False)).count() == 0


def test_language_model_tells_words_of_a_class_apart_by_context(spark):
    # Words with the same ending share a class, and both are equally frequent.
    texts = ["the running", "of sitting"] * 200 + ["the running", "the sitting", "of running", "of sitting", "of neverseen"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got, joined = ({r.id: r.score for r in score(docs, F.col("doc_id") >= 400, settings=Settings(frequent=frequent)).collect()}
                   for frequent in (1 << 21, 1))
    assert got[400] > got[401] + 1 and got[403] > got[402] + 1
    assert all(abs(got[k] - joined[k]) < 1e-9 for k in got)  # the same whether weights are sent or joined


@pytest.mark.parametrize("counts,sequences", [({8: 3, 2: 3}, 3), ({5: 4, 3: 2, 2: 2}, 3), ({1: 25}, 3), ({7: 2, 3: 1, 1: 5}, 3), ({}, 0)])
def test_best_fit(counts, sequences):
    places = packing.best_fit(counts, 10).tolist()
    used = {}
    for length, n in counts.items():
        for rank in range(n):
            _, start, each, first, offset = max(p for p in places if p[0] == length and p[1] <= rank)
            at = offset + (rank - start) % each * length
            used.setdefault(first + (rank - start) // each, set()).update(range(at, at + length))
    assert len(used) == sequences
    assert sum(map(len, used.values())) == sum(length * n for length, n in counts.items())
    assert all(cells == set(range(len(cells))) and len(cells) <= 10 for cells in used.values())
