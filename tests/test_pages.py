"""HTML extraction, cache keys and fetching, on pages built here and on the page cache."""

import hashlib
import tempfile
import time
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from courtbook.operators import pages as ops
from courtbook.operators.fetch import fetch_pages
from courtbook.plans.ingest import ingest_pages
from courtbook.sources.page_cache import PageCache
from courtbook.sources.tables import read_table

# A page made up for the test with the usual breakage: an unclosed <b>, '</p>' in a
# script, a table hidden in a comment, no </html>, spans and repeated header rows.
MESSY = """<!DOCTYPE html><html><head><title>A &amp; B &middot; Site</title>
<script>var s='</p>'; if (a<b) {x()}</script></head><body>
<h1 class="pname">Some  Player <small>2020</small></h1>
<nav><a href="/">Home</a> <a href="/p">Players</a></nav>
<div class="ad">Buy &quot;now&quot; <b>offer</div>
<a href="/outside">not in nav</a>
<!-- <table id="pgl_basic"><tr><td>hidden</td></tr></table> -->
<table id="pgl_basic"><thead><tr><th colspan="2"></th><th colspan="2">Box</th></tr>
<tr><th>Rk</th><th>Opp</th><th>MP</th><th>PTS</th></tr></thead><tbody>
<tr><td>1</td><td>@XYZ</td><td>32:45</td><td>1,024</td></tr>
<tr class="thead"><th>Rk</th><th>Opp</th><th>MP</th><th>PTS</th></tr>
<tr><td>2</td><td>ABC</td><td colspan="2">Did Not Play</td></tr>
<tr><td>3</td><td>ABC</td><td>7</td></tr>
</tbody></table>
<table><tr><th>S</th><th>G</th></tr><tr><td rowspan="2">2020</td><td>1</td></tr><tr><td></td></tr></table>
</body>"""


def test_gamelog_parsing(spark):
    url = "https://x.example/players/s/someone01/gamelog/2020#top"
    pages = spark.createDataFrame([(url, MESSY), (url + "x", "<html><p>no table</html>")], "url string, html string")
    pages = ops.with_cache_key(pages, selector=None)
    rows = sorted(ops.parse_gamelogs(pages).where("error is null").collect(), key=lambda r: r.rk)
    assert [(r.rk, r.opp, r.is_home, r.minutes, r.points) for r in rows] == [
        (1, "XYZ", False, 32, 1024), (2, "ABC", True, None, None), (3, "ABC", True, 7, None)]
    assert {(r.slug, r.season) for r in rows} == {("s/someone01", 2020)}


def test_cache_key_matches_hashlib(spark):
    rows = [("https://h/p?q=1#frag", None), ("https://h/p?q=1", ""), ("HTTPS://h/p/", "h1")]
    df = ops.with_cache_key(spark.createDataFrame(rows, "url string, selector string"))
    got = [r.cache_key for r in df.collect()]
    want = [hashlib.sha256((u.split("#")[0] + "\n" + (s or "")).encode()).hexdigest() for u, s in rows]
    assert got == want and got[0] == got[1]


def made_up_fetch(url):
    # Invented responses for the test; nothing is requested from any network.
    if url.endswith("/1999"):
        return 429, "slow down"
    if url.endswith("/2001"):
        raise IOError("connection reset")
    return 200, f"<html><table id='pgl_basic'><tr><th>Rk</th><th>PTS</th></tr><tr><td>1</td><td>{len(url)}</td></tr></table></html>"


def test_fetch_cache_and_rerun(spark, sf001):
    players = read_table(spark, sf001, "players").orderBy("player_id").limit(5)
    root = tempfile.mkdtemp(prefix="ingest-")
    cache = PageCache(spark, root)
    table, attempts = ingest_pages(spark, players, cache, root, made_up_fetch, batch_id=1)
    frontier = ops.page_frontier(players).count()
    assert attempts.count() == frontier
    failures = attempts.where(F.col("http_status") != 200).count()
    assert cache.stored().count() == frontier - failures
    assert attempts.where("http_status = 599").where(F.col("error").isNotNull()).count() > 0
    assert table.staged().count() == frontier - failures
    # Second run: only the failed pages are planned again.
    table, again = ingest_pages(spark, players, cache, root, made_up_fetch, batch_id=2)
    assert again.count() == failures
    assert table.staged().count() == frontier - failures
    table.promote()
    table, _ = ingest_pages(spark, players, cache, root, made_up_fetch, batch_id=3)
    assert table.staged().count() == 0 and table.production().count() == frontier - failures
    # Override: everything is fetched again; stored versions only grow by new successes.
    plan = ops.fetch_plan(ops.page_frontier(players), cache.stored().withColumn("http_status", F.lit(200)),
                          override=True)
    assert plan.count() == frontier


def test_fetch_ids_are_stable_across_retries(spark):
    plan = ops.with_cache_key(spark.createDataFrame([("https://a/x",), ("https://b/y",)], "url string"),
                              selector=None)
    first = sorted(r.fetch_id for r in fetch_pages(plan, made_up_fetch, batch_id=7).collect())
    second = sorted(r.fetch_id for r in fetch_pages(plan, made_up_fetch, batch_id=7).collect())
    assert first == second


def test_caller_parser_rows_and_errors(spark, sf01):
    # A caller-supplied parser: the <title> text and the number of tables of each page;
    # it raises on pages with no <title>, which must be reported once each, not dropped.
    import re

    from pyspark.sql import types as T

    def title_and_tables(html):
        m = re.search(r"<title>(.*?)</title>", html, re.S)
        if m is None:
            raise ValueError("page without a title")
        yield {"title": m.group(1).strip(), "tables": html.count("<table")}

    fields = T.StructType([T.StructField("title", T.StringType()), T.StructField("tables", T.LongType())])
    # Plus one made-up page without a title, so the error path is always exercised.
    no_title = spark.createDataFrame([("made-up-key", "https://x.example/p", "<html><body>none")],
                                     "cache_key string, url string, html string")
    pages = ops.latest_pages(read_table(spark, sf01, "page_cache")).select(
        "cache_key", "url", "html").unionByName(no_title)
    got = ops.parse_pages(pages, title_and_tables, fields).toPandas()
    src = pages.select("cache_key", "html").toPandas()
    want_ok, want_err = {}, set()
    for key, html in zip(src.cache_key, src.html):
        try:
            want_ok[key] = next(title_and_tables(html))
        except ValueError:
            want_err.add(key)
    ok = got[got.error.isna()]
    assert len(got) == len(src) and set(ok.cache_key) == set(want_ok)
    assert "made-up-key" in want_err
    assert set(got[got.error.notna()].cache_key) == want_err
    for key, title, tables, row_no in zip(ok.cache_key, ok.title, ok.tables, ok.row_no):
        assert (title, tables, row_no) == (want_ok[key]["title"], want_ok[key]["tables"], 0)


def test_parsed_rows_are_handed_back_in_bounded_frames(monkeypatch):
    monkeypatch.setattr(ops, "PARSED_ROWS_PER_BATCH", 3)
    frames = list(ops.in_frames(((i, str(i)) for i in range(7)), ["n", "s"]))
    assert [len(f) for f in frames] == [3, 3, 1]
    assert [n for f in frames for n in f["n"]] == list(range(7))
    assert list(ops.in_frames(iter([]), ["n", "s"])) == []


def python_typed_gamelog(url, html):
    """The game-log typing rules in plain Python over the parser's text cells."""
    import datetime as dt
    import re

    def count(v):
        v = None if v is None else v.replace(",", "")
        return int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v.strip()) else None

    m = re.search(r"(?i)/players/(.+?)/gamelog/([0-9]+)", url)
    slug, season = (m.group(1), int(m.group(2))) if m else (None, None)
    out = []
    for c in ops.gamelog_rows(html):
        dnp = c["mp"] == ops.DID_NOT_PLAY
        mp = c["mp"]
        minutes = None if dnp or mp is None else count(mp.split(":")[0] if ":" in mp else mp)
        try:
            date = dt.date.fromisoformat(c["date"]) if c["date"] else None
        except ValueError:
            date = None
        opp = c["opp"]
        out.append((slug, season, count(c["rk"]), date, c["team"],
                    None if opp is None else re.sub("^@", "", opp),
                    not (opp or "").startswith("@"), minutes,
                    None if dnp else count(c["fg"]), None if dnp else count(c["fga"]),
                    None if dnp else count(c["pts"])))
    return out


def test_pages_are_read_from_a_batch_one_by_one():
    # Twenty made-up pages of a megabyte: a task holds one of them as a Python string, not all.
    page = "<title>t</title><p>" + "x" * 1_000_000
    batch = pa.RecordBatch.from_pydict({"cache_key": [str(i) for i in range(20)] + ["none"], "html": [page] * 20 + [None]})
    tracemalloc.start()
    try:
        keys = [key for key, html in ops._pages_of([batch]) if len(html) == len(page)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert keys == [str(i) for i in range(20)] and peak < 5_000_000
