"""Streams stopped mid-way and restarted from their checkpoints give the batch result."""

import tempfile
import time

from pyspark.sql import functions as F

from courtbook.operators.lines import classify_lines
from courtbook.operators.pages import latest_pages, parse_gamelogs
from courtbook.schema import GAME_LINE_COLUMNS
from courtbook.sources.tables import read_table
from courtbook.streaming.lines_to_staging import quarantined_lines, staged_lines, start_lines_to_staging
from courtbook.streaming import lines_to_staging
from courtbook.streaming.sinks import read_epochs, write_epoch
from courtbook.streaming.totals import TOTALS_SCHEMA, current_totals, start_player_totals, write_totals
from tests.compare import rows_of


def _landed(spark, folder, files=5):
    lines = read_table(spark, folder, "game_lines")
    landing = tempfile.mkdtemp(prefix="landing-") + "/lines"
    lines.repartition(files).write.parquet(landing)
    return lines, landing


def _stop_then_finish(start):
    first = start(max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not [p for p in first.recentProgress if p.get("numInputRows", 0) > 0]:
        time.sleep(0.2)
    first.stop()
    second = start(max_files_per_trigger=1, available_now=True)
    second.awaitTermination(300)
    assert second.exception() is None


def test_totals_survive_restart(spark, odd):
    lines, landing = _landed(spark, odd)
    root = tempfile.mkdtemp(prefix="totals-")
    _stop_then_finish(lambda **kw: start_player_totals(
        spark, landing, lines.schema, f"{root}/out", f"{root}/ckpt", **kw))
    got = {r.player_id: (r.total_points, r.games_played) for r in current_totals(spark, f"{root}/out").collect()}
    games = lines.where("player_id is not null and points is not null")
    want = {r.player_id: (r.t, r.n) for r in games.groupBy("player_id").agg(
        F.sum("points").alias("t"), F.count("*").alias("n")).collect()}
    assert got == want


def test_lines_to_staging_exactly_once(spark, odd):
    lines, landing = _landed(spark, odd)
    root = tempfile.mkdtemp(prefix="stage-")
    _stop_then_finish(lambda **kw: start_lines_to_staging(
        spark, landing, lines.schema, f"{root}/staging", f"{root}/quarantine", f"{root}/ckpt", **kw))
    staged = staged_lines(spark, f"{root}/staging", lines.schema).select(*GAME_LINE_COLUMNS).toPandas()
    want = classify_lines(lines).where("valid").select(*GAME_LINE_COLUMNS).toPandas()
    assert rows_of(staged, GAME_LINE_COLUMNS) == rows_of(want, GAME_LINE_COLUMNS)
    quarantined = quarantined_lines(spark, f"{root}/quarantine", lines.schema)
    assert quarantined.count() + len(staged) == lines.count()
    assert quarantined.where("reason is null").count() == 0


def test_a_batch_is_routed_without_keeping_a_copy(spark, monkeypatch):
    written = {}
    monkeypatch.setattr(lines_to_staging, "write_epoch", lambda df, path, epoch: written.update(
        {path: (df.count(), df._jdf.queryExecution().executedPlan().toString())}))
    batch = spark.createDataFrame([(1, "final", 9, 30), (None, "final", 9, 30), (2, "dnp", None, None)],
                                  "player_id long, status string, points long, minutes long")
    lines_to_staging._route(batch, 0, "staging", "quarantine", batch.columns)
    assert {path: n for path, (n, _) in written.items()} == {"staging": 2, "quarantine": 1}
    assert not any("InMemory" in plan for _, plan in written.values())


def test_replayed_epoch_replaces_its_output(spark):
    out = tempfile.mkdtemp(prefix="epochs-") + "/sink"
    df = spark.createDataFrame([(1, 10), (2, 20)], "k long, v long")
    write_epoch(df, out, 0)
    write_epoch(df, out, 1)
    write_epoch(df, out, 1)          # the same micro-batch run again after a failure
    assert read_epochs(spark, out, df.schema).count() == 4


def test_readers_open_the_base_and_the_epochs_since(spark):
    out = tempfile.mkdtemp(prefix="totals-") + "/sink"
    for epoch in range(11):
        totals = spark.createDataFrame([(1, 10 * epoch, epoch), (epoch + 2, 5, 1)], TOTALS_SCHEMA).coalesce(1)
        write_totals(totals, epoch, out, fold_every=4)
        if epoch in (4, 9):
            write_totals(totals, epoch, out, fold_every=4)  # the same micro-batch run again
    got = {r.player_id: (r.total_points, r.games_played) for r in current_totals(spark, out).collect()}
    assert got == {1: (100, 10), **{k + 2: (5, 1) for k in range(11)}}
    folders = {name.split("/sink/")[1].split("/")[0] for name in read_epochs(spark, out, TOTALS_SCHEMA).inputFiles()}
    assert folders == {"_base=7", "_epoch=8", "_epoch=9", "_epoch=10"}
