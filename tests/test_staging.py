"""The staged table: deletes keep NULL-predicate rows, promotion is retry-safe,
schemas evolve but never change a column's type, cached reads refresh."""

import tempfile

import pytest
from pyspark.sql import functions as F

from courtbook.jobs import staging
from courtbook.operators.batches import layer_progress
from courtbook.plans.staging_replay import fates, kept_lines, load_outcomes, normalised_log
from courtbook.schema import GAME_LINE_COLUMNS
from courtbook.sources.files import all_stored_rows
from courtbook.sources.layered import LayeredTable, SchemaConflict
from courtbook.sources.tables import read_table
from tests.compare import rows_of

SCHEMA = "name string, points bigint"


@pytest.fixture
def table(spark):
    t = LayeredTable(spark, tempfile.mkdtemp(prefix="staged-"), "players")
    t.append(spark.createDataFrame([("A", 10)], SCHEMA))
    t.promote()
    t.append(spark.createDataFrame([("A", 10), ("B", 20), ("B", 20), ("C", None)], SCHEMA))
    return t


def bag(df):
    return sorted(tuple(r) for r in df.select("name", "points").collect())


def replay_in_order(table, actions, lines, dataset):
    """Brute force: apply a short action log call by call through a LayeredTable."""
    log = normalised_log(actions, dataset).orderBy("issued_at", "action_id").collect()
    for a in log:
        batch = lines.where(F.col("batch_id") == a["batch_id"]) if a["batch_id"] is not None else None
        if a["action"] == "append" and batch is not None:
            table.append(batch)
        elif a["action"] == "replace":
            if batch is not None:
                table.replace_where(a["predicate"], batch)
            elif a["predicate"]:
                table.delete_where(a["predicate"])
        elif a["action"] == "delete":
            table.delete_where(a["predicate"])
        elif a["action"] == "truncate":
            table.truncate()
        elif a["action"] == "promote":
            table.promote()


def test_delete_keeps_rows_where_predicate_is_null(table):
    table.delete_where("points > 15")
    assert bag(table.staged()) == [("A", 10), ("C", None)]


def test_replace_adds_rows_that_fail_the_predicate(spark, table):
    table.replace_where("name = 'B'", spark.createDataFrame([("D", 5)], SCHEMA))
    assert bag(table.staged()) == [("A", 10), ("C", None), ("D", 5)]
    assert bag(table.production()) == [("A", 10)]


def test_blank_predicates(spark, table):
    table.replace_where("  ", spark.createDataFrame([("D", 5)], SCHEMA))
    assert len(bag(table.staged())) == 5
    table.delete_where("")
    staged = table.staged()
    assert staged.count() == 0 and staged.schema.fieldNames() == ["name", "points"]
    table.append(spark.createDataFrame([("E", 1)], SCHEMA))
    assert bag(table.staged()) == [("E", 1)]


def test_promotion_appends_and_empties_staging(table):
    table.promote()
    assert bag(table.production()) == [("A", 10), ("A", 10), ("B", 20), ("B", 20), ("C", None)]
    assert table.staged().count() == 0


def test_promotion_stopped_half_way_then_rerun(spark, table):
    table.write_production_load()                      # stopped before staging is emptied
    again = LayeredTable(spark, table.path.rsplit("/", 1)[0], "players")
    again.append(spark.createDataFrame([("F", 7)], SCHEMA))   # staged between stop and rerun
    again.promote()
    assert bag(again.production()) == sorted(
        [("A", 10), ("A", 10), ("B", 20), ("B", 20), ("C", None), ("F", 7)])
    assert again.staged().count() == 0


def test_schema_evolution_and_conflict(spark, table):
    table.append(spark.createDataFrame([("G", 3, 1)], "name string, points bigint, assists bigint"))
    table.append(spark.createDataFrame([("H",)], "name string"))
    before = bag(table.staged())
    with pytest.raises(SchemaConflict):
        table.append(spark.createDataFrame([("I", "x")], "name string, points string"))
    assert bag(table.staged()) == before
    rows = {r.name: r.assists for r in table.staged().collect()}
    assert rows["G"] == 1 and rows["H"] is None and rows["A"] is None


def test_cached_read_refreshes_after_promotion(spark, table):
    first = table.read("name = 'A'")
    assert first.count() == 1
    assert table.read().count() == 1                  # the filter did not stick
    table.promote()
    assert table.read("name = 'A'").count() == 2      # no stale copy


def test_invalid_table_name(spark):
    with pytest.raises(ValueError):
        LayeredTable(spark, tempfile.mkdtemp(), "x; drop table y")


def made_up_actions(spark, lines):
    """A made-up action log over the first six load batches, with odd entries:
    blank and padded predicates, upper-case keywords, a repeated action_id, a
    batch with no lines and an empty-predicate replace."""
    import datetime as dt

    batches = [r.batch_id for r in lines.select("batch_id").distinct().orderBy("batch_id").limit(6).collect()]
    log = [
        (1, "append", None, batches[0]), (2, "append", "", batches[1]),
        (3, "delete", " POINTS > 20 ", None), (4, "promote", None, None),
        (5, "append", None, batches[2]), (5, "append", None, batches[2]),
        (6, "replace", "season = 1997", batches[3]), (7, "delete", "status = 'error'", None),
        (8, "append", None, 999), (9, "replace", "", batches[4]),
        (10, "truncate", None, None), (11, "append", None, batches[5]),
        (12, "replace", "points IS NULL AND status = 'final'", batches[0]),
        (13, "delete", "minutes < 0", None),
    ]
    return spark.createDataFrame(
        [(aid, "box_scores", act, pred, b, dt.datetime(2000, 1, 1) + dt.timedelta(hours=aid), "tester")
         for aid, act, pred, b in log],
        "action_id long, dataset string, action string, predicate string, batch_id long, "
        "issued_at timestamp_ntz, issued_by string")


def test_action_replay_matches_call_by_call(spark, sf001):
    lines = read_table(spark, sf001, "game_lines")
    actions = made_up_actions(spark, lines)
    fast = fates(actions, lines, "box_scores").select("layer", *GAME_LINE_COLUMNS).toPandas()
    table = LayeredTable(spark, tempfile.mkdtemp(), "box_scores")
    table.append(lines.limit(0))
    replay_in_order(table, actions, lines, "box_scores")
    slow = (table.production().withColumn("layer", F.lit("production"))
            .unionByName(table.staged().withColumn("layer", F.lit("staging")))
            .select("layer", *GAME_LINE_COLUMNS).toPandas())
    cols = list(fast.columns)
    assert len(fast) > 0
    assert rows_of(fast, cols) == rows_of(slow, cols)


def modelled_outcomes(spark, actions, lines):
    """Brute force: a plain-Python model of the log that tracks each staged row's add call.

    Predicate truth per line comes from Spark (the predicates are Spark SQL);
    the rest is a list of (add action_id, line index) pairs, replayed call by call.
    """
    from collections import Counter

    from courtbook.sources.layered import is_true

    log = normalised_log(actions, "box_scores").orderBy("issued_at", "action_id").collect()
    preds = sorted({a["predicate"] for a in log if a["predicate"]})
    table = lines.select("batch_id", *[is_true(p).alias(f"p{i}") for i, p in enumerate(preds)]).collect()
    truth = {p: [r[f"p{i}"] for r in table] for i, p in enumerate(preds)}
    by_batch = {}
    for idx, r in enumerate(table):
        by_batch.setdefault(r["batch_id"], []).append(idx)
    staged, counts, info = [], Counter(), {}

    def remove(predicate):
        nonlocal staged
        keep = []
        for origin, idx in staged:
            if predicate is None or truth[predicate][idx]:
                counts[(origin, "deleted" if predicate else "cleared")] += 1
            else:
                keep.append((origin, idx))
        staged = keep

    for a in log:
        act, pred, batch = a["action"], a["predicate"], a["batch_id"]
        if act == "replace" and pred:
            remove(pred)
        elif act == "delete":
            remove(pred)
        elif act == "truncate":
            remove(None)
        elif act == "promote":
            for origin, _ in staged:
                counts[(origin, "promoted")] += 1
            staged = []
        if act in ("append", "replace") and batch is not None:
            info[a["action_id"]] = (act, batch)
            added = by_batch.get(batch, [])
            counts[(a["action_id"], "added")] += len(added)
            staged += [(a["action_id"], idx) for idx in added]
    for origin, _ in staged:
        counts[(origin, "staged")] += 1
    kinds = ("added", "deleted", "cleared", "promoted", "staged")
    return sorted((aid, act, batch, *[counts[(aid, k)] for k in kinds]) for aid, (act, batch) in info.items())


@pytest.mark.parametrize("real_log", [False, True])
def test_load_outcomes_match_a_model(spark, sf001, real_log):
    lines = read_table(spark, sf001, "game_lines")
    actions = read_table(spark, sf001, "stage_actions") if real_log else made_up_actions(spark, lines)
    got = sorted(
        (r.action_id, r.action, r.batch_id, r.rows_added, r.rows_deleted, r.rows_cleared,
         r.rows_promoted, r.rows_staged)
        for r in load_outcomes(actions, lines, "box_scores").collect())
    want = modelled_outcomes(spark, actions, lines)
    assert len(got) > 0
    assert got == want
    for row in got:
        assert row[3] == sum(row[4:])


def test_replay_without_broadcast_gives_the_same_rows(spark, sf001):
    # The lines are joined to a schedule too large to be broadcast by a shuffle instead.
    lines = read_table(spark, sf001, "game_lines")
    actions = made_up_actions(spark, lines)
    broadcast = fates(actions, lines, "box_scores").select("layer", *GAME_LINE_COLUMNS).toPandas()
    # The planner would broadcast this small schedule by its size; turn that off.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for key in keys:
        spark.conf.set(key, "-1")
    try:
        shuffled_df = fates(actions, lines, "box_scores")
        plan = shuffled_df._jdf.queryExecution().sparkPlan().toString()
        outer_join = next(line for line in plan.split("\n") if "Join" in line)
        assert "SortMergeJoin" in outer_join and "batch_id" in outer_join, outer_join
        shuffled = shuffled_df.select("layer", *GAME_LINE_COLUMNS).toPandas()
    finally:
        for key in keys:
            spark.conf.unset(key)
    cols = list(broadcast.columns)
    assert len(broadcast) > 0 and rows_of(broadcast, cols) == rows_of(shuffled, cols)


def test_reopened_table_sees_evolved_schema(spark):
    # A second handle on the same folder learns the schema from the files (merged once)
    # and reads rows written before a column was added with NULL in it.
    root = tempfile.mkdtemp()
    first = LayeredTable(spark, root, "players")
    first.append(spark.createDataFrame([("A", 10)], SCHEMA))
    first.promote()
    first.append(spark.createDataFrame([("B", 20, 3)], SCHEMA + ", assists bigint"))
    again = LayeredTable(spark, root, "players")
    assert again.staged().columns == ["name", "points", "assists"]
    assert sorted(tuple(r) for r in again.staged().collect()) == [("B", 20, 3)]
    again.promote()
    rows = sorted(tuple(r) for r in again.production().select("name", "points", "assists").collect())
    assert rows == [("A", 10, None), ("B", 20, 3)]


def test_invalid_partition_column(spark):
    with pytest.raises(ValueError):
        LayeredTable(spark, tempfile.mkdtemp(), "players", partition_by=("season; drop",))


def test_reads_see_every_promotion(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), "scores")
    rows = lambda a, b: spark.range(a, b).withColumnRenamed("id", "points")
    table.append(rows(0, 3))
    table.promote()
    assert table.read().count() == 3
    other = LayeredTable(spark, str(tmp_path), "scores")
    for total in (5, 7):
        # One writer at a time: each opens the table anew; both older handles only read.
        handle = LayeredTable(spark, str(tmp_path), "scores")
        handle.append(rows(0, 2))
        handle.promote()
        for reader in (table, other):
            assert [reader.scan().count(), reader.production().count(), reader.read().count()] == [total] * 3


def test_rows_of_the_same_key_are_replaced(spark, table):
    newer = spark.createDataFrame([("B", 21)], SCHEMA)
    for _ in range(2):
        table.replace_matching(newer.select("name"), newer)
        assert bag(table.staged().where("name = 'B'")) == [("B", 21)]
        assert table.staged().count() == 3


def test_partitioned_load_writes_few_files(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), "scores", partition_by=("season",))
    table.append(spark.range(0, 4000, 1, 8).selectExpr("id AS points", "id % 5 AS season"))
    table.promote()
    assert len(list(tmp_path.glob("scores/production/*/season=*/*.parquet"))) == 5


def test_layer_progress_counts_what_the_layers_hold(spark, sf001):
    found = {r.layer: tuple(r)[1:] for r in staging.layer_progress(spark, sf001).collect()}
    held = {"cache": [], "staging": [], "production": []}
    for r in staging.stage_action_replay(spark, sf001).select("layer", "batch_id").collect():
        held[r.layer].append(r.batch_id)
    pages = spark.read.parquet(f"{sf001}/page_cache.parquet").where("http_status = 200")
    held["cache"] = [r.batch_id for r in pages.select("fetch_id", "batch_id").distinct().collect()]
    assert found == {k: (max(v, default=None), v.count(max(v, default=None)), len(v)) for k, v in held.items()}


def test_layer_progress_of_empty_layers(spark):
    empty = spark.createDataFrame([], "batch_id long")
    assert [tuple(r) for r in layer_progress({"cache": empty}).collect()] == [("cache", None, 0, 0)]


def test_named_batches_are_staged_once(spark, table):
    batch = spark.createDataFrame([("N", 1), ("N", 1)], SCHEMA)
    table.append(batch, batch="load 7")
    table.append(batch, batch="load 7")
    assert bag(table.staged()).count(("N", 1)) == 2
    table.promote()
    again = LayeredTable(spark, table.path.rsplit("/", 1)[0], "players")
    again.append(batch, batch="load 7")
    assert again.staged().count() == 0 and bag(again.production()).count(("N", 1)) == 2


def test_stopped_append_leaves_nothing_behind(spark, table, monkeypatch):
    before = bag(table.staged())
    monkeypatch.setattr(table, "_commit", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        table.append(spark.createDataFrame([("N", 1)], SCHEMA))
    again = LayeredTable(spark, table.path.rsplit("/", 1)[0], "players")
    assert bag(again.staged()) == before
    again.append(spark.createDataFrame([("N", 1)], SCHEMA))
    again.delete_where("name = 'A'")
    assert bag(again.staged()).count(("N", 1)) == 1


def test_purge_keeps_what_readers_see(spark, table):
    table.delete_where("name = 'B'")
    table.promote()
    table.append(spark.createDataFrame([("N", 1)], SCHEMA))
    staged, production = bag(table.staged()), bag(table.production())
    other = LayeredTable(spark, table.path.rsplit("/", 1)[0], "players")
    assert other.purge() == 0  # it wrote none of the files
    assert table.purge() > 0 and table.purge() == 0
    assert (bag(table.staged()), bag(table.production())) == (staged, production)
    stored = all_stored_rows(spark, table.staging_path, table.staged().schema)
    assert bag(stored) == staged


def test_replay_work_follows_kinds_of_lines_not_repeated_loads(spark):
    import datetime as dt

    # A made-up log that loads one batch 40 times and names 300 different games in its reviews.
    lines = spark.range(1000).selectExpr("id AS line_id", "7L AS batch_id", "id % 500 AS game_id", "CAST(id % 3 AS INT) AS points")
    log = []
    for load in range(40):
        log += [("append", None, 7), *(("delete", f" Game_ID = {g} ", None) for g in range(load, 300, 40)),
                ("delete", "points > 1 AND game_id < 100", None), ("promote", None, None)]
    actions = spark.createDataFrame(
        [(i, "box_scores", *call, dt.datetime(2000, 1, 1) + dt.timedelta(hours=i), "tester") for i, call in enumerate(log)],
        "action_id long, dataset string, action string, predicate string, batch_id long, issued_at timestamp_ntz, issued_by string")
    kept = kept_lines(actions, lines, "box_scores")
    found = {r.line_id: r.copies for r in kept.collect()}
    want = {}
    for n in range(1000):
        if not (n % 3 > 1 and n % 500 < 100):
            want[n] = 39 if n % 500 < 300 else 40
    assert found == want
    assert fates(actions, lines, "box_scores").count() == sum(want.values())
