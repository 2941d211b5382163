"""Stored tables: build-once caching, per-run result sections, streaming upserts, exports."""

import os
import tempfile

from pyspark.sql import functions as F

from mixlens.plans import entities, playtypes
from mixlens.sources.store import is_complete, load_or_create, result_sink
from mixlens.streaming.upsert import upsert_stream


def _files(path):
    return sorted((f, os.path.getmtime(os.path.join(path, f))) for f in os.listdir(path))


def test_stored_share_matrix_is_built_once(spark, small):
    store = tempfile.mkdtemp(prefix="mixlens-store-")
    first = playtypes.stored_share_matrix(spark, small, store=store)
    rows = first.count()
    teams = first.select("team_id").distinct().count()
    assert rows == 20 * teams
    path = os.path.join(store, "share_matrix", "season=2024-25", "season_type=Regular Season")
    before = _files(path)
    again = playtypes.stored_share_matrix(spark, small, store=store)
    assert again.count() == rows and _files(path) == before


def test_half_written_copy_is_rebuilt(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="mixlens-store-"), "table")
    spark.range(3).write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))
    assert not is_complete(spark, path)
    out = load_or_create(spark, path, lambda: spark.range(5))
    assert out.count() == 5 and is_complete(spark, path)


def test_result_sink_replaces_only_its_run(spark):
    root = tempfile.mkdtemp(prefix="mixlens-results-")
    result_sink(spark, {"s": spark.range(3)}, root, "a")
    result_sink(spark, {"s": spark.range(4)}, root, "b")
    report = result_sink(spark, {"s": spark.range(2)}, root, "a").collect()
    assert [(r["run"], r["section"], r["rows"]) for r in report] == [("a", "s", 2)]
    counts = {r["run"]: r["count"] for r in spark.read.parquet(f"{root}/s").groupBy("run").count().collect()}
    assert counts == {"a": 2, "b": 4}


def test_streaming_upsert_keeps_latest_and_survives_rerun(spark):
    base = tempfile.mkdtemp(prefix="mixlens-stream-")
    source = os.path.join(base, "landing")
    schema = "k long, v double, loaded_at timestamp_ntz"

    def deliver(name, rows):
        df = spark.createDataFrame(rows, "k long, v double, loaded_at string").withColumn(
            "loaded_at", F.to_timestamp_ntz("loaded_at"))
        df.coalesce(1).write.parquet(os.path.join(source, name))

    # Made-up deliveries: key 1 is revised later; a late, older copy of key 2 arrives last.
    deliver("d1", [(1, 1.0, "2024-01-01 00:00:00"), (2, 5.0, "2024-03-01 00:00:00")])
    deliver("d2", [(1, 2.0, "2024-02-01 00:00:00"), (3, 7.0, "2024-02-01 00:00:00")])
    deliver("d3", [(2, 4.0, "2024-01-15 00:00:00")])
    from pyspark.sql.types import _parse_datatype_string

    struct = _parse_datatype_string(schema)
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    # Each delivery lands in its own folder; the stream reads them recursively.
    spark.conf.set("spark.sql.streaming.schemaInference", "false")
    out = upsert_stream(spark, source + "/*", struct, table, ckpt, ["k"])
    got = {r["k"]: r["v"] for r in out.collect()}
    assert got == {1: 2.0, 2: 5.0, 3: 7.0}
    stored = spark.read.parquet(table).count()
    # A rerun with the same checkpoint consumes nothing again.
    again = upsert_stream(spark, source + "/*", struct, table, ckpt, ["k"])
    assert {r["k"]: r["v"] for r in again.collect()} == got
    assert spark.read.parquet(table).count() == stored


def test_wide_table_export_round_trips(spark, small):
    exported = entities.wide_table_export(spark, small, store=tempfile.mkdtemp(prefix="mixlens-export-"))
    direct = entities.wide_table(spark, small).select("player_id", "player_name", "team_id", "pts_avg")
    assert sorted(exported.collect()) == sorted(direct.collect())


def test_category_study_stores_each_target_under_its_run(spark, small):
    store = tempfile.mkdtemp(prefix="mixlens-study-")
    coefs = playtypes.category_mix_study(spark, small, store=store)
    assert {r["target"] for r in coefs.collect()} == {"off_rating", "def_rating", "net_rating"}
    runs = {r["run"] for r in spark.read.parquet(f"{store}/studies/coefficients").select("run").distinct().collect()}
    assert runs == {f"{t}/Regular Season/2024-25" for t in ("off_rating", "def_rating", "net_rating")}
    before = spark.read.parquet(f"{store}/studies/fit_stats").where("run LIKE 'def_rating%'").count()
    report = {r["section"]: r["rows"] for r in playtypes.study_results_store(spark, small, store=store).collect()}
    assert set(report) == {"coefficients", "fit_stats", "predictions"} and report["fit_stats"] == 2
    after = spark.read.parquet(f"{store}/studies/fit_stats").where("run LIKE 'def_rating%'").count()
    assert before == after == 2
    # The share matrix was stored once and is reused.
    path = os.path.join(store, "share_matrix", "season=2024-25", "season_type=Regular Season")
    stamp = _files(path)
    playtypes.category_mix_study(spark, small, store=store).collect()
    assert _files(path) == stamp
