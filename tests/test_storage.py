"""Tests for atomic, idempotent, non-destructive writes to tables, model store and workspace."""

import json
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import column, stop_at
from ticketloom.runtime import create_local_dataframe, get_checkpoint_dir
from ticketloom.sources.model_store import game_model_name
from ticketloom.sources.workspace import Workspace


def test_replace_keeps_previous_snapshot_readable(spark, workspace):
    table = workspace.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(spark.range(2)).append(spark.range(5, 6)).read()
    table.replace(spark.range(8, 9))
    assert (column(snapshot_df, "id"), column(table.read(), "id")) == ([0, 1, 5], [8])


def test_append_is_atomic_and_idempotent(spark, workspace):
    table = workspace.table("numbers").replace(spark.range(1))
    with stop_at("numbers"):
        table.append(spark.range(7, 8), token="load/7")
    assert column(table.read(), "id") == [0]
    for _ in range(2):
        table.append(spark.range(7, 8), token="load/7")
    assert column(table.read(), "id") == [0, 7]


def test_upserts_are_merged_and_compacted(spark, workspace, early_compaction):
    total = F.sum("n").alias("n")
    table = workspace.table("counts", merge=lambda df: df.groupBy("id").agg(total))
    for batch_id in (1, 2, 3, 3, 4, 2):
        table.upsert(
            spark.range(batch_id).selectExpr("id", "1L AS n"), token=str(batch_id)
        )
    assert column(table.read(), "n", "id") == [4, 3, 2, 1]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_small_upserts_do_not_rewrite_large_table(spark, workspace, monkeypatch):
    def make_counts_df(n_rows):
        return spark.range(n_rows).selectExpr("id", "1L AS n")

    monkeypatch.setattr("ticketloom.sources.tables._MAX_OPEN_UPSERTS", 3)
    total = F.sum("n").alias("n")
    table = workspace.table("counts", merge=lambda df: df.groupBy("id").agg(total))
    initial_files = set(table.upsert(make_counts_df(20_000)).read().inputFiles())
    for token in "ab":
        table.upsert(make_counts_df(1), token)
    with stop_at("counts"):
        table.upsert(make_counts_df(1), token="c")
    for token in "ccdefga":
        table.upsert(make_counts_df(1), token)
    files = set(table.read().inputFiles())
    assert column(table.read(), "n", "id") == [8] + [1] * 19_999
    assert initial_files < files and len({Path(file).parent for file in files}) <= 4


def test_load_stays_open_until_finished(workspace):
    journal = workspace.loads("refresh")
    first_load = journal.begin("2024-01-01 02:00:00")
    assert workspace.loads("refresh").begin("2025-01-01 02:00:00") == first_load
    journal.finish(first_load)
    assert (first_load.number, journal.begin()) == (1, (2, None))


def test_empty_partitioned_table_preserves_schema(spark, workspace):
    empty_df = spark.range(0).selectExpr("id", "'a' AS part")
    stored_df = (
        workspace.table("nothing", partition_by=["part"]).replace(empty_df).read()
    )
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


def test_workspace_path_supports_special_characters(spark, tmp_path):
    workspace = Workspace(spark, f"{tmp_path}/team a/day=3")
    assert column(workspace.store("numbers", spark.range(2)), "id") == [0, 1]


def test_model_versions_increment_and_remain_readable(workspace, caplog):
    assert workspace.models.load("scale") is None
    assert "scale has not been published" in caplog.text
    for factor in (1.0, 2.0):
        workspace.models.save("scale", ["x"], {"factor": np.array(factor)})
    assert workspace.models.load("scale")["factor"] == 2.0
    assert column(workspace.models.versions(), "version") == [1, 2]


def test_games_with_colliding_model_names_are_versioned_separately(spark, workspace):
    def publish(*games):
        rows = [(name, ["x"], name.encode()) for name in games]
        models_df = create_local_dataframe(
            spark, rows, "series string, features array<string>, payload binary"
        )
        named_df = models_df.withColumn("model_name", game_model_name("series"))
        workspace.models.publish(named_df, step="games")

    publish("Rosé Wren", "rosé-wren")
    publish("Rosé Wren")
    latest = workspace.models.latest().orderBy("series").collect()
    assert {model.model_name for model in latest} == {"forecast-rosé-wren"}
    assert {model.series: model.version for model in latest} == {
        "Rosé Wren": 2,
        "rosé-wren": 1,
    }
    assert len(latest) == 2


def test_model_save_and_run_record_are_idempotent_per_run_id(spark, workspace):
    for _ in range(2):
        restarted = Workspace(spark, workspace.root, run_id="night 12")
        restarted.models.save("scale", ["x"], {"factor": np.array(1.0)})
        restarted.record_run(
            "fit", {"depth": 3}, spark.range(1).selectExpr("0.5D AS error")
        )
    (record,) = workspace.runs.read().collect()
    assert json.loads(record.parameters) == {"depth": 3}
    assert json.loads(record.results) == {"error": 0.5}
    assert column(workspace.models.versions(), "version") == [1]


def test_reports_do_not_overwrite_each_other(workspace):
    paths = [workspace.write_report("backtest", {"try": attempt}) for attempt in (1, 2)]
    assert [json.loads(Path(path).read_text())["try"] for path in paths] == [1, 2]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
