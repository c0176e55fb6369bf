"""Tests for the store's atomic transactions, snapshot isolation and compaction."""

import os

import pytest
from pyspark.errors import PySparkException

from geoevents.operators.projection import create_literal_df
from geoevents.sources.layers import find_compaction_start
from geoevents.sources.store import ConcurrentCommitError, Store
from tests.support import assert_same_rows, collect_sorted_rows


def make_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key string, value int").coalesce(1)


def test_failed_transaction_rolls_back_without_orphan_files(spark, store, tmp_path):
    store.publish("first", make_key_value_df(spark, ("a", 1)))
    files_before = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(PySparkException), store.transaction() as txn:
        txn.replace("first", make_key_value_df(spark, ("a", 2)))
        assert collect_sorted_rows(store.table("first")) == [("a", 1)]
        txn.replace(
            "second",
            spark.range(1).selectExpr("string(raise_error('disk full')) as key"),
        )
    assert list(store.snapshot()) == ["first"] and collect_sorted_rows(
        store.table("first")
    ) == [("a", 1)]
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_readers_are_isolated_from_later_commits(spark, store):
    first_version_df = store.publish("table", make_key_value_df(spark, ("a", 0)))
    for value in range(1, 6):
        store.publish("table", make_key_value_df(spark, ("a", value)))
    assert collect_sorted_rows(first_version_df) == [("a", 0)]
    assert collect_sorted_rows(store.snapshot(3)["table"]) == [("a", 2)]
    assert store.snapshot().version == 6


def test_unused_folders_reports_only_expired_versions(spark, store):
    oldest_df, *_ = (
        store.publish("table", make_key_value_df(spark, ("a", value)))
        for value in range(3)
    )
    with store.transaction() as txn:
        txn.replace("table", make_key_value_df(spark, ("unfinished", 1)))
        (unused_folder,) = store.unused_folders(kept_versions=2)
    assert unused_folder in oldest_df.inputFiles()[0]


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentCommitError), store.transaction() as txn:
        txn.replace("table", make_key_value_df(spark, ("slow", 1)))
        store.publish("table", make_key_value_df(spark, ("fast", 1)))
    assert collect_sorted_rows(store.table("table")) == [("fast", 1)]


@pytest.mark.usefixtures("spread_out")
def test_small_scattered_upsert_does_not_rewrite_existing_files(spark, store):
    large_df = spark.range(10_000, numPartitions=10).selectExpr(
        "nullif(string(id), '0') as key", "0 as value"
    )
    files_before = set(store.publish("table", large_df).inputFiles())
    batch = [(None, 1), ("new", 1), *((str(i), 1) for i in range(500, 10_000, 1000))]
    with store.transaction() as txn:
        txn.upsert("table", make_key_value_df(spark, *batch), ["key"])
    files_after = set(store.table("table").inputFiles())
    assert files_before < files_after and spark.read.parquet(
        *(files_after - files_before)
    ).count() == 2 * len(batch)
    assert_same_rows(
        collect_sorted_rows(store.table("table").filter("value = 1")), batch
    )
    assert store.table("table").count() == 10_001


def test_compaction_bounds_folder_count_and_preserves_rows(spark, store):
    expected = {str(i): 0 for i in range(40)}
    store.publish("table", make_key_value_df(spark, *expected.items()))
    for batch_id in range(1, 21):
        updated_key = str(batch_id * 7 % 9)
        deleted_key = str(batch_id * 5 % 11)
        with store.transaction() as txn:
            txn.merge(
                "table",
                make_key_value_df(spark, (updated_key, batch_id)),
                make_key_value_df(spark, (updated_key,), (deleted_key,)),
                ["key"],
            )
            txn.append(
                "log",
                make_key_value_df(spark, *[("entry", batch_id)] * (batch_id % 4 > 0)),
            )
        expected.pop(deleted_key, None)
        expected[updated_key] = batch_id
        assert collect_sorted_rows(txn["table"]) == sorted(expected.items())
        assert all(
            len({os.path.dirname(path) for path in table.inputFiles()}) <= 5
            for table in txn.values()
        )
    assert collect_sorted_rows(store.table("log")) == [
        ("entry", batch_id) for batch_id in range(21) if batch_id % 4
    ]


def test_layer_count_and_write_amplification_grow_logarithmically():
    layers, rewritten_rows, max_layers = [], 0, 0
    for _ in range(2**14):
        layers.append({"rows": 1})
        if (start := find_compaction_start(layers)) is not None:
            layers[start:] = [{"rows": sum(layer["rows"] for layer in layers[start:])}]
            rewritten_rows += layers[-1]["rows"]
        max_layers = max(max_layers, len(layers))
    assert max_layers <= 14 + 3 and rewritten_rows <= 14 * 2**14


def test_append_applies_condense_on_compaction(spark, store):
    for value in range(4):
        with store.transaction() as txn:
            txn.append(
                "table",
                make_key_value_df(spark, ("a", value % 2)),
                condense=lambda df: df.distinct(),
            )
    assert collect_sorted_rows(store.table("table")) == [("a", 0), ("a", 1)]


def test_append_rejects_schema_mismatch(spark, store):
    store.publish("table", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="cannot take"), store.transaction() as txn:
        txn.append("table", spark.range(1))


@pytest.mark.usefixtures("spread_out")
def test_store_root_allows_special_characters_and_unrelated_files(spark, tmp_path):
    root = tmp_path / "a folder, 100% ünusual"
    root.mkdir()
    (root / "notes.txt").write_text("mine")
    store = Store(spark, root)
    for row in [("a", 1), ("b", 2), ("a", 3)]:
        with store.transaction() as txn:
            txn.upsert("table", make_key_value_df(spark, row), ["key"])
    assert collect_sorted_rows(store.table("table")) == [("a", 3), ("b", 2)]
    assert (root / "notes.txt").read_text() == "mine"
