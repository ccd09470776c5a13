"""Tests for idempotent writes, recovery from interrupted writes, and scratch files in shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from stakewatch.schemas import LONG, TEXT, schema
from stakewatch.scratch import (
    CHECKPOINT_DIR_KEY,
    iterations,
    new_shared_folder,
    scratch_folder,
)
from stakewatch.settings import (
    SHUFFLE_PARTITIONS_KEY,
    session_settings,
    shuffle_partitions,
)
from stakewatch.sinks.tables import AppendTable, Table, UpsertTable
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df

KEY_VALUE_SCHEMA = schema(key=TEXT, value=LONG)


def pairs(spark, **values):
    return create_df(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        KEY_VALUE_SCHEMA,
    )


def test_partition_overwrite_replaces_rows_and_accepts_empty_input(spark, warehouse):
    table = Table(warehouse, KEY_VALUE_SCHEMA, partition_by="key")
    table.replace(pairs(spark, old=0))
    table.replace(pairs(spark, a=1, b=2, c=3))
    table.replace_partitions(pairs(spark, a=10))
    table.replace_partition("b", pairs(spark))
    assert_same_rows(table.read(), [("a", 10), ("c", 3)])


def test_uncommitted_batch_is_ignored_and_committed_batch_is_immutable(
    spark, warehouse
):
    table = AppendTable(warehouse, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.append(pairs(spark, a=1), 0)
    table.append(pairs(spark, half=1), 1)
    Path(table.path_of(1), "_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 1)])
    table.append(pairs(spark, b=2), 1)
    table.append(pairs(spark, again=9), 1)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_append_commits_when_cluster_disables_success_markers(spark, warehouse):
    table = AppendTable(warehouse, KEY_VALUE_SCHEMA)
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.append(pairs(spark, a=1), 0)
    assert_same_rows(table.read(), [("a", 1)])


def test_upsert_keeps_latest_row_per_key_across_generations(spark, warehouse):
    table = UpsertTable(warehouse, KEY_VALUE_SCHEMA, ["key"], generation_length=2)
    expected = {}
    snapshots = []
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": None}, {"c": 3}, {}, {"b": 5}]
    ):
        snapshots.append(list(expected.items()))
        table.upsert(pairs(spark, **changes), batch_id)
        table.upsert(pairs(spark, repeated=0), batch_id)
        expected.update(changes)
    assert_same_rows(table.read(), list(expected.items()))
    assert all("generation=2" in path for path in table.read().inputFiles())
    for batch_id, snapshot in enumerate(snapshots):
        assert_same_rows(table.read(before=batch_id), snapshot)


def test_read_filters_by_key_including_null(spark, warehouse):
    table = UpsertTable(warehouse, KEY_VALUE_SCHEMA, ["key"])
    null_key_df = create_df(spark, [{"key": None, "value": 0}], KEY_VALUE_SCHEMA)
    table.upsert(pairs(spark, a=1, b=1).union(null_key_df), 0)
    table.upsert(pairs(spark, a=2, b=2), 1)
    assert_same_rows(
        table.read(matching=pairs(spark, a=9, z=9).union(null_key_df)),
        [("a", 2), (None, 0)],
    )


def test_key_lookup_prunes_unrelated_buckets(spark, warehouse):
    table = UpsertTable(
        warehouse, KEY_VALUE_SCHEMA, ["key"], generation_length=2, bucketed=True
    )
    for batch_id, changes in enumerate(
        [{f"k{number}": 0 for number in range(200)}, {"k1": 1}, {"k2": 2}, {"k3": 3}]
    ):
        table.upsert(pairs(spark, **changes), batch_id)
    assert table.read().count() == 200 and table.read(matching=pairs(spark)).isEmpty()
    assert_same_rows(
        table.read(matching=pairs(spark, k2=0, k3=0)), [("k2", 2), ("k3", 3)]
    )
    files = list(
        Path(warehouse.path).glob("generation=1/batch_id=2/bucket=*/*.parquet")
    )
    other_bucket_files = [
        file
        for file in files
        if "k1" not in pq.ParquetFile(file).read()["key"].to_pylist()
    ]
    for file in other_bucket_files:
        # Corrupt the file so that the read fails unless its bucket is pruned.
        file.write_bytes(b"unreadable")
    assert len(other_bucket_files) == 7
    assert_same_rows(table.read(matching=pairs(spark, k1=0)), [("k1", 1)])


def test_iterations_retain_only_latest_materialized_result(spark):
    with iterations(spark, "loop") as materialize:
        first_file = Path(
            materialize(pairs(spark, a=1)).inputFiles()[0].removeprefix("file://")
        )
        second_file = Path(
            materialize(pairs(spark, a=2)).inputFiles()[0].removeprefix("file://")
        )
        assert second_file.exists() and not first_file.exists()
    assert not second_file.exists()


def test_upsert_rejects_out_of_order_batch(spark, warehouse):
    table = UpsertTable(warehouse, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(pairs(spark, a=1), 5)
    with pytest.raises(ValueError, match="comes too late"):
        table.upsert(pairs(spark, a=2), 4)


def test_scratch_folder_is_removed_after_use(spark):
    with scratch_folder(spark, "test") as scratch:
        pairs(spark, a=1).write.parquet((scratch / "rows").path)
    assert not scratch.exists()


def make_fake_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn", defaultParallelism=2, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_fake_cluster_session(
        {CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert new_shared_folder(configured_session, "rows").path.startswith(
        "hdfs:///shared/"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_shared_folder(make_fake_cluster_session({}), "rows")


def test_default_shuffle_partitions_have_lower_bound_during_cluster_startup():
    assert shuffle_partitions(make_fake_cluster_session({})) == 200
    assert (
        shuffle_partitions(make_fake_cluster_session({SHUFFLE_PARTITIONS_KEY: "16"}))
        == 16
    )
