"""Tests for upserts and deletes on the Parquet-backed KeyedTable."""

from collections import Counter
from statistics import median

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tierwise.operators.frames import literal_table
from tierwise.sources import keyed_table, storage
from tierwise.sources.keyed_table import KeyedTable

SCHEMA = {"id": "bigint", "value": "bigint"}


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, key=["id"])


def upsert(table, label, values):
    updates_df = literal_table(table.spark, values.items(), "id bigint, value bigint")
    return table.upsert(label, updates_df, delete_where="value < 0")


def collect_as_dict(table):
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_upsert_inserts_updates_and_deletes(table):
    assert collect_as_dict(table) == {}
    upsert(table, "first", {1: 10, 2: 20, 3: 30, None: 0})
    upsert(table, "second", {1: 5, 2: -1, 4: None, None: 1})
    assert collect_as_dict(table) == {1: 5, 3: 30, 4: None, None: 1}
    assert table.read(matching=table.spark.range(2, 4)).collect() == [(3, 30)]


def test_upsert_is_idempotent_per_label(table):
    assert upsert(table, "2025-01", {1: 10})
    assert upsert(table, "2025-02", {1: 20})
    assert not upsert(table, "2025-01", {1: 10})
    assert table.labels() == ["2025-01", "2025-02"]
    assert collect_as_dict(table) == {1: 20}


def test_precedence_columns_override_write_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["id"], precedence=["value"])
    upsert(table, "first", {1: 10, 2: 10, 3: 10})
    upsert(table, "second", {1: 5, 2: 15, 3: None})
    assert collect_as_dict(table) == {1: 10, 2: 15, 3: 10}


def test_uncommitted_upsert_is_ignored_and_can_be_retried(table, tmp_path):
    upsert(table, "first", {1: 10})
    upsert(table, "second", {1: 20, 2: 20})
    next(tmp_path.glob("changes/*/second/_SUCCESS")).unlink()
    assert collect_as_dict(table) == {1: 10}
    assert upsert(table, "third", {1: 30})
    assert upsert(table, "second", {2: 21})
    assert collect_as_dict(table) == {1: 30, 2: 21}


def test_snapshots_limit_number_of_files_read(table, monkeypatch):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_SNAPSHOT", 2)
    for step, values in enumerate([{1: 1, 2: 2}, {1: -1}, {3: 3}, {2: 4}, {1: 5}]):
        upsert(table, f"step-{step}", values)
    assert collect_as_dict(table) == {1: 5, 2: 4, 3: 3}
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2
    assert not upsert(table, "step-0", {9: 9})


def test_upsert_rejects_path_traversal_in_label(table):
    with pytest.raises(ValueError, match="label"):
        upsert(table, "../elsewhere", {1: 1})


def test_legacy_layout_raises_instead_of_reading_as_empty(table, tmp_path):
    table.spark.range(1).write.parquet(str(tmp_path / "changes" / "000000001-first"))
    with pytest.raises(ValueError, match="older layout"):
        table.read()


def test_reads_and_upserts_do_not_list_full_history(table, tmp_path, monkeypatch):
    for version in range(1, 4001):
        (tmp_path / f"changes/{version:09d}/old-{version}").mkdir(parents=True)
        (tmp_path / f"changes/{version:09d}/old-{version}/_SUCCESS").touch()
    (tmp_path / "snapshots/000004000").mkdir(parents=True)
    (tmp_path / "snapshots/000004000/_SUCCESS").touch()

    def spy_finished_children(spark, path):
        listed_dirs.extend(children := original_finished_children(spark, path))
        return children

    listed_dirs = []
    original_finished_children = storage.finished_children
    monkeypatch.setattr(storage, "finished_children", spy_finished_children)
    assert upsert(table, "new", {1: 10}) and not upsert(table, "new", {1: 20})
    assert collect_as_dict(table) == {1: 10}
    assert table.labels(last=2) == ["old-4000", "new"]
    assert len(listed_dirs) < 100


def test_hot_join_key_does_not_skew_partitions_during_or_after_join(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    for setting, value in {
        "shuffle.partitions": "32",
        "autoBroadcastJoinThreshold": "-1",
        "files.maxPartitionBytes": "64k",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    table = KeyedTable(session, str(tmp_path), SCHEMA, key=["id", "value"])
    events_df = session.range(0, 150_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 7, id % 9998)", "id"
    )
    for label in ("first", "again"):
        table.upsert(label, events_df.toDF("id", "value"))

    def spy_join(*args):
        joined_df = original_join(*args).withColumn("task", F.spark_partition_id())
        return joined_df.observe(
            observation, F.array_join(F.collect_list("task"), " ").alias("tasks")
        )

    observation = Observation()
    original_join = type(events_df).join
    monkeypatch.setattr(type(events_df), "join", spy_join)
    output_partition_ids = (
        table.read(matching=session.range(9998))
        .select(F.spark_partition_id())
        .toArrow()[0]
    )
    assert len(output_partition_ids) == 150_000
    for partition_ids in (
        observation.get["tasks"].split(),
        output_partition_ids.to_pylist(),
    ):
        rows_per_partition = Counter(partition_ids).values()
        assert max(rows_per_partition) <= 2 * median(rows_per_partition)
