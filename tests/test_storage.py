"""Tests for tables, merges, shared storage and Kafka topics."""

from __future__ import annotations

import json
import uuid
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from tests.comparison import collect_rows, values
from tests.faults import stopped_before_commit
from trailerlake.session import shared_folder
from trailerlake.sources import merges, tables, topics
from trailerlake.sources.tables import Store


@pytest.fixture
def rows(spark):
    return lambda values_sql: spark.sql(f"VALUES {values_sql} AS t(part, key, arrival)")


def read_contents(table):
    return values(table.read(), "part", "key", "arrival")


def test_interrupted_write_preserves_previous_version(store, rows):
    table = store.versioned("state", "part")
    table.replace(rows("('a', 1, 1), ('b', 2, 1)"))
    with stopped_before_commit("state"):
        table.replace(rows("('a', 9, 9)"))
    assert read_contents(table) == [("a", 1, 1), ("b", 2, 1)]


def test_partition_overwrite_does_not_lose_concurrent_appends(store, rows):
    table = store.versioned("state", "part")
    concurrent_writer = Store(store.spark, store.root).versioned("state", "part")
    table.append(rows("('a', 1, 1), ('b', 2, 1)"))
    updated_df = table.read().selectExpr("part", "key", "9 AS arrival")
    concurrent_writer.append(rows("('a', 3, 2)"))

    with pytest.raises(tables.ConcurrentWriteError):
        table.replace_partitions(updated_df, ["a", "b"])
    table.replace_partitions(updated_df.filter("part = 'b'"), ["b"])
    assert read_contents(table) == [("a", 1, 1), ("a", 3, 2), ("b", 2, 9)]


def test_null_and_special_character_partitions_can_be_read_and_cleared(store, rows):
    table = store.versioned("state", "part")
    table.replace(
        rows("('+05:30', 1, 1), ('a=b/[c]*%', 2, 1), (NULL, 3, 1), ('z', 4, 1)")
    )
    assert table.partitions() == {"+05:30", "a=b/[c]*%", "", "z"}
    assert values(table.read(["a=b/[c]*%", ""]), "key") == [2, 3]
    table.replace_partitions(rows("('z', 5, 1)"), ["z", "+05:30", ""])
    assert values(table.read(), "key") == [2, 5]


def test_cleanup_removes_only_files_written_by_current_run(store, rows):
    store.versioned("state").replace(rows("('a', 0, 0)"))
    folder = Path(store.root, "state")
    (folder / "notes.txt").write_text("not the table's")
    existing_files = set(folder.rglob("*"))

    reopened_table = Store(store.spark, store.root).versioned("state")
    for key in range(1, 5):
        reopened_table.replace(rows(f"('a', {key}, 0)"))
    assert existing_files <= set(folder.rglob("*"))
    assert (
        len(list(folder.glob("write_id=*")))
        == len(list(folder.glob("_versions/*.json")))
        == 3
    )
    assert len(reopened_table.unused_folders()) == 2


def test_compaction_rewrites_only_fragmented_partitions(store, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_APPENDS", 2)
    table = store.versioned("log", "part")
    for key, part in enumerate("aaab"):
        table.append(rows(f"('{part}', {key}, 0)"))
    rows_before = read_contents(table)
    partition_b_files = table.read(["b"]).inputFiles()
    store.compact()
    assert read_contents(table) == rows_before
    assert len(table.read(["a"]).inputFiles()) == 1
    assert table.read(["b"]).inputFiles() == partition_b_files


@pytest.mark.parametrize("kind", ["versioned", "partitioned"])
def test_append_new_keys_is_idempotent(store, rows, kind):
    table = getattr(store, kind)("log", "part")
    for batch in ("('a', 1, 1)", "('a', 1, 2), ('b', 2, 2)", "('b', 2, 3)"):
        merges.append_new_keys(table, rows(batch), ["key"])
    assert read_contents(table) == [("a", 1, 1), ("b", 2, 2)]


def test_upsert_earliest_rewrites_only_partitions_with_superseded_rows(store, rows):
    table = store.versioned("log", "part")
    merges.upsert_earliest(
        table, rows("('a', 1, 5), ('a', 2, 5), ('b', 3, 5)"), ["key"], "arrival"
    )
    partition_b_files = set(table.read(["b"]).inputFiles())
    merges.upsert_earliest(
        table, rows("('a', 1, 4), ('b', 3, 6), ('b', 4, 6)"), ["key"], "arrival"
    )
    assert read_contents(table) == [("a", 1, 4), ("a", 2, 5), ("b", 3, 5), ("b", 4, 6)]
    assert partition_b_files < set(table.read(["b"]).inputFiles())


def test_restate_deletes_rows_without_replacement(store, rows):
    table = store.versioned("state", "part")
    table.replace(rows("('a', 1, 1), ('a', 2, 1), ('b', 3, 1)"))
    merges.restate(
        table, rows("('a', 1, 2)"), rows("('a', 1, 0), ('b', 3, 0)").drop("arrival")
    )
    assert read_contents(table) == [("a", 1, 2), ("a", 2, 1)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = "hdfs:///shared/"
    assert shared_folder(session) == "hdfs:///shared"
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_converts_kafka_records_to_frames_and_back(spark):
    records_df = spark.sql(
        """VALUES (7L, 2, binary('{"Payload": "01FD"}')), (8L, 0, X'FF')
        AS t(offset, partition, value)"""
    ).selectExpr("*", "current_timestamp() AS timestamp")
    frames_df = topics.as_frames(topics.as_messages(records_df))
    assert values(frames_df, "frame_id", "payload") == [
        (70_002, "01FD"),
        (80_000, None),
    ]

    (record,) = collect_rows(
        topics.as_records(frames_df.filter("payload IS NOT NULL"), "frame_id")
    )
    assert record["key"] == "70002"
    assert json.loads(record["value"]) == {"frame_id": 70_002, "payload": "01FD"}
    with pytest.raises(Exception, match="topic partitions"):
        topics.as_messages(
            records_df.withColumn("partition", records_df.partition + 9998)
        ).collect()


def test_starting_offsets_default_to_latest_for_messages_and_earliest_for_frames(
    spark, monkeypatch
):
    load_calls = []

    def fake_load(reader, subscribe, startingOffsets):
        load_calls.append((subscribe, startingOffsets))
        return spark.sql(
            "VALUES (0L, 0, now(), X'') AS t(offset, partition, timestamp, value)"
        )

    monkeypatch.setattr(type(spark.readStream), "load", fake_load)
    kafka = topics.Kafka(spark, "broker.invalid:9092")
    kafka.messages("live")
    kafka.messages("live", start='{"live": {"0": 7}}')
    kafka.frames("binary")
    assert load_calls == [
        ("live", "latest"),
        ("live", '{"live": {"0": 7}}'),
        ("binary", "earliest"),
    ]
