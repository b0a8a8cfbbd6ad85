"""Tests for caching, snapshots and concurrent Spark actions."""

from __future__ import annotations

import os
import subprocess
import sys
from threading import Barrier

import pytest

from tests.comparison import assert_same_rows, get_physical_plan
from trailerlake.execution import cached, run_concurrently, snapshot
from trailerlake.session import shared_folder


def test_actions_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def wait_at_barrier(name: str) -> str:
        barrier.wait()
        return name

    assert run_concurrently(
        spark, lambda: wait_at_barrier("first"), lambda: wait_at_barrier("second")
    ) == ["first", "second"]
    assert run_concurrently(spark) == []


def test_exception_is_raised_only_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_actions_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("purpose", "nightly")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty("purpose")) == [
            "nightly"
        ]
    finally:
        sc.setLocalProperty("purpose", None)


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(OSError), cached(df):
        assert df.storageLevel.useMemory
        raise OSError("no space")
    assert not df.storageLevel.useMemory


def test_snapshot_uses_shared_folder_and_is_broadcast_only_below_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    facts_df = session.range(10**9)
    lookup_df = session.range(10, numPartitions=1)
    small_snapshot_df = snapshot(lookup_df)
    large_snapshot_df = snapshot(session.range(100_000))

    assert_same_rows(small_snapshot_df, lookup_df)
    assert all(
        shared_folder(session).split(":")[-1] in file
        for file in small_snapshot_df.inputFiles()
    )
    assert "Broadcast" in get_physical_plan(facts_df.join(small_snapshot_df, "id"))
    assert "Broadcast" not in get_physical_plan(facts_df.join(large_snapshot_df, "id"))


def test_unconfigured_local_session_gets_default_shared_folder(tmp_path, pytestconfig):
    script = """
from trailerlake.execution import materialize, snapshot
from trailerlake.session import CHECKPOINT_SETTING, build_session, shared_folder

spark = build_session(master="local[1]")
assert spark.conf.get(CHECKPOINT_SETTING, None) is None
assert shared_folder(spark) == shared_folder(spark.newSession())
assert materialize(snapshot(spark.range(3))).count() == 3
"""
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path)}
    command = [sys.executable, "-c", script]
    subprocess.run(command, env=env, cwd=pytestconfig.rootpath, check=True, timeout=300)
