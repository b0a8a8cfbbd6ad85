"""Tests for the generic operators, checked against naive implementations that would not scale."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, nullifzero

from tests.comparison import assert_same_rows, values
from trailerlake.operators.hierarchy import find_ancestors, compute_subtree_sums
from trailerlake.operators.intervals import join_ranges, tag_with_interval
from trailerlake.operators.parsing import parse_json_column
from trailerlake.operators.ranking import filter_top_ranks
from trailerlake.operators.running import add_row_number, add_running_max
from trailerlake.operators.sliding import split_into_overlapping_blocks


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with over half its rows on one key, and duplicate and null values."""
    return spark.range(600).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 7) AS key",
        "nullif(pmod(hash(id), 9), 0) AS value",
    )


def test_filter_top_ranks_keeps_ties_and_null_keys(skewed):
    df = skewed.withColumn("key", nullifzero("key"))
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    expected_df = df.withColumn("rank", rank).filter("rank <= 41")
    assert_same_rows(filter_top_ranks(df, ["key"], "value", 41), expected_df)


def test_row_numbers_continue_across_blocks_of_skewed_key(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    assert_same_rows(
        add_row_number(skewed, ["key"], ["value", "id"], "place"),
        skewed.withColumn("place", row_number),
    )


def test_running_max_respects_ordering_and_ignores_nulls(skewed):
    df = skewed.withColumn("value", expr("value * 20 - id"))
    running_max = F.max("value").over(Window.partitionBy("key").orderBy(desc("id")))
    assert_same_rows(
        add_running_max(df, ["key"], [desc("id")], "value", "peak"),
        df.withColumn("peak", running_max),
    )


@pytest.mark.parametrize(("size", "per_block"), [(5, 7), (9, 2), (1, 4)])
def test_each_window_ends_in_exactly_one_block_containing_all_its_rows(
    spark, size, per_block
):
    blocks_df = split_into_overlapping_blocks(spark.range(1, 31), "id", size, per_block)
    block_members = set(values(blocks_df, "id", "block"))
    window_ends = values(blocks_df.filter("ends_window"), "id", "block")
    assert [end for end, _ in window_ends] == list(range(size, 31))
    assert all(
        (end - offset, block) in block_members
        for end, block in window_ends
        for offset in range(size)
    )


def test_interval_bounds_are_inclusive(spark):
    points_df = spark.range(8).selectExpr("1 AS key", "id AS at")
    intervals_df = spark.sql(
        "VALUES (1, 1L, 3L), (1, 4L, 4L), (2, 0L, 9L) AS t(key, first, last)"
    )
    tagged_df = tag_with_interval(
        points_df, intervals_df, ["key"], "at", "first", "last"
    )
    assert values(tagged_df, "at", "first") == list(
        enumerate([None, 1, 1, 1, 4, None, None, None])
    )


def test_range_join_matches_naive_join(spark):
    timestamp_sql = "timestamp'2024-03-01' + make_dt_interval(0, int(pmod(hash(id, {}), 20) * 6))".format
    points_df = spark.range(200).selectExpr(
        "id",
        "id % 3 AS key",
        f"IF(id = 0, timestamp'1900-01-01', {timestamp_sql(1)}) AS at",
    )
    ranges_df = spark.range(30).selectExpr(
        "id AS range_id",
        "id % 3 AS key",
        f"IF(id = 0, timestamp'1800-01-01', {timestamp_sql(2)}) AS after",
        f"IF(id = 1, timestamp'9999-01-01', {timestamp_sql(3)}) AS until",
    )
    expected_df = points_df.join(ranges_df, "key").filter("at > after AND at <= until")
    assert_same_rows(
        join_ranges(points_df, ranges_df, ["key"], "at", "after", "until"), expected_df
    )


def test_ancestors_and_subtree_sums_on_deep_chain_and_cyclic_graph(spark):
    rng = random.Random(3)
    parents = {node: node + 1 for node in range(70)}
    parents |= {node: rng.choice([None, *range(100, 145)]) for node in range(100, 140)}
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [(node, ancestor, depth) for depth, ancestor in enumerate(path)]

    nodes_df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    assert values(
        find_ancestors(nodes_df, "id", "parent"), "node", "ancestor", "depth"
    ) == sorted(expected)
    subset_df = find_ancestors(
        nodes_df, "id", "parent", starts=nodes_df.filter("id % 10 = 0")
    )
    assert values(subset_df, *subset_df.columns) == sorted(
        row for row in expected if row[0] % 10 == 0
    )

    sums_df = compute_subtree_sums(
        nodes_df.withColumn("own", col("id") + 1), "id", "parent", ["own"]
    )
    assert values(sums_df, "id", "own") == [
        (root, sum(node + 1 for node, ancestor, _ in expected if ancestor == root))
        for root in parents
    ]


def test_subtree_sums_scale_to_deep_chain_without_transitive_closure(spark):
    chain_df = spark.range(20_000).selectExpr("id", "id + 1 AS parent", "1L AS size")
    sums_df = compute_subtree_sums(chain_df, "id", "parent", ["size"])
    assert values(sums_df, "id", "size") == [(node, node + 1) for node in range(20_000)]


def test_parses_only_well_formed_json_objects(spark):
    valid_json = [
        '{"a":1}',
        ' { "b" : [{}], "a" : 1 } ',
        '{"a":0,"a":1}',
        '{"n":"no number","a":1}',
    ]
    # Synthetic inputs that are deliberately not a single valid JSON object.
    invalid_json = [
        None,
        "",
        "null",
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1',
        '{"a":1,}',
        '{"a":1,"b":[}',
    ]
    invalid_json += [
        '{"a":1}' + suffix
        for suffix in (" x", "}", "]", "]}", ",", ',{"a":1}', ',"b":2')
    ]
    raw_df = spark.createDataFrame(
        [(text,) for text in valid_json + invalid_json], "text string"
    )
    parsed_df = parse_json_column(raw_df, "text", "a int, n int", "parsed").filter(
        "parsed IS NOT NULL"
    )
    assert values(parsed_df.select("text", "parsed.a"), "text", "a") == [
        (t, 1) for t in sorted(valid_json)
    ]
