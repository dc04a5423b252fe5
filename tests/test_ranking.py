"""Tests for exact row numbering and cumulative snapshots built from thirds."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import ranking as ranking_module
from shelfwise.operators import thirds
from shelfwise.operators.ranking import (
    RangePartitioner,
    RowNumberer,
    with_running_total,
)
from shelfwise.schema import SNAPSHOT_NAMES
from shelfwise.sources.storage import publish_table


@pytest.mark.parametrize(
    ("total", "sizes"),
    [
        (0, [0, 0, 0]),
        (1, [1, 1, 1]),
        (2, [1, 2, 2]),
        (4, [2, 4, 4]),
        (1465, [489, 978, 1465]),
    ],
)
def test_builds_cumulative_snapshots_from_stored_thirds(spark, tmp_path, total, sizes):
    df = spark.range(total).select((-7 * F.col("id")).alias("row_no"))
    stored_df = publish_table(thirds.split_in_thirds(df, "row_no"), tmp_path, ["third"])
    sorted_keys = sorted(-7 * number for number in range(total))
    for name, size in zip(SNAPSHOT_NAMES, sizes):
        assert (
            sorted(
                row.row_no
                for row in thirds.get_cumulative_snapshot(stored_df, name).collect()
            )
            == sorted_keys[:size]
        )


def test_medium_milestone_can_be_less_than_snapshot_size():
    assert (
        thirds.milestones(1465)["medium"],
        thirds.compute_snapshot_sizes(1465)["medium"],
    ) == (977, 978)


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(ranking_module, "TARGET_RANGE_ROWS", 320)


def count_rows_per_range(df, order_by):
    range_index = RangePartitioner(df, order_by, df.count()).index()
    return [
        size for _, size in df.groupBy(range_index.alias("range")).count().collect()
    ]


def test_skewed_and_extreme_keys_are_numbered_exactly_in_balanced_ranges(
    spark, small_ranges
):
    keys = [-(2**63), *range(5_000), *range(2**63 - 5_000, 2**63)]
    df = spark.createDataFrame([(key,) for key in reversed(keys)], "key bigint")
    ranking = RowNumberer(df, ["key"])
    assert dict(ranking.numbered("number", after=10).collect()) == {
        key: n for n, key in enumerate(keys, start=11)
    }
    assert (
        sorted(row.key for row in ranking.first(777, "number").collect()) == keys[:777]
    )
    rows_by_rank = ranking.rows_at([0, 1, 5_002, len(keys), len(keys) + 1], ["key"])
    assert {rank: row.key for rank, row in rows_by_rank.items()} == {
        1: keys[0],
        5_002: keys[5_001],
        len(keys): keys[-1],
    }
    assert max(count_rows_per_range(df, ["key"])) < len(keys) / 15


@pytest.mark.parametrize(
    ("keys", "scans"),
    [
        ([key for key in range(-1_000, 3_000) if key % 7], 1),
        ([*range(-(2**63), 2**63, 2**52 + 1), 2**63 - 1], 1),
        ([-(2**63), *range(2_000), *range(2**63 - 2_000, 2**63)], 2),
    ],
    ids=["gaps", "scattered", "clumped"],
)
def test_known_bounds_avoid_extra_scan_unless_keys_are_skewed(
    spark, small_ranges, keys, scans
):
    rows_read = spark.sparkContext.accumulator(0)
    df = (
        spark.sparkContext.parallelize(keys[::-1], 2)
        .map(lambda key: rows_read.add(1) or (key,))
        .toDF("key bigint")
    )
    ranking = RowNumberer(df, ["key"], len(keys), bounds=(keys[0], keys[-1]))
    assert (ranking.total, rows_read.value) == (len(keys), scans * len(keys))
    partitions = ranking.numbered("number").rdd.glom().collect()
    assert [tuple(row) for partition in partitions for row in partition] == [
        (key, n) for n, key in enumerate(keys, start=1)
    ]
    assert max(map(len, partitions)) <= 1.3 * ranking_module.TARGET_RANGE_ROWS
    ranks = [*range(1, 20), 999, len(keys)]
    assert {rank: row.key for rank, row in ranking.rows_at(ranks, ["key"]).items()} == {
        n: keys[n - 1] for n in ranks
    }


@pytest.mark.parametrize(
    "keys",
    [[], [7], [None, 4, 6], [1, 1, 3], [*range(300), *[300] * 400]],
    ids=["empty", "single", "null", "repeated", "common"],
)
def test_edge_case_keys_within_known_bounds_are_numbered_without_gaps(
    spark, small_ranges, keys
):
    df = spark.createDataFrame([(key,) for key in reversed(keys)], "key bigint")
    ranking = RowNumberer(df, ["key"], bounds=(0, 300))
    expected = dict(enumerate(keys, start=1))
    assert (
        dict(ranking.numbered("number").select("number", "key").collect()) == expected
    )
    ranks = {1, 2, 500, len(keys)} & expected.keys()
    assert {rank: row.key for rank, row in ranking.rows_at(ranks, ["key"]).items()} == {
        n: expected[n] for n in ranks
    }


def test_skewed_file_is_split_across_ranges(spark, small_ranges):
    keys = [
        (name, number)
        for name, size in [("a", 50), ("z", 9_000), ("é", 950)]
        for number in range(size)
    ]
    df = spark.createDataFrame(keys[::-1], "file_name string, record_no bigint")
    numbered_rows = RowNumberer(df, df.columns).numbered("number").collect()
    assert [tuple(row) for row in numbered_rows] == [
        (*key, number) for number, key in enumerate(keys, start=1)
    ]
    assert max(count_rows_per_range(df, df.columns)) < len(keys) / 15


@pytest.mark.parametrize("range_count", [1, 2, 3, 8, 9])
def test_ranges_are_ordered_and_non_empty(spark, monkeypatch, range_count):
    monkeypatch.setattr(ranking_module, "TARGET_RANGE_ROWS", 3)
    df = spark.range(3 * range_count)
    range_index_df = df.select(RangePartitioner(df, ["id"], 3 * range_count).index())
    assert [row[0] for row in range_index_df.collect()] == [
        max(value - 1, 0) // 3 for value in range(3 * range_count)
    ]


def test_running_total_accumulates_across_ranges(spark, small_ranges):
    totals_df = with_running_total(
        spark.range(2_000).repartition(3), "id", -F.col("id"), "total"
    )
    assert dict(totals_df.collect()) == {
        number: sum(range(number, 2_000)) for number in range(2_000)
    }
