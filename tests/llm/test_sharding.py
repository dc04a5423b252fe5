"""Tests that the shard lookup table is balanced and stable, and assigns rows without a shuffle."""

from collections import Counter

import pytest
import xxhash

from shelfwise.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.compare import assert_same_rows, get_physical_plan, rows_of
from tests.llm import brute_force, corpus


@pytest.mark.parametrize("shards, size", [(1, 2), (7, 7), (64, TABLE_SIZE)])
def test_slots_are_balanced_across_shards(shards, size):
    slot_counts = Counter(build_lookup_table(range(shards), size))
    assert (
        len(slot_counts) == shards
        and slot_counts.total() == size
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_shard_reassigns_few_slots_among_remaining_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {20})
    assert 20 not in after
    assert (
        sum(old not in (20, new) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize("shards, size", [(0, 7), (8, 7), (4, 100), (4, 2**31 - 1)])
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), size)


def test_shard_assignment_depends_only_on_key(spark):
    docs = corpus.make_dataframe(
        spark, corpus.with_edge_case_rows(corpus.numbered(["same"] * 300))
    )
    assigned_df = assign_shards(docs, [3, 5, 8], table_size=101)
    shard_by_slot = build_lookup_table([8, 5, 3], 101)
    assert "BroadcastHashJoin" in get_physical_plan(
        assigned_df
    ) and "hashpartitioning" not in get_physical_plan(assigned_df)
    assert_same_rows(assigned_df.drop("slot", "shard"), docs.drop("slot", "shard"))
    for row in rows_of(assigned_df):
        key = row["doc_id"]
        key_hash = (
            42
            if key is None
            else xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        )
        assert (
            row["slot"] == brute_force.signed(key_hash) % 101
            and row["shard"] == shard_by_slot[row["slot"]]
        )


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    docs = corpus.make_dataframe(
        spark, corpus.with_edge_case_rows(corpus.numbered("abcdefghijklmnopqrstuvwxyz"))
    )
    assert_same_rows(write_shards(docs, str(tmp_path), 3), assign_shards(docs, 3))
    assert sorted(path.name for path in tmp_path.rglob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
