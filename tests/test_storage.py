"""Tests for versioned outputs, the shared scratch directory, lookups and the Kafka adapter."""

import json
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shelfwise.operators import lookup
from shelfwise.operators.lookup import Lookup
from shelfwise.sources import storage
from shelfwise.sources.storage import (
    Location,
    VersionedFolder,
    publish_table,
    read_published,
    new_scratch_path,
)
from shelfwise.sources.topics import FolderTopic, open_topic
from tests.awkward_tables import START_TIME
from tests.compare import get_physical_plan


def test_publishing_replaces_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    previous_df = publish_table(spark.range(3), tmp_path)
    publish_table(spark.range(5), tmp_path)
    assert (read_published(spark, tmp_path).count(), previous_df.count()) == (5, 3)
    assert (tmp_path / "notes.txt").exists()


def test_uncommitted_version_is_never_read_or_reused(spark, tmp_path):
    publish_table(spark.range(3), tmp_path)
    with pytest.raises(OSError), VersionedFolder(spark, tmp_path).publish() as version:
        spark.range(4).write.parquet(version.path("table"))
        raise OSError("stopped before publishing")
    assert read_published(spark, tmp_path).count() == 3
    publish_table(spark.range(5), tmp_path)
    assert [
        version.number for version in VersionedFolder(spark, tmp_path).history()
    ] == [3, 1]


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, tmp_path) / "state.json"
    location.write_json({"sign": "₹"})
    with pytest.raises(FileExistsError):
        location.write_json({})
    assert location.read_json() == {"sign": "₹"}


def test_scratch_paths_are_unique_and_under_configured_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "shelfwise.test.shared")
    session = spark.newSession()
    session.conf.set("shelfwise.test.shared", str(tmp_path))
    first_path = new_scratch_path(session, "scores")
    second_path = new_scratch_path(session, "scores")
    assert first_path != second_path and first_path.startswith(f"{tmp_path}/scores-")


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "shelfwise.test.unset")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="every executor"):
        new_scratch_path(spark, "scores")


@pytest.mark.parametrize(
    ("limits", "joins"),
    [
        ([], []),
        (["CONSTANT_ROWS"], ["BroadcastHashJoin"]),
        (["BROADCAST_ROWS"], ["SortMergeJoin"]),
        (["BROADCAST_BYTES"], ["SortMergeJoin"]),
    ],
)
def test_lookup_is_broadcast_only_within_size_limits(spark, monkeypatch, limits, joins):
    for limit in limits:
        monkeypatch.setattr(lookup, limit, 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.createDataFrame([("a",), ("a",), (None,), ("dropped",)], "key string")
    count_lookup = Lookup(
        df.filter(~F.col("key").eqNullSafe("dropped")).groupBy("key").count(), ["key"]
    )
    assert re.findall(r"\w+Join", get_physical_plan(count_lookup.attach(df))) == joins
    assert sorted(map(tuple, count_lookup.attach(df).collect()), key=str) == [
        ("a", 2),
        ("a", 2),
        (None, 1),
    ]
    assert count_lookup.attach(df, only="count = 1").collect() == [(None, 1)]


@pytest.mark.parametrize("broadcast_rows", [10, 1_000])
def test_large_lookup_is_computed_once(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = spark.range(100, numPartitions=2)
    doubled_lookup = Lookup(
        df.mapInArrow(count_rows, df.schema).selectExpr("id", "2 * id AS twice"),
        ["id"],
        may_be_large=True,
    )
    assert [
        doubled_lookup.attach(df, predicate).count()
        for predicate in (None, "twice < 100", "twice < 4")
    ] == [100, 50, 2]
    assert (rows_computed.value, doubled_lookup.is_small) == (100, broadcast_rows > 100)


def test_skewed_join_key_is_not_shuffled_to_one_partition(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key"
    )
    joined_df = Lookup(df.groupBy("key").count(), ["key"], size_column="count").attach(
        df
    )
    assert dict(joined_df.groupBy("count").agg(F.count("*")).collect()) == {
        1: 40_000,
        20_000: 20_000,
    }
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 6_000
    )


def test_open_topic_parses_folder_paths_and_kafka_urls(spark, tmp_path):
    assert isinstance(open_topic(spark, tmp_path), FolderTopic)
    # The broker hostname is a placeholder; no connection is made.
    topic = open_topic(
        spark,
        "kafka://broker.invalid:9092/listings?partitions=3&maxOffsetsPerTrigger=50",
    )
    assert topic.options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "50",
    }
    assert topic.source_options("latest") == topic.options | {
        "subscribe": "listings",
        "startingOffsets": "latest",
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    assert json.loads(topic.starting_offsets(7)) == {
        "listings": {"0": 3, "1": 2, "2": 2}
    }


def test_kafka_records_map_to_messages_and_back(spark):
    topic = open_topic(spark, "kafka://broker.invalid:9092/listings?partitions=2")
    schema = (
        "partition int, offset bigint, key binary, value binary, timestamp timestamp"
    )
    records_df = spark.createDataFrame(
        [(0, 5, b"P1", b"{}", START_TIME), (1, 5, None, None, START_TIME)], schema
    )
    messages_df = topic.from_records(records_df)
    assert [row[:3] for row in messages_df.collect()] == [
        (10, "P1", b"{}"),
        (11, None, None),
    ]
    assert topic.to_records(messages_df, ["msg_offset"]).first() == (
        "P1",
        b"{}",
        [("msg_offset", b"10")],
    )
    with pytest.raises(SparkRuntimeException, match="more than 2 partitions"):
        topic.from_records(
            records_df.withColumn("partition", F.col("partition") + 1)
        ).collect()
