"""The amount of data per consumer task stays bounded as the topic grows."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import ranking
from shelfwise.sources.topics import FolderTopic
from shelfwise.streaming.batches import CountBatcher, CountOrClockBatcher
from shelfwise.streaming.consumers import BoundedConsumer, SnapshotConsumer
from tests.awkward_tables import START_TIME, write_table

TEXT_BYTES = 1_000
MESSAGES_PER_RANGE = 20


def make_large_message_topic(spark, folder, offsets):
    # The product names are synthetic padding to increase the message size.
    payloads = {
        n: json.dumps(
            {"product_id": f"P{n}", "product_name": "x" * TEXT_BYTES}
        ).encode()
        for n in offsets
    }
    rows = [
        {
            "msg_offset": n,
            "msg_key": f"P{n}",
            "msg_time": START_TIME,
            "msg_value": payloads[n],
        }
        for n in offsets
    ]
    write_table("topic_messages", rows, folder / "topic.parquet")
    return FolderTopic(spark, folder / "topic.parquet")


def read_snapshot_files(consumer):
    """Yield the snapshot name, writer task ID and (record_no, product_id) pairs for each CSV file."""
    for name, folder in consumer.snapshots.folders().items():
        for path in sorted(Path(folder.path).glob("*.csv")):
            records = csv.DictReader(path.read_text().splitlines())
            yield name, path.name.split("-")[1], [
                (int(row["record_no"]), row["product_id"]) for row in records
            ]


def assert_snapshots(files, offsets, expected_sizes):
    expected = [
        (record_no, f"P{offset}") for record_no, offset in enumerate(offsets, start=1)
    ]
    for snapshot, size in expected_sizes.items():
        assert (
            sorted(
                record
                for name, _, records in files
                if name == snapshot
                for record in records
            )
            == expected[:size]
        )
    assert all(records == sorted(records) for _, _, records in files)


@pytest.fixture
def short_ranges(monkeypatch):
    monkeypatch.setattr(
        ranking, "TARGET_RANGE_BYTES", MESSAGES_PER_RANGE * TEXT_BYTES, raising=False
    )


def test_snapshots_of_large_messages_are_written_in_bounded_ranges(
    spark, tmp_path, short_ranges
):
    offsets = range(0, 400, 2)
    consumer = BoundedConsumer(
        spark, make_large_message_topic(spark, tmp_path, offsets), tmp_path / "job", 150
    ).run()
    files = list(read_snapshot_files(consumer))
    assert consumer.reached == {"small": 98, "medium": 198, "full": 298}
    assert_snapshots(files, offsets, {"small": 50, "medium": 100, "full": 150})
    assert max(len(records) for _, _, records in files) <= MESSAGES_PER_RANGE


@pytest.mark.parametrize(
    ("job_type", "settings"),
    [(CountBatcher, [150]), (CountOrClockBatcher, [3_600, 150])],
)
def test_batches_of_large_messages_are_split_into_bounded_ranges(
    spark, tmp_path, short_ranges, job_type, settings
):
    job = job_type(
        spark,
        make_large_message_topic(spark, tmp_path, range(200)),
        tmp_path / "job",
        *settings,
    ).run()
    batches_df = job.batches().select(
        "batch_no", "row_count", "first_offset", "last_offset"
    )
    assert sorted(batches_df.collect()) == [(1, 150, 0, 149), (2, 50, 150, 199)]
    rows_per_file_df = (
        job.table().select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert (
        max(row_count for _, row_count in rows_per_file_df.collect())
        <= MESSAGES_PER_RANGE
    )


def test_no_task_writes_duplicate_messages_when_offsets_are_contiguous(spark, tmp_path):
    offsets = range(5, 95)
    consumer = SnapshotConsumer(
        spark,
        make_large_message_topic(spark, tmp_path, offsets[::-1]),
        tmp_path / "job",
    ).run()
    files = list(read_snapshot_files(consumer))
    assert_snapshots(files, offsets, {"small": 30, "medium": 60, "full": 90})
    task_records = [
        (task_id, record) for _, task_id, records in files for record in records
    ]
    assert len(set(task_records)) == len(task_records)


def test_large_batch_uses_more_tasks_than_configured_shuffle_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    topic = make_large_message_topic(session, tmp_path, [*range(1_000), *range(100)])
    consumer = SnapshotConsumer(session, topic, tmp_path / "job").run()
    rows_per_file_df = (
        consumer.logged()
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    row_counts = [row_count for _, row_count in rows_per_file_df.collect()]
    assert sum(row_counts) == 1_000 and max(row_counts) < 200
    assert (
        session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )
