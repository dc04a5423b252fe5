"""Tests that hourly batching shuffles each message once, into balanced tasks."""

import json
from collections import Counter
from datetime import UTC, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import hourly
from shelfwise.streaming.batches import HourlyBatcher
from shelfwise.streaming.topic_job import DeduplicatingJob
from tests.awkward_tables import START_TIME
from tests.compare import assert_same_rows, get_physical_plan
from tests.test_streaming import Inbox

MESSAGES_PER_TASK = 100


@pytest.fixture
def batcher(spark, tmp_path, monkeypatch):
    """Return a factory that builds a job from deliveries, with about ``MESSAGES_PER_TASK`` messages per task."""
    monkeypatch.setattr(hourly, "MIN_TASK_BYTES", 1_000 * MESSAGES_PER_TASK)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{MESSAGES_PER_TASK}k"
    )

    def make_batcher(*deliveries):
        inbox = Inbox(session, tmp_path / "inbox")
        inbox.deliver(*deliveries)
        return HourlyBatcher(session, inbox.topic, tmp_path / "job")

    return make_batcher


def make_message(offset, hour):
    # The product name is synthetic padding.
    value = json.dumps({"product_id": f"P{offset}", "product_name": "x" * 800}).encode()
    return {
        "msg_offset": offset,
        "msg_time": START_TIME + timedelta(hours=hour),
        "msg_value": value,
    }


def test_deduplicates_and_partitions_by_hour_in_one_shuffle(batcher):
    job = batcher(
        [make_message(offset, offset % 20) for offset in [*range(600), *range(50)]]
    )
    assert get_physical_plan(job.rows_to_log(job.topic.read())).count("Exchange") == 1
    saved_rows = (
        job.run()
        .accepted()
        .select("msg_offset", "product_id", F.input_file_name().alias("file"))
        .collect()
    )
    assert sorted(row[:2] for row in saved_rows) == [
        (offset, f"P{offset}") for offset in range(600)
    ]
    for row in saved_rows:
        msg_time = START_TIME.astimezone(UTC) + timedelta(hours=row.msg_offset % 20)
        assert f"/msg_date={msg_time.date()}/msg_hour={msg_time.hour}/" in row.file
    assert len({row.file for row in saved_rows}) < 30


def test_skewed_hours_and_offsets_are_split_across_tasks(batcher, monkeypatch):
    shuffled_dfs, original = [], hourly._in_even_tasks
    monkeypatch.setattr(
        hourly,
        "_in_even_tasks",
        lambda *args: shuffled_dfs.append(original(*args)) or shuffled_dfs[-1],
    )
    offsets = [*range(1_000), *[7] * 500]
    job = batcher([make_message(offset, max(offset - 800, 0)) for offset in offsets])
    assert dict(
        job.rows_to_log(job.topic.read()).select("msg_offset", "deliveries").collect()
    ) == Counter(offsets)
    assert (
        max(size for _, size in shuffled_dfs[0].groupBy("_task").count().collect())
        < 1.3 * MESSAGES_PER_TASK
    )


@pytest.mark.parametrize(
    "resent",
    [[], [make_message(1, 3)]],
    ids=["equal copies", "sent again in another hour"],
)
def test_logged_rows_match_offset_deduplication_for_edge_cases(batcher, resent):
    # The malformed payloads are synthetic.
    malformed = [
        make_message(offset, 1) | {"msg_value": value}
        for offset, value in enumerate([None, b"", b"\xff", b"{}"], 2)
    ]
    edge_cases = [
        make_message(None, 2),
        make_message(-(2**63), -600_000),
        make_message(6, 2_048),
        make_message(7, 0) | {"msg_time": None},
    ]
    job = batcher(
        2 * [make_message(1, 0), *malformed, *edge_cases]
        + 50 * [make_message(8, 0)]
        + resent
    )
    batch_df = job.topic.read()
    nondeterministic_columns = ["msg_time", "msg_date", "msg_hour"] if resent else []
    expected_df = DeduplicatingJob.rows_to_log(job, batch_df)
    assert_same_rows(
        job.rows_to_log(batch_df).drop(*nondeterministic_columns),
        expected_df.drop(*nondeterministic_columns),
    )


def test_handles_empty_and_duplicate_only_batches(batcher):
    job = batcher([], 50 * [make_message(4, 0)]).run()
    assert job.batches().drop("hour_start").collect() == [(1, 1, 4, 4)]
