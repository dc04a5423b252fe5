"""Tests that a consumer scans only the part of its log that each step needs."""

import pytest

from shelfwise.streaming.consumers import SnapshotConsumer
from tests import brute_force
from tests.compare import get_physical_plan
from tests.test_streaming import Inbox, read_snapshot_product_ids, make_valid_messages

MESSAGE_COUNT = 30_000


@pytest.fixture
def session(spark):
    """Return a session with AQE disabled and one shuffle partition, so each batch is logged to one file."""
    non_adaptive_session = spark.newSession()
    non_adaptive_session.conf.set("spark.sql.adaptive.enabled", False)
    non_adaptive_session.conf.set("spark.sql.shuffle.partitions", 1)
    return non_adaptive_session


@pytest.fixture
def scans(session, monkeypatch):
    """Record the number of rows read by each scan of every collected DataFrame."""
    dataframe_class = type(session.range(0))
    row_counts = []
    original_collect = dataframe_class.collect

    def collect_with_metrics(df):
        rows = original_collect(df)
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        row_counts.extend(
            leaves.apply(i).metrics().apply("numOutputRows").value()
            for i in range(leaves.size())
        )
        return rows

    monkeypatch.setattr(dataframe_class, "collect", collect_with_metrics)
    return row_counts


def make_consumer(session, base_dir, *deliveries):
    inbox = Inbox(session, base_dir / "inbox")
    inbox.deliver(*deliveries)
    return SnapshotConsumer(session, inbox.topic, base_dir / "job")


def test_reading_first_third_or_single_message_avoids_full_scan(
    session, tmp_path, scans
):
    deliveries = (
        make_valid_messages(*range(start, MESSAGE_COUNT + 1, 2)) for start in (2, 1)
    )
    ranking = make_consumer(session, tmp_path, *deliveries).run().ranking()
    first_third = (
        ranking.first(MESSAGE_COUNT // 3, "record_no")
        .select("record_no", "product_id")
        .collect()
    )
    assert sorted(first_third) == [
        (number, f"P{number}") for number in range(1, MESSAGE_COUNT // 3 + 1)
    ]
    assert scans[-1] < MESSAGE_COUNT / 2
    assert ranking.rows_at([20_000], ["product_id"])[20_000].product_id == "P20000"
    assert scans[-1] < MESSAGE_COUNT / 10


def test_message_lookup_with_offset_gaps_avoids_full_scan(session, tmp_path, scans):
    offsets = [offset for offset in range(MESSAGE_COUNT) if offset % 9]
    ranking = (
        make_consumer(session, tmp_path, make_valid_messages(*offsets)).run().ranking()
    )
    assert (
        ranking.rows_at([20_000], ["product_id"])[20_000].product_id
        == f"P{offsets[19_999]}"
    )
    assert scans[-1] < MESSAGE_COUNT / 5


@pytest.mark.parametrize(
    ("late", "readings"), [(range(1, 30), 1), ([4, 5], 2)], ids=["many", "few"]
)
def test_only_small_late_batches_are_scanned_twice(session, tmp_path, late, readings):
    on_time = range(0, 40, 2)
    consumer = make_consumer(
        session, tmp_path, make_valid_messages(*on_time), make_valid_messages(*late)
    )
    plans = []
    original_store = consumer._store
    consumer._store = lambda df, *args, **kwargs: plans.append(
        get_physical_plan(df)
    ) or original_store(df, *args, **kwargs)
    assert read_snapshot_product_ids(
        consumer.run()
    ) == brute_force.build_cumulative_snapshots(
        [f"P{n}" for n in sorted({*on_time, *late})]
    )
    assert plans[-1].count("FileScan") == 1 + readings


def test_duplicate_empty_and_null_key_late_messages_are_counted_once(session, tmp_path):
    # The malformed payloads are synthetic.
    payloads = {1: None, 2: b"", 3: b"{}", 4: b'{"product_id": null}'}
    edge_cases = [
        make_valid_messages(n)[0] | {"msg_key": None, "msg_value": value}
        for n, value in payloads.items()
    ]
    consumer = make_consumer(
        session,
        tmp_path,
        make_valid_messages(5) + edge_cases[:1],
        [],
        2 * edge_cases + make_valid_messages(5),
    ).run()
    assert read_snapshot_product_ids(
        consumer
    ) == brute_force.build_cumulative_snapshots([None, None, "P5"])
    assert sorted(consumer.quarantine().select("msg_offset", "reason").collect()) == [
        (1, "empty"),
        (2, "empty"),
    ]
