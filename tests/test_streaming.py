"""Streaming jobs produce the same results regardless of delivery order, duplicates, crashes and restarts."""

import json
import math
import os
import random
import statistics
import time
from datetime import UTC, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.clustering.given_centers import INITIAL_CENTERS
from shelfwise.operators import listings, training_rows
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.plans import loading
from shelfwise.queries import messages_sql, snapshots_sql, streams, streams_sql
from shelfwise.schema import (
    FEATURES,
    MESSAGE_FIELDS,
    REQUEST_SCHEMA,
    SOURCE_SCHEMA,
    UPLOAD_SCHEMA,
)
from shelfwise.sources.csv_files import stream_csv_files
from shelfwise.sources.models import ModelStore
from shelfwise.sources.tables import read_table, stream_parquet
from shelfwise.sources.topics import LATEST, FolderTopic, InSourceOrder, KafkaTopic
from shelfwise.streaming.batches import CountBatcher, CountOrClockBatcher, HourlyBatcher
from shelfwise.streaming.consumers import (
    BoundedConsumer,
    MilestoneError,
    MilestoneTrainer,
    SnapshotConsumer,
)
from shelfwise.streaming.job import ChangedSettingsError
from shelfwise.streaming.monitoring import (
    DailySegmentCounts,
    ProgressLog,
    RunningScaler,
    RunReport,
)
from shelfwise.streaming.scoring import start_response_stream, read_responses
from shelfwise.streaming.upserts import LatestListings, UploadIngest
from tests import brute_force
from tests.awkward_tables import START_TIME, csv_text, write_table
from tests.brute_force import group_by, to_feature_matrix, nearest, scores
from tests.compare import (
    assert_same_rows,
    query_duckdb,
    get_physical_plan,
    rows_of,
    table,
)


def backdate(path, days, offset_seconds=0):
    mtime = (START_TIME - timedelta(days=days)).timestamp() + offset_seconds
    os.utime(path, (mtime, mtime))


class Inbox:
    """An input directory that receives one Parquet file per delivery, each read as one micro-batch."""

    def __init__(self, spark, folder, table_name="topic_messages"):
        folder.mkdir()
        self.folder = folder
        self.table_name = table_name
        self.deliveries = 0
        self.topic = FolderTopic(spark, folder, files_per_batch=1)

    def deliver(self, *deliveries, days_old=0):
        for rows in deliveries:
            self.deliveries += 1
            staging_path = self.folder / ".draft"
            write_table(self.table_name, rows, staging_path)
            backdate(staging_path, days_old, self.deliveries)
            staging_path.rename(self.folder / f"{self.deliveries}.parquet")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


def make_valid_messages(*offsets):
    return [
        {
            "msg_offset": n,
            "msg_key": f"P{n}",
            "msg_time": START_TIME,
            "msg_value": f'{{"product_id": "P{n}"}}'.encode(),
        }
        for n in offsets
    ]


def crash_after(job, method_name):
    """Run the job and inject a failure right after the first call to the named method."""
    original = getattr(job, method_name)

    def call_then_fail(*args):
        original(*args)
        raise OSError("the machine is gone")

    setattr(job, method_name, call_then_fail)
    with pytest.raises(StreamingQueryException, match="the machine is gone"):
        job.run()


def run_with_restarts(make_job, inbox, deliveries):
    """Deliver input in stages, restarting after a clean stop, a pre-commit crash and a post-commit crash."""
    first, second, *rest = deliveries
    inbox.deliver(first)
    make_job().run()
    inbox.deliver(second)
    crash_after(make_job(), "process")
    crash_after(make_job(), "after_batch")
    inbox.deliver(*rest)
    return make_job().run()


def make_out_of_order_deliveries(data_dir):
    """Split the topic into mostly ordered deliveries with late-arriving offsets, duplicates and an empty file."""
    messages = sorted(
        table(data_dir, "topic_messages"), key=lambda message: message["msg_offset"]
    )
    late = [message for message in messages if message["msg_offset"] % 11 == 0]
    on_time = [message for message in messages if message["msg_offset"] % 11]
    split_index = 2 * len(on_time) // 3
    return [on_time[:split_index], on_time[split_index - 5 :], [], late + messages[:3]]


@pytest.fixture
def rough_run(spark, awkward_dir, inbox, tmp_path):
    """Return a function that runs a job on the edge-case topic with out-of-order delivery and crashes."""

    def run(job_type, *settings):
        deliveries = make_out_of_order_deliveries(awkward_dir)
        return run_with_restarts(
            lambda: job_type(spark, inbox.topic, tmp_path / "job", *settings),
            inbox,
            deliveries,
        )

    return run


def typed_snapshots(consumer):
    raw_df = consumer.snapshots.read().select(
        "snapshot_name", "record_no", "product_id", "product_name", *FEATURES
    )
    return training_rows.cast_features(raw_df)


@pytest.mark.parametrize(
    ("job_type", "settings", "result", "statement"),
    [
        (SnapshotConsumer, [], typed_snapshots, streams_sql.CONSUMED_SNAPSHOTS),
        (ProgressLog, [], ProgressLog.progress, streams_sql.PROGRESS_LOG),
        (
            CountBatcher,
            [7],
            CountBatcher.batches,
            streams_sql.COUNT_BATCHES.replace("/ 1000", "/ 7"),
        ),
        (HourlyBatcher, [], HourlyBatcher.batches, streams_sql.HOURLY_BATCHES),
        (LatestListings, [], lambda job: job.table.read(), streams_sql.LATEST_LISTINGS),
        (
            DailySegmentCounts,
            [],
            DailySegmentCounts.counts,
            streams_sql.DAILY_SEGMENT_COUNTS,
        ),
        (RunningScaler, [], RunningScaler.figures, streams_sql.RUNNING_SCALER),
    ],
    ids=lambda value: value.__name__ if isinstance(value, type) else "",
)
def test_results_match_sql_after_out_of_order_delivery_and_crashes(
    rough_run, awkward_dir, job_type, settings, result, statement
):
    assert_same_rows(
        result(rough_run(job_type, *settings)), query_duckdb(awkward_dir, statement)
    )


def test_run_report_records_every_delivery_and_run(spark, awkward_dir, inbox, tmp_path):
    deliveries = make_out_of_order_deliveries(awkward_dir)
    job = run_with_restarts(
        lambda: RunReport(spark, inbox.topic, tmp_path / "job"), inbox, deliveries
    )
    (expected,) = query_duckdb(awkward_dir, streams_sql.RUN_TOTALS)
    extra = sum(map(len, deliveries)) - expected["delivered"]
    assert_same_rows(
        job.totals(),
        [
            expected
            | {name: expected[name] + extra for name in ("delivered", "redelivered")}
        ],
    )
    assert [
        row.delivered for row in job.batches().orderBy("batch_id").collect()
    ] == list(map(len, deliveries))
    assert [run["outcome"] for run in job.runs()] == [
        "completed",
        "failed",
        "failed",
        "completed",
    ]
    rejected_sql = f"{messages_sql.DECODED_TOPIC_CTE} SELECT * EXCLUDE (body) FROM judged WHERE reason IS NOT NULL"
    assert_same_rows(job.quarantine(), query_duckdb(awkward_dir, rejected_sql))


def read_decoded_topic(data_dir):
    return query_duckdb(
        data_dir, f"{messages_sql.DECODED_TOPIC_CTE} FROM decoded ORDER BY msg_offset"
    )


def expected_online_centers(data_dir):
    full_matrix = to_feature_matrix(
        query_duckdb(
            data_dir, f"{snapshots_sql.TRAINING_ROWS} WHERE snapshot_name = 'full'"
        )
    )
    complete_rows = [
        row
        for row in read_decoded_topic(data_dir)
        if all(row[name] is not None for name in FEATURES)
    ]
    rows_by_day = group_by(
        [
            row | {"day": row["msg_time"].astimezone(UTC).date()}
            for row in complete_rows
        ],
        "day",
    )
    centers = np.array(INITIAL_CENTERS)
    points_by_cluster = [[], [], []]
    for day in sorted(rows_by_day):
        points = scores(to_feature_matrix(rows_by_day[day]), like=full_matrix)
        labels, _ = nearest(points, centers)
        for cluster_id, cluster_points in enumerate(points_by_cluster):
            cluster_points.extend(points[labels == cluster_id])
            centers[cluster_id] = (
                np.mean(cluster_points, axis=0)
                if cluster_points
                else centers[cluster_id]
            )
            counts = {
                "day_count": int((labels == cluster_id).sum()),
                "total_count": len(cluster_points),
            }
            center = {
                f"center_{name}": value
                for name, value in zip(FEATURES, centers[cluster_id])
            }
            yield {"msg_date": day, "cluster_id": cluster_id} | counts | center


def test_online_centers_are_updated_daily(spark, shop_dir):
    assert_same_rows(
        streams.stream_online_centers(spark, shop_dir),
        expected_online_centers(shop_dir),
    )


def check_milestone_models(result_df, data_dir):
    messages = read_decoded_topic(data_dir)
    clusters = group_by(rows_of(result_df), "model_name")
    for step, name in enumerate(["small", "medium", "full"], start=1):
        count = math.ceil(step * len(messages) / 3)
        assert {cluster["message_count"] for cluster in clusters[name]} == {count}
        brute_force.assert_cluster_stats_match(
            clusters[name], brute_force.impute_and_filter(messages[:count])
        )


def test_models_are_trained_at_milestones(spark, shop_dir):
    check_milestone_models(
        streams.stream_train_on_milestones(spark, shop_dir), shop_dir
    )


def test_restart_neither_skips_nor_repeats_milestones(
    spark, awkward_dir, inbox, tmp_path, monkeypatch
):
    saved, save = [], ModelStore.save
    monkeypatch.setattr(
        ModelStore,
        "save",
        lambda store, name, *args: (saved.append(name), save(store, name, *args)),
    )
    accepted = read_decoded_topic(awkward_dir)
    messages = table(awkward_dir, "topic_messages")
    middle_offset = accepted[len(accepted) // 2]["msg_offset"]

    def make_job():
        return MilestoneTrainer(spark, inbox.topic, tmp_path / "job", len(accepted))

    inbox.deliver(
        [message for message in messages if message["msg_offset"] <= middle_offset]
    )
    crash_after(make_job(), "after_batch")
    assert saved == ["small"]
    inbox.deliver(
        [message for message in messages if message["msg_offset"] > middle_offset]
    )
    crash_after(make_job(), "first_undelivered")
    job = make_job().run()
    assert sorted(saved) == ["full", "medium", "small"]
    check_milestone_models(
        job.clusters().withColumnRenamed("snapshot_name", "model_name"), awkward_dir
    )


def read_snapshot_product_ids(consumer):
    rows = rows_of(consumer.snapshots.read().orderBy("record_no"))
    return {
        name: [row["product_id"] for row in group]
        for name, group in group_by(rows, "snapshot_name").items()
    }


def test_final_snapshots_replace_interim_snapshots(spark, inbox, tmp_path):
    inbox.deliver(make_valid_messages(1, 2, 3))
    job = BoundedConsumer(spark, inbox.topic, tmp_path / "job", expected_total=4)
    crash_after(job, "after_batch")
    assert read_snapshot_product_ids(job) == {
        "small": ["P1", "P2"],
        "medium": ["P1", "P2", "P3"],
    }

    inbox.deliver(make_valid_messages(4, 5))
    job = BoundedConsumer(spark, inbox.topic, tmp_path / "job", expected_total=4).run(
        follow_every=0.5
    )
    all_ids = ["P1", "P2", "P3", "P4"]
    assert read_snapshot_product_ids(job) == {
        "small": ["P1", "P2"],
        "medium": all_ids,
        "full": all_ids,
    }
    assert job.reached == {"small": 2, "medium": 3, "full": 4}
    assert job.snapshots.headers()["full"] == ["record_no", *MESSAGE_FIELDS]


def test_milestone_waits_for_lower_offsets_in_later_files(spark, inbox, tmp_path):
    inbox.deliver(
        make_valid_messages(7, 8, 9),
        make_valid_messages(4, 5, 6),
        make_valid_messages(1, 2),
    )
    job = BoundedConsumer(spark, inbox.topic, tmp_path / "job", expected_total=3).run()
    assert read_snapshot_product_ids(job) == {
        "small": ["P1"],
        "medium": ["P1", "P2"],
        "full": ["P1", "P2", "P4"],
    }


def test_snapshots_use_actual_count_when_topic_is_shorter_than_expected(
    spark, inbox, tmp_path
):
    inbox.deliver(make_valid_messages(1, 2))
    job = BoundedConsumer(spark, inbox.topic, tmp_path / "job", expected_total=6).run()
    assert job.reached == {"small": 2}
    assert read_snapshot_product_ids(job) == {
        "small": ["P1"],
        "medium": ["P1", "P2"],
        "full": ["P1", "P2"],
    }
    with pytest.raises(ChangedSettingsError, match="'expected_total': 6"):
        BoundedConsumer(spark, inbox.topic, tmp_path / "job", expected_total=7)


def test_keyboard_interrupt_flushes_snapshots_and_next_run_resumes(
    spark, inbox, tmp_path
):
    def interrupt_once_accepted():
        if job.state["accepted"]:
            raise KeyboardInterrupt
        return False

    inbox.deliver(make_valid_messages(1, 2))
    job = SnapshotConsumer(spark, inbox.topic, tmp_path / "job")
    job.run(follow_every=0.5, interrupt_when=interrupt_once_accepted)
    assert read_snapshot_product_ids(job)["full"] == ["P1", "P2"]
    # Corrupt the consumed file so that reprocessing from the start would fail.
    (inbox.folder / "1.parquet").write_bytes(b"ruined")
    backdate(inbox.folder / "1.parquet", 0, 1)
    inbox.deliver(make_valid_messages(3))
    job = SnapshotConsumer(spark, inbox.topic, tmp_path / "job").run()
    assert read_snapshot_product_ids(job) == {
        "small": ["P1"],
        "medium": ["P1", "P2"],
        "full": ["P1", "P2", "P3"],
    }
    assert [(run["outcome"], run["accepted"]) for run in job.runs()] == [
        ("interrupted", 2),
        ("completed", 3),
    ]


def test_deduplicates_within_and_across_batches_and_accepts_late_offsets(
    spark, inbox, tmp_path
):
    inbox.deliver(
        make_valid_messages(2, 5),
        make_valid_messages(5, 5, 2),
        make_valid_messages(9, 1, 5, 1),
        make_valid_messages(1, 3),
    )
    job = RunReport(spark, inbox.topic, tmp_path / "job").run()
    counts = (
        job.batches()
        .orderBy("batch_id")
        .select("delivered", "redelivered", "accepted")
        .collect()
    )
    assert counts == [(2, 0, 2), (3, 3, 0), (4, 2, 2), (2, 1, 1)]
    assert sorted(row.msg_offset for row in job.accepted().collect()) == [1, 2, 3, 5, 9]


def test_reusing_job_directory_with_different_job_type_or_settings_raises(
    spark, inbox, tmp_path
):
    inbox.deliver(make_valid_messages(1))
    CountBatcher(spark, inbox.topic, tmp_path / "job", batch_size=5).run()
    with pytest.raises(ChangedSettingsError, match="'batch_size': 5"):
        CountBatcher(spark, inbox.topic, tmp_path / "job", batch_size=6)
    with pytest.raises(ChangedSettingsError, match="CountBatcher"):
        RunReport(spark, inbox.topic, tmp_path / "job")


def test_consumer_can_start_before_topic_exists(spark, tmp_path):
    folder = tmp_path / "topic"
    started_at = time.monotonic()

    def publish_after_delay():
        if time.monotonic() > started_at + 2 and not folder.exists():
            Inbox(spark, folder).deliver(make_valid_messages(1))
        return time.monotonic() > started_at + 120

    job = BoundedConsumer(
        spark, FolderTopic(spark, folder), tmp_path / "job", expected_total=1
    )
    assert read_snapshot_product_ids(
        job.run(follow_every=0.5, interrupt_when=publish_after_delay)
    )["full"] == ["P1"]


def test_writes_no_snapshot_when_all_messages_are_rejected(spark, inbox, tmp_path):
    inbox.deliver([{"msg_offset": 1, "msg_time": START_TIME, "msg_value": b"[]"}])
    job = SnapshotConsumer(spark, inbox.topic, tmp_path / "job").run()
    assert (job.snapshots.folders(), job.quarantine().count()) == ({}, 1)


@pytest.mark.parametrize(("start", "expected"), [(LATEST, ["P3"]), (2, ["P2", "P3"])])
def test_starting_offset_persists_across_restarts(
    spark, inbox, tmp_path, start, expected
):
    inbox.deliver(make_valid_messages(1, 2))
    SnapshotConsumer(spark, inbox.topic, tmp_path / "job", start).run()
    inbox.deliver(make_valid_messages(3))
    assert (
        read_snapshot_product_ids(
            SnapshotConsumer(spark, inbox.topic, tmp_path / "job", start).run()
        )["full"]
        == expected
    )


def test_batches_close_on_count_or_on_timeout_while_stream_is_idle(
    spark, inbox, tmp_path
):
    job = CountOrClockBatcher(
        spark, inbox.topic, tmp_path / "job", interval_seconds=0.5, batch_size=3
    )
    inbox.deliver(make_valid_messages(1, 2, 3, 4))
    deadline = time.monotonic() + 120

    def deliver_more_once_idle():
        if (
            job.state["accepted"] == 4
            and not job.has_open_batch
            and inbox.deliveries == 1
        ):
            inbox.deliver(make_valid_messages(5))
        return (
            job.state["accepted"] == 5 and not job.has_open_batch
        ) or time.monotonic() > deadline

    job.run(follow_every=0.5, interrupt_when=deliver_more_once_idle)
    assert [tuple(row) for row in job.batches().orderBy("batch_no").collect()] == [
        (1, 3, 1, 3, True),
        (2, 1, 4, 4, False),
        (3, 1, 5, 5, False),
    ]


def test_open_batch_is_filled_by_later_messages(spark, inbox, tmp_path):
    inbox.deliver(make_valid_messages(1, 2), make_valid_messages(2, 3, 4, 5, 6, 7))
    job = CountOrClockBatcher(
        spark, inbox.topic, tmp_path / "job", interval_seconds=3600, batch_size=3
    ).run()
    assert [row.row_count for row in job.batches().orderBy("batch_no").collect()] == [
        3,
        3,
        1,
    ]


def test_count_or_timeout_batches_cover_entire_topic(spark, shop_dir):
    columns = (
        "* EXCLUDE (first_product_id, last_product_id), row_count = 1000 AS is_full"
    )
    expected_sql = f"SELECT {columns} FROM ({streams_sql.COUNT_BATCHES})"
    assert_same_rows(
        streams.stream_count_or_clock_batches(spark, shop_dir),
        query_duckdb(shop_dir, expected_sql),
    )


def test_ingest_keeps_latest_valid_upload_regardless_of_arrival_order(
    spark, data_dir, tmp_path
):
    files = table(data_dir, "listing_files")
    inbox = Inbox(spark, tmp_path / "inbox", "listing_files")
    upload_stream = stream_parquet(
        spark, inbox.folder, UPLOAD_SCHEMA, files_per_batch=1
    )
    deliveries = [files[2::2], files[1::2], files[:1]]
    job = run_with_restarts(
        lambda: UploadIngest(spark, upload_stream, tmp_path / "job"), inbox, deliveries
    )
    schema = f"file_id bigint, file_name string, record_no bigint, {SOURCE_SCHEMA}"
    assert_same_rows(
        job.listings(),
        listings.clean(
            create_local_dataframe(
                spark, brute_force.get_latest_upload_records(files), schema
            )
        ),
    )
    invalid_file_ids = {
        upload["file_id"]
        for upload in files
        if brute_force.parse_upload_records(upload["csv_text"]) is None
    }
    assert {
        row["file_id"] for row in rows_of(job.set_aside()) if row["record_no"] is None
    } == invalid_file_ids


@pytest.mark.parametrize("whole_file_bytes", [loading.WHOLE_FILE_BYTES, 0])
def test_ingests_new_csv_files_from_watched_directory(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(loading, "WHOLE_FILE_BYTES", whole_file_bytes)
    for mtime, (day, products) in enumerate(
        [("monday", "AB"), ("tuesday", "C")], start=1
    ):
        path = tmp_path / "inbox" / day / "export.csv"
        path.parent.mkdir(parents=True)
        path.write_text(csv_text([{"product_id": product} for product in products]))
        os.utime(path, (mtime, mtime))
        job = UploadIngest(
            spark, stream_csv_files(spark, tmp_path / "inbox"), tmp_path / "job"
        ).run()
        assert sorted(row.product_id for row in job.listings().collect()) == list(
            products
        )


def test_reads_topic_file_backdated_by_a_month(spark, inbox, tmp_path):
    inbox.deliver(make_valid_messages(1, 2, 3))
    RunReport(spark, inbox.topic, tmp_path / "job").run()
    inbox.deliver(make_valid_messages(4, 5), days_old=30)
    inbox.deliver(make_valid_messages(6))
    job = RunReport(spark, inbox.topic, tmp_path / "job").run()
    assert job.totals().select("delivered", "accepted").first() == (6, 6)


def test_loads_upload_backdated_by_a_month(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for product, days_old in [("new", 0), ("old", 30)]:
        (tmp_path / "inbox" / f"{product}.csv").write_text(
            csv_text([{"product_id": product}])
        )
        backdate(tmp_path / "inbox" / f"{product}.csv", days_old)
        job = UploadIngest(
            spark, stream_csv_files(spark, tmp_path / "inbox"), tmp_path / "job"
        ).run()
    assert sorted(row.product_id for row in job.listings().collect()) == ["new", "old"]


def test_processes_request_file_backdated_by_a_month(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", "segment_requests")
    for days_old in (0, 30):
        inbox.deliver(
            [{"request_id": days_old, "received_at": START_TIME}], days_old=days_old
        )
        start_response_stream(
            stream_parquet(spark, inbox.folder, REQUEST_SCHEMA), tmp_path / "job"
        ).awaitTermination()
    assert sorted(
        row.request_id for row in read_responses(spark, tmp_path / "job").collect()
    ) == [0, 30]


def make_feature_messages(values, first_offset=0, day=0):
    sent_at = START_TIME + timedelta(days=day)
    return [
        {
            "msg_offset": offset,
            "msg_time": sent_at,
            "msg_value": json.dumps(dict.fromkeys(FEATURES, value)).encode(),
        }
        for offset, value in enumerate(values, first_offset)
    ]


@pytest.mark.parametrize("unit", [1e-170, 1e307])
def test_running_moments_are_stable_at_extreme_magnitudes(spark, inbox, tmp_path, unit):
    values = [9, 10, 12, -11, -9]
    inbox.deliver(
        *(
            make_feature_messages(
                [unit * value for value in values[start : start + 3]], start
            )
            for start in (0, 3)
        )
    )
    row = RunningScaler(spark, inbox.topic, tmp_path / "job").run().figures().first()
    expected = statistics.mean(values), statistics.stdev(values)
    assert (row.scale_mean / unit, row.scale_deviation / unit) == pytest.approx(
        expected
    )


def test_failed_milestone_is_reported_and_retried_on_next_run(
    spark, inbox, tmp_path, monkeypatch
):
    saved = []
    failing_models = {"medium"}
    save = ModelStore.save

    def flaky_save(store, name, *args):
        if name in failing_models:
            raise OSError("disk full")
        saved.append(name)
        save(store, name, *args)

    monkeypatch.setattr(ModelStore, "save", flaky_save)
    inbox.deliver(make_feature_messages(range(6)))
    job = MilestoneTrainer(spark, inbox.topic, tmp_path / "job", 6)
    with pytest.raises(MilestoneError, match="medium.*disk full"):
        job.run()
    assert sorted(job.reached) == ["full", "small"]

    failing_models.clear()
    job = MilestoneTrainer(spark, inbox.topic, tmp_path / "job", 6).run()
    assert sorted(saved) == sorted(job.reached) == ["full", "medium", "small"]
    outcomes = [(run["outcome"], run["milestones"]["medium"]) for run in job.runs()]
    assert outcomes == [("failed", "failed"), ("completed", "trained")]


def test_out_of_order_files_trigger_one_ranking_per_milestone(spark, inbox, tmp_path):
    inbox.deliver(
        make_valid_messages(*range(20, 30)),
        *(make_valid_messages(offset) for offset in (2, 4, 6, 8)),
    )
    job = BoundedConsumer(spark, inbox.topic, tmp_path / "job", expected_total=30)
    ranking_calls = []
    search_calls = []
    original_ranking = job.ranking
    original_search = job.first_undelivered
    job.on_milestones = job.finish = lambda *_: None
    job.ranking = (
        lambda: ranking_calls.append(job.state["accepted"]) or original_ranking()
    )
    job.first_undelivered = lambda since: search_calls.append(since) or original_search(
        since
    )
    assert job.run().reached == {"small": 25}
    assert (ranking_calls, search_calls) == ([14], [None, 2, 4, 6, 8, None])


def test_deduplication_reads_only_parts_that_may_contain_the_offsets(
    spark, inbox, tmp_path
):
    inbox.deliver(
        make_valid_messages(1, 3), make_valid_messages(4, 5), make_valid_messages(6, 7)
    )
    job = RunReport(spark, inbox.topic, tmp_path / "job").run()
    # Corrupt the middle part so that the run fails unless that part is skipped.
    for path in (tmp_path / job.paths_of(job.parts)[1]).glob("*.parquet"):
        path.write_bytes(b"ruined")
    inbox.deliver(make_valid_messages(1, 2, 7, 8))
    assert RunReport(spark, inbox.topic, tmp_path / "job").run().state["accepted"] == 8


def test_contiguous_offsets_are_numbered_without_shuffle(spark, inbox, tmp_path):
    inbox.deliver(make_valid_messages(7, 5, 6, 5))
    numbered_df = (
        RunReport(spark, inbox.topic, tmp_path / "job")
        .run()
        .ranking()
        .first(2, "record_no")
    )
    assert "Exchange" not in get_physical_plan(numbered_df)
    assert sorted(numbered_df.select("record_no", "msg_offset").collect()) == [
        (1, 5),
        (2, 6),
    ]


def test_snapshots_follow_source_order_with_unordered_and_duplicate_kafka_records(
    spark, tmp_path
):
    schema = (
        "partition int, offset bigint, key binary, value binary, timestamp timestamp, "
    )
    schema += "headers array<struct<key: string, value: binary>>"
    send_numbers = random.Random(4).sample([*range(1, 11), 3, 7, None], 13)
    records = [
        (
            index % 3,
            index // 3,
            None,
            f'{{"product_id": "P{send_no}"}}'.encode(),
            START_TIME,
        )
        + (send_no and [("row_no", b"0"), ("send_no", str(send_no).encode())],)
        for index, send_no in enumerate(send_numbers)
    ]
    # The broker address is a placeholder; records are read from files instead.
    topic = KafkaTopic(spark, "broker.invalid:9092", "listings", partitions=3)
    topic.read_stream = lambda *_, **__: topic.from_records(
        stream_parquet(spark, tmp_path / "records", schema)
    )
    for delivery in (records[:6], records[6:]):
        spark.createDataFrame(delivery, schema).write.parquet(
            str(tmp_path / "records"), mode="append"
        )
        job = SnapshotConsumer(spark, InSourceOrder(topic), tmp_path / "job").run()
        bounded_job = BoundedConsumer(
            spark, InSourceOrder(topic), tmp_path / "bounded", expected_total=10
        ).run()
    assert read_snapshot_product_ids(job) == brute_force.build_cumulative_snapshots(
        [f"P{send_no}" for send_no in [*range(1, 11), None]]
    )
    assert bounded_job.reached == {"small": 4, "medium": 7, "full": 10}
    with pytest.raises(ChangedSettingsError, match="'source_order': True"):
        SnapshotConsumer(spark, topic, tmp_path / "job")
