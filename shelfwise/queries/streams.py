"""Queries that stream all available ``topic_messages`` and return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.clustering.given_centers import INITIAL_CENTERS, Centers
from shelfwise.clustering.model import Model
from shelfwise.operators import messages, training_rows
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.plans.training import snapshot_scaler
from shelfwise.schema import FEATURES
from shelfwise.sources.storage import new_scratch_path
from shelfwise.sources.tables import read_table, get_table_path
from shelfwise.sources.topics import FolderTopic
from shelfwise.streaming.batches import CountBatcher, CountOrClockBatcher, HourlyBatcher
from shelfwise.streaming.consumers import (
    BoundedConsumer,
    MilestoneTrainer,
    SnapshotConsumer,
)
from shelfwise.streaming.monitoring import (
    DailySegmentCounts,
    ProgressLog,
    RunningScaler,
    RunReport,
)
from shelfwise.streaming.scoring import MessageScorer, OnlineKMeans
from shelfwise.streaming.upserts import LatestListings


def _open_folder_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, get_table_path(data_dir, "topic_messages"))


def _build_full_snapshot_model(
    spark: SparkSession, data_dir: str, centers: Centers
) -> Model | None:
    scaler = snapshot_scaler(read_table(spark, data_dir, "snapshot_rows"), "full")
    return Model(scaler, centers) if scaler else None


def consume_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer and read its three cumulative snapshots back from CSV."""
    consumer = SnapshotConsumer(
        spark, _open_folder_topic(spark, data_dir), new_scratch_path(spark, "consumer")
    ).run()
    raw_df = consumer.snapshots.read().select(
        "snapshot_name", "record_no", "product_id", "product_name", *FEATURES
    )
    return training_rows.cast_features(raw_df)


def consume_until_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume messages up to the source row count and report each snapshot's milestone, size and last record."""
    expected_count = read_table(spark, data_dir, "raw_listings").count()
    consumer = BoundedConsumer(
        spark,
        _open_folder_topic(spark, data_dir),
        new_scratch_path(spark, "consumer"),
        expected_count,
    ).run()
    records = (
        {
            "snapshot_name": name,
            "milestone": count,
            "milestone_offset": consumer.reached.get(name),
        }
        | consumer.summary.get(name, {"row_count": 0})
        for name, count in consumer.milestones.items()
    )
    schema = (
        "snapshot_name string, milestone bigint, milestone_offset bigint, row_count bigint, last_offset bigint, "
        "last_product_id string"
    )
    return create_local_dataframe(spark, records, schema)


def stream_train_on_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model at each milestone: one third, two thirds and all of the accepted messages."""
    expected_count = messages.get_accepted_offsets(
        read_table(spark, data_dir, "topic_messages")
    ).count()
    trainer = MilestoneTrainer(
        spark,
        _open_folder_topic(spark, data_dir),
        new_scratch_path(spark, "trainer"),
        expected_count,
    ).run()
    return trainer.clusters().selectExpr(
        "snapshot_name AS model_name",
        "cluster_id",
        "message_count",
        "training_rows",
        "row_count",
        *(f"center_{name}" for name in FEATURES),
    )


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the running count and percent complete every ten messages."""
    return (
        ProgressLog(
            spark,
            _open_folder_topic(spark, data_dir),
            new_scratch_path(spark, "progress"),
        )
        .run()
        .progress()
    )


def stream_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a run's delivered, redelivered, accepted and rejected message counts."""
    return (
        RunReport(
            spark,
            _open_folder_topic(spark, data_dir),
            new_scratch_path(spark, "report"),
        )
        .run()
        .totals()
    )


def stream_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream in batches of 1,000 messages and list the batches."""
    return (
        CountBatcher(
            spark,
            _open_folder_topic(spark, data_dir),
            new_scratch_path(spark, "batches"),
        )
        .run()
        .batches()
    )


def stream_time_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream in hourly batches by message time and list the batches with a running total."""
    return (
        HourlyBatcher(
            spark,
            _open_folder_topic(spark, data_dir),
            new_scratch_path(spark, "batches"),
        )
        .run()
        .batches()
    )


def stream_count_or_clock_batches(
    spark: SparkSession, data_dir: str, interval_seconds: float = 60
) -> DataFrame:
    """Close each batch at 1,000 messages or on timeout, and list the batches once all input is consumed."""
    batcher = CountOrClockBatcher(
        spark,
        _open_folder_topic(spark, data_dir),
        new_scratch_path(spark, "batches"),
        interval_seconds,
    )
    return batcher.run().batches()


def stream_latest_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest listing for each product and return the resulting table."""
    return (
        LatestListings(
            spark,
            _open_folder_topic(spark, data_dir),
            new_scratch_path(spark, "latest"),
        )
        .run()
        .table.read()
    )


def stream_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily message counts for the nine segments."""
    return (
        DailySegmentCounts(
            spark,
            _open_folder_topic(spark, data_dir),
            new_scratch_path(spark, "segments"),
        )
        .run()
        .counts()
    )


def stream_running_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each feature's missing count, mean and standard deviation without rescanning."""
    return (
        RunningScaler(
            spark,
            _open_folder_topic(spark, data_dir),
            new_scratch_path(spark, "scaler"),
        )
        .run()
        .figures()
    )


def stream_score_messages(
    spark: SparkSession, data_dir: str, centers: Centers = INITIAL_CENTERS
) -> DataFrame:
    """Score incoming messages against the given centers, using the full snapshot's imputation and scaling."""
    model = _build_full_snapshot_model(spark, data_dir, centers)
    if model is None:
        return create_local_dataframe(spark, [], MessageScorer.SCHEMA)
    return (
        MessageScorer(
            spark,
            _open_folder_topic(spark, data_dir),
            new_scratch_path(spark, "scores"),
            model,
        )
        .run()
        .scores()
    )


def stream_online_centers(
    spark: SparkSession, data_dir: str, centers: Centers = INITIAL_CENTERS
) -> DataFrame:
    """Update the given centers one day at a time with online k-means, using the full snapshot's scaler."""
    model = _build_full_snapshot_model(spark, data_dir, centers)
    if model is None:
        return create_local_dataframe(spark, [], OnlineKMeans.SCHEMA)
    return (
        OnlineKMeans(
            spark,
            _open_folder_topic(spark, data_dir),
            new_scratch_path(spark, "centers"),
            model,
        )
        .run()
        .centers()
    )
