"""Batch queries over ``topic_messages``, the stored listing topic."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import messages, topic_reports
from shelfwise.plans.quarantine import append_to_quarantine
from shelfwise.sources.storage import new_scratch_path
from shelfwise.sources.tables import read_table


def _read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into one typed listing per accepted offset."""
    return messages.decode(_read_topic_messages(spark, data_dir))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are not a single JSON object and return them with the rejection reason."""
    quarantine_df = append_to_quarantine(
        _read_topic_messages(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return quarantine_df.selectExpr(
        "msg_offset",
        "msg_key",
        "msg_time",
        "reason",
        "coalesce(length(msg_value), 0) AS value_bytes",
    )


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by reporting each field's JSON types and any missing or unexpected fields."""
    return topic_reports.audit_fields(_read_topic_messages(spark, data_dir))


def reconcile_source_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and topic counts per product to diagnose a consumer reading too few or too many messages."""
    return topic_reports.reconcile(
        read_table(spark, data_dir, "raw_listings"),
        _read_topic_messages(spark, data_dir),
    )


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages where a product's segment changes."""
    return topic_reports.find_segment_changes(_read_topic_messages(spark, data_dir))


def approx_thirds_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff offsets of the three snapshots without ranking every message."""
    return topic_reports.find_cutoffs(_read_topic_messages(spark, data_dir))


def approx_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products seen in each segment."""
    return topic_reports.estimate_distinct_products_by_segment(
        _read_topic_messages(spark, data_dir)
    )
