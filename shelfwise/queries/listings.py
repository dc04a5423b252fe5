"""Queries over ``raw_listings``, the source export parsed into string columns."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.segments import segment_labels
from shelfwise.operators import listings, thirds
from shelfwise.plans import end_to_end, publishing
from shelfwise.schema import FEATURES
from shelfwise.sources.storage import publish_table, new_scratch_path
from shelfwise.sources.tables import read_table
from shelfwise.sources.topics import FolderTopic


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source as a typed table, defaulting unparsable prices, percentages, ratings and counts to 0."""
    return publish_table(
        listings.clean(_read_raw_listings(spark, data_dir)),
        new_scratch_path(spark, "listings"),
    )


def cleaning_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values of each feature default to 0 during cleaning, and the effect on the mean."""
    return listings.audit_defaults(_read_raw_listings(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a topic from the source table, and return the published messages."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publishing.publish_listings(_read_raw_listings(spark, data_dir), topic)
    return topic.read_with_headers().selectExpr(
        "row_no", "send_no", "msg_key", "string(msg_value) AS msg_value", *FEATURES
    )


def split_listings_in_thirds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source partitioned into exact thirds, so cumulative snapshots can be read without a stream replay."""
    with_thirds = thirds.split_in_thirds(_read_raw_listings(spark, data_dir), "row_no")
    stored = publish_table(
        with_thirds, new_scratch_path(spark, "thirds"), partition_by=["third"]
    )
    return stored.select("row_no", "product_id", "record_no", "third", "first_snapshot")


def segment_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listing with its price, review and discount segments."""
    return listings.clean(_read_raw_listings(spark, data_dir)).select(
        "row_no", "product_id", *segment_labels()
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listing count, distinct product count and feature means of the nine segments."""
    return listings.profile_segments(
        listings.clean(_read_raw_listings(spark, data_dir))
    )


def segment_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of listings across segments for each category."""
    return listings.compute_segment_distribution(
        listings.clean(_read_raw_listings(spark, data_dir)),
        "category",
        "listing_count",
        "listing_share",
    )


def listings_to_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline (source, topic, snapshots, models), and return the clusters of the saved models."""
    return end_to_end.run_pipeline(
        _read_raw_listings(spark, data_dir), new_scratch_path(spark, "system")
    )
