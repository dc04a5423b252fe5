"""Queries over ``listing_files``, the source exports uploaded as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import uploads
from shelfwise.plans import loading, publishing
from shelfwise.schema import FEATURES
from shelfwise.sources.storage import new_scratch_path
from shelfwise.sources.tables import read_table
from shelfwise.sources.topics import FolderTopic


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_files")


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns required for publishing or training are missing from each uploaded file."""
    return uploads.check_headers(_files(spark, data_dir))


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads as raw listing records, rejecting invalid files and overlong records."""
    return loading.load_uploads(
        _files(spark, data_dir), new_scratch_path(spark, "uploads")
    ).records.drop("file_name")


def upload_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and records rejected during publishing, with reasons so uploaders can fix them."""
    return loading.load_uploads(
        _files(spark, data_dir), new_scratch_path(spark, "uploads")
    ).set_aside


def publish_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the uploads and return the published messages."""
    output_dir = new_scratch_path(spark, "producer")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    publishing.publish_uploads(_files(spark, data_dir), topic, f"{output_dir}/uploads")
    return topic.read_with_headers().selectExpr(
        "file_id", "record_no", "msg_key", "string(msg_value) AS msg_value", *FEATURES
    )
