"""Queries over ``segment_requests``, the calls to the three clustering endpoints."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.segments import (
    DISCOUNT,
    PRICE_RATING,
    RATING_COUNT,
    SegmentRule,
)
from shelfwise.operators import requests
from shelfwise.plans.serving import serve_endpoint
from shelfwise.schema import REQUEST_SCHEMA
from shelfwise.sources.storage import new_scratch_path
from shelfwise.sources.tables import read_table, stream_parquet, get_table_path
from shelfwise.streaming.scoring import start_response_stream, read_responses


def _serve(spark: SparkSession, data_dir: str, rule: SegmentRule) -> DataFrame:
    responses_df = serve_endpoint(
        read_table(spark, data_dir, "segment_requests"),
        rule,
        new_scratch_path(spark, "answers"),
    )
    return responses_df.filter("status = 200").drop("status", "error")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its status code and reason."""
    validated_df = requests.validate(read_table(spark, data_dir, "segment_requests"))
    return validated_df.select(
        "request_id", "status", "reason", "item_count", "first_bad_item"
    )


def serve_price_rating_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and label the items within each price and rating request."""
    return _serve(spark, data_dir, PRICE_RATING)


def serve_rating_count_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and label the items within each rating and review count request."""
    return _serve(spark, data_dir, RATING_COUNT)


def serve_discount_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and label the items within each discount request."""
    return _serve(spark, data_dir, DISCOUNT)


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all three endpoints in one streaming query that writes a JSON response or error per request."""
    output_dir = new_scratch_path(spark, "responses")
    request_stream = stream_parquet(
        spark, get_table_path(data_dir, "segment_requests"), REQUEST_SCHEMA
    )
    start_response_stream(request_stream, output_dir).awaitTermination()
    return read_responses(spark, output_dir)
