"""Producer jobs that clean and number source listings and publish them as keyed JSON messages."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import listings, messages
from shelfwise.operators.ranking import RowNumberer
from shelfwise.plans.loading import LoadResult, load_exports, load_uploads
from shelfwise.schema import FEATURES, SOURCE_COLUMNS, require_columns
from shelfwise.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Metrics for a producer run: records sent, elapsed time, and rejected file and record counts."""

    records_sent: int
    seconds: float
    files_set_aside: int = 0
    records_set_aside: int = 0


def _publish_rows(
    df: DataFrame,
    row_count: int,
    order_by: Sequence[str],
    topic: Topic,
    last_send_no: int,
    start_time: float,
) -> float:
    """Publish rows with their sequence number, sort keys and features as headers, and return the elapsed seconds."""
    numbered = RowNumberer(df, order_by, row_count).numbered("send_no", last_send_no)
    topic.publish(
        messages.encode(listings.clean(numbered)), ("send_no", *order_by, *FEATURES)
    )
    elapsed_seconds = time.monotonic() - start_time
    log.info("sent %d records in %.1f s", row_count, elapsed_seconds)
    return elapsed_seconds


def _publish_load_result(
    load_result: LoadResult, topic: Topic, last_send_no: int, start_time: float
) -> PublishReport:
    counts = load_result.counts
    elapsed_seconds = _publish_rows(
        load_result.records,
        counts["records"],
        ("file_id", "file_name", "record_no"),
        topic,
        last_send_no,
        start_time,
    )
    return PublishReport(
        counts["records"],
        elapsed_seconds,
        counts["files_set_aside"],
        counts["records_set_aside"],
    )


def publish_listings(
    source: DataFrame, topic: Topic, last_send_no: int = 0
) -> PublishReport:
    """Publish a stored source table ordered by ``row_no``.

    ``send_no`` starts at ``last_send_no + 1``. Consumers that read in source order deduplicate on ``send_no``, so pass
    the number of records already sent when this source continues an earlier one.
    """
    require_columns(source.columns, ("row_no", *SOURCE_COLUMNS), "the source table")
    start_time = time.monotonic()
    row_count = source.count()
    return PublishReport(
        row_count,
        _publish_rows(source, row_count, ["row_no"], topic, last_send_no, start_time),
    )


def publish_uploads(
    files: DataFrame, topic: Topic, staging_folder: str, last_send_no: int = 0
) -> PublishReport:
    """Publish uploads in file and record order. The table in ``staging_folder`` also retains rejected input."""
    start_time = time.monotonic()
    return _publish_load_result(
        load_uploads(files, staging_folder), topic, last_send_no, start_time
    )


def publish_exports(
    spark: SparkSession,
    path: str,
    topic: Topic,
    staging_folder: str,
    last_send_no: int = 0,
) -> PublishReport:
    """Publish a CSV file of any size, or all files under a folder, in the same way as ``publish_uploads``."""
    start_time = time.monotonic()
    return _publish_load_result(
        load_exports(spark, path, staging_folder), topic, last_send_no, start_time
    )
