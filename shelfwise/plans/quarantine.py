"""Quarantine (dead-letter) table for messages that consumers cannot process."""

from pyspark.sql import DataFrame

from shelfwise.operators import messages
from shelfwise.sources.storage import VersionedFolder, read_parquet_parts


def append_to_quarantine(topic: DataFrame, folder: str) -> DataFrame:
    """Append rejected messages with their raw bytes, skipping offsets already quarantined, and return the table."""
    spark = topic.sparkSession
    versions = VersionedFolder(spark, folder)
    rejected = messages.get_rejected_messages(topic)

    def read_quarantine() -> DataFrame:
        return read_parquet_parts(
            spark,
            [version.path("table") for version in versions.history()],
            rejected.schema,
        )

    newly_rejected = (
        rejected.join(read_quarantine(), "msg_offset", "left_anti")
        if any(versions.history())
        else rejected
    )
    with versions.publish() as version:
        newly_rejected.write.parquet(version.path("table"))
    return read_quarantine()
