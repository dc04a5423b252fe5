"""The listing topic, backed by Kafka or by a folder of Parquet files."""

import json
from collections.abc import Sequence
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.schema import TOPIC_SCHEMA
from shelfwise.sources.storage import Location
from shelfwise.sources.tables import stream_parquet

EARLIEST = "earliest"
LATEST = "latest"

# A new consumer's starting position: EARLIEST, LATEST or an offset.
Position = str | int

_BATCH_MESSAGES_PER_CORE = 500_000
# In source order, messages without a send_no sort last.
_UNNUMBERED_OFFSET_BASE = 1 << 62


class Topic(Protocol):
    """A log of keyed messages in ``TOPIC_SCHEMA``, ordered by ``msg_offset`` and delivered at least once."""

    def publish(self, messages: DataFrame, headers: Sequence[str]) -> None:
        """Append rows of ``send_no``, ``msg_key`` and ``msg_value``, with the ``headers`` columns as headers."""

    def pin(self, start: Position) -> Position:
        """Resolve ``start`` to a position that stays fixed as new messages arrive."""

    def read_stream(self, start: Position, with_send_no: bool = False) -> DataFrame:
        """Stream messages from a pinned position, optionally with the ``send_no`` header (null if missing)."""

    def first_undelivered(
        self,
        start: Position,
        since: int | None,
        end_offset: int,
        delivered_df: DataFrame,
    ) -> int | None:
        """Return the lowest offset in ``[since, end_offset)`` that is not in ``delivered_df`` and may still arrive."""


class FolderTopic:
    """A Parquet-backed topic. Files are delivered whole and in any order, so offsets can arrive out of order."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self.files_per_batch = files_per_batch

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.spark.read.schema(TOPIC_SCHEMA).parquet(self.path)

    def read_with_headers(self) -> DataFrame:
        """Read all messages with their headers as extra columns. Assumes every message has the same header keys."""
        return self.spark.read.parquet(self.path)

    def next_offset(self) -> int:
        """Return the offset to assign to the next published message."""
        if not Location(self.spark, self.path).exists():
            return 0
        max_offset = self.read().agg(F.max("msg_offset")).first()[0]
        return 0 if max_offset is None else max_offset + 1

    def publish(self, messages: DataFrame, headers: Sequence[str]) -> None:
        messages.select(
            (F.col("send_no") + (self.next_offset() - 1)).alias("msg_offset"),
            "msg_key",
            F.col("msg_value").cast("binary"),
            F.current_timestamp().alias("msg_time"),
            *headers,
        ).write.parquet(self.path, mode="append")

    def pin(self, start: Position) -> Position:
        return self.next_offset() if start == LATEST else start

    def read_stream(self, start: Position, with_send_no: bool = False) -> DataFrame:
        schema = f"{TOPIC_SCHEMA}, send_no bigint" if with_send_no else TOPIC_SCHEMA
        return _filter_from_position(
            stream_parquet(self.spark, self.path, schema, self.files_per_batch), start
        )

    def first_undelivered(
        self,
        start: Position,
        since: int | None,
        end_offset: int,
        delivered_df: DataFrame,
    ) -> int | None:
        return _find_first_missing_offset(
            _filter_from_position(self.read(), start if since is None else since),
            end_offset,
            delivered_df,
        )


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed to the source and sink.

    Kafka offsets are per partition. They are interleaved into a total order by computing ``msg_offset`` as
    ``offset * partitions + partition``.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        partitions: int = 1,
        **options: str,
    ):
        self.spark = spark
        self.name = name
        self.partitions = int(partitions)
        self.options = {"kafka.bootstrap.servers": servers, **options}

    def to_records(self, messages: DataFrame, headers: Sequence[str]) -> DataFrame:
        """Convert messages to the Kafka sink schema."""
        header_structs = (
            F.struct(
                F.lit(name).alias("key"), F.expr(f"binary(string({name})) AS value")
            )
            for name in headers
        )
        return messages.select(
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            F.array(*header_structs).alias("headers"),
        )

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka source records to messages, extracting ``send_no`` if headers are included."""
        send_no_expr = "try_cast(string(get(filter(headers, h -> h.key = 'send_no'), 0).value) AS bigint) AS send_no"
        partition_error = F.raise_error(
            F.lit(f"topic {self.name} has more than {self.partitions} partitions")
        )
        partition = F.when(
            F.col("partition") < self.partitions, F.col("partition")
        ).otherwise(partition_error)
        return records.select(
            (F.col("offset") * self.partitions + partition).alias("msg_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("msg_time"),
            *([F.expr(send_no_expr)] if "headers" in records.columns else []),
        )

    def starting_offsets(self, start: Position) -> str:
        """Convert a position to a value for the source's ``startingOffsets`` option."""
        if isinstance(start, str):
            return start
        offsets = {
            str(index): max(0, -((index - start) // self.partitions))
            for index in range(self.partitions)
        }
        return json.dumps({self.name: offsets})

    def source_options(self, start: Position) -> dict[str, str | int]:
        """Build the Kafka source options. By default reads use all cores, even for a single-partition topic."""
        num_cores = self.spark.sparkContext.defaultParallelism
        defaults = {
            "minPartitions": num_cores,
            "maxOffsetsPerTrigger": _BATCH_MESSAGES_PER_CORE * num_cores,
        }
        return (
            defaults
            | self.options
            | {"subscribe": self.name, "startingOffsets": self.starting_offsets(start)}
        )

    def publish(self, messages: DataFrame, headers: Sequence[str]) -> None:
        self.to_records(messages, headers).write.format("kafka").options(
            topic=self.name, **self.options
        ).save()

    def pin(self, start: Position) -> Position:
        # The source stores its initial offsets in the stream's checkpoint.
        return start

    def read_stream(self, start: Position, with_send_no: bool = False) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(start)
        )
        return self.from_records(reader.option("includeHeaders", with_send_no).load())

    def first_undelivered(
        self,
        start: Position,
        since: int | None,
        end_offset: int,
        delivered_df: DataFrame,
    ) -> int | None:
        # Kafka delivers each partition in order and has no cross-partition ordering, so there is nothing to wait for.
        return None


class InSourceOrder:
    """Wraps a topic to read its messages in send order, regardless of partition and offset.

    Each message's ``send_no`` replaces its offset, so a resent message counts only once.
    """

    def __init__(self, topic: Topic):
        self.topic = topic

    def publish(self, messages: DataFrame, headers: Sequence[str]) -> None:
        self.topic.publish(messages, headers)

    def pin(self, start: Position) -> Position:
        return self.topic.pin(start)

    def read_stream(self, start: Position, with_send_no: bool = False) -> DataFrame:
        messages = self.topic.read_stream(start, with_send_no=True)
        ordered_df = messages.withColumn(
            "msg_offset",
            F.coalesce("send_no", F.col("msg_offset") + _UNNUMBERED_OFFSET_BASE),
        )
        return ordered_df if with_send_no else ordered_df.drop("send_no")

    def first_undelivered(
        self,
        start: Position,
        since: int | None,
        end_offset: int,
        delivered_df: DataFrame,
    ) -> int | None:
        # send_no is contiguous from 1, but a consumer that starts later cannot tell which values it skipped.
        if start != EARLIEST:
            return None
        first_offset_df = create_local_dataframe(
            delivered_df.sparkSession, [{"msg_offset": since or 1}], "msg_offset bigint"
        )
        next_offsets_df = delivered_df.select(
            (F.col("msg_offset") + 1).alias("msg_offset")
        )
        return _find_first_missing_offset(
            first_offset_df.union(next_offsets_df), end_offset, delivered_df
        )


def _find_first_missing_offset(
    expected_df: DataFrame, end_offset: int, delivered_df: DataFrame
) -> int | None:
    offsets_df = (
        expected_df.filter(F.col("msg_offset") < end_offset)
        .select("msg_offset")
        .distinct()
    )
    return (
        offsets_df.join(delivered_df, "msg_offset", "left_anti")
        .agg(F.min("msg_offset"))
        .first()[0]
    )


def _filter_from_position(messages: DataFrame, start: Position) -> DataFrame:
    return (
        messages
        if start == EARLIEST
        else messages.filter(F.col("msg_offset") >= int(start))
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a topic by folder path or URL, e.g. ``kafka://host:9092/name?partitions=8&maxOffsetsPerTrigger=1000000``."""
    url = urlsplit(str(address))
    if url.scheme == "kafka":
        return KafkaTopic(
            spark, url.netloc, url.path.lstrip("/"), **dict(parse_qsl(url.query))
        )
    return FolderTopic(spark, address)
