"""Jobs that split the stream into persisted batches by count, by message time, or by count with a timeout."""

import time
from abc import abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.times import utc_date, utc_hour, utc_hour_start
from shelfwise.operators import messages
from shelfwise.operators.hourly import count_deliveries_by_hour
from shelfwise.operators.lookup import Lookup, create_local_dataframe
from shelfwise.operators.ranking import RowNumberer, with_running_total
from shelfwise.schema import MESSAGE_FIELDS
from shelfwise.sources.storage import Version, materialize, read_parquet_parts
from shelfwise.sources.topics import EARLIEST, Position, Topic
from shelfwise.streaming.topic_job import DeduplicatingJob, min_or_max_non_null

BATCH_SIZE = 1_000

# Defer renumbering while it would recompute more than this many messages per new message.
_MAX_RECOMPUTE_FACTOR = 4


def _build_batch_aggregates() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    ]


class NumberingJob(DeduplicatingJob):
    """Maintains a table derived from each accepted message's ``record_no``, its rank by offset.

    In-order batches are appended. A late offset shifts all subsequent ranks, so the table is rewritten from that
    point and the superseded rows are no longer read. For heavily out-of-order input, renumbering is deferred until
    its cost is amortized over enough new messages or the run ends, which keeps the total work linear.
    """

    def initial_state(self) -> dict[str, Any]:
        return super().initial_state() | {"numbered": 0, "renumber_from": None}

    @abstractmethod
    def derive(self, numbered_df: DataFrame) -> DataFrame:
        """Transform numbered messages into output rows. The result must include ``record_no``."""

    def on_accepted(self, new_messages: DataFrame, version: Version) -> None:
        min_offset = version.notes["logged"]["first_accepted"]
        self.state["renumber_from"] = min_or_max_non_null(
            min, self.state["renumber_from"], min_offset
        )
        if self._most_to_renumber() <= _MAX_RECOMPUTE_FACTOR * (
            self.state["accepted"] - self.state["numbered"]
        ):
            self._renumber(version)

    def finish(self) -> None:
        if self.state["renumber_from"] is not None:
            with self.transaction() as version:
                self._renumber(version)

    def _most_to_renumber(self) -> int:
        return sum(
            part.accepted for part in self.parts_reaching(self.state["renumber_from"])
        )

    def _renumber(self, version: Version) -> None:
        pending_df = self.accepted(since=self.state["renumber_from"])
        numberer = RowNumberer(
            pending_df, ["msg_offset"], self._most_to_renumber(), self.message_bytes
        )
        unchanged_count = self.state["accepted"] - numberer.total
        df = self.derive(numberer.numbered("record_no", after=unchanged_count))
        df.withColumn("version", F.lit(version.number)).write.parquet(
            version.path("numbered")
        )
        version.notes["numbered_after"] = unchanged_count
        self.state.update(numbered=self.state["accepted"], renumber_from=None)

    def table(self) -> DataFrame:
        """Read the stored rows, excluding those superseded by a later renumbering."""
        paths = []
        bounds = []
        valid_to = self.state["numbered"]
        has_stale_rows = False
        for version in self.history():
            if version.notes.get("numbered_after", valid_to) < valid_to:
                paths.append(version.path("numbered"))
                bounds.append({"version": version.number, "valid_to": valid_to})
                has_stale_rows |= valid_to < version.notes["state"]["numbered"]
                valid_to = version.notes["numbered_after"]
        template_df = self.derive(
            self.accepted().withColumn("record_no", F.lit(0).cast("bigint"))
        )
        df = read_parquet_parts(
            self.spark, paths, template_df.withColumn("version", F.lit(0)).schema
        )
        if has_stale_rows:
            bounds_lookup = Lookup(
                create_local_dataframe(
                    self.spark, bounds, "version int, valid_to bigint"
                ),
                ["version"],
            )
            df = bounds_lookup.attach(df).filter("record_no <= valid_to")
        return df.drop("version", "valid_to")


class CountBatcher(NumberingJob):
    """Writes messages in offset order with a ``batch_no`` that increments every ``batch_size`` messages.

    ``batch_no`` is a sorted column, not a partition column, because a large topic would create too many partitions.
    A partial final batch is written immediately and filled by later messages.
    """

    fields = MESSAGE_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        batch_size: int = BATCH_SIZE,
        start: Position = EARLIEST,
    ):
        self.batch_size = batch_size
        super().__init__(spark, topic, folder, start)

    def settings(self) -> dict[str, Any]:
        return {"batch_size": self.batch_size}

    def derive(self, numbered_df: DataFrame) -> DataFrame:
        return numbered_df.withColumn(
            "batch_no", F.expr(f"(record_no - 1) DIV {self.batch_size} + 1")
        )

    def batches(self) -> DataFrame:
        """Return the row count, offset range, and first and last product ID of each stored batch."""
        return (
            self.table()
            .groupBy("batch_no")
            .agg(
                *_build_batch_aggregates(),
                F.min_by("product_id", "msg_offset").alias("first_product_id"),
                F.max_by("product_id", "msg_offset").alias("last_product_id"),
            )
        )


class CountOrClockBatcher(DeduplicatingJob):
    """Closes a batch when it has ``batch_size`` messages or has been open for ``interval_seconds``.

    Messages are assigned to batches in delivery order, and closed batches are immutable.
    """

    fields = MESSAGE_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        interval_seconds: float,
        batch_size: int = BATCH_SIZE,
        start: Position = EARLIEST,
    ):
        self.interval_seconds = interval_seconds
        self.batch_size = batch_size
        super().__init__(spark, topic, folder, start)

    def settings(self) -> dict[str, Any]:
        return {"batch_size": self.batch_size}

    def initial_state(self) -> dict[str, Any]:
        return super().initial_state() | {
            "open_batch": 1,
            "open_rows": 0,
            "opened_at": None,
        }

    @property
    def has_open_batch(self) -> bool:
        """Whether any messages are pending in an open batch."""
        return self.state["open_rows"] > 0

    def _is_overdue(self) -> bool:
        return (
            self.has_open_batch
            and time.time() - self.state["opened_at"] >= self.interval_seconds
        )

    def _close_batch(self) -> None:
        self.state.update(open_batch=self.state["open_batch"] + 1, open_rows=0)

    def on_clock(self) -> None:
        if self._is_overdue():
            with self.transaction():
                self._close_batch()

    def on_accepted(self, new_messages: DataFrame, version: Version) -> None:
        if self._is_overdue():
            self._close_batch()
        arrival_time = time.time()
        first_batch = self.state["open_batch"]
        pending_count = self.state["open_rows"]
        numberer = RowNumberer(
            new_messages,
            ["msg_offset"],
            version.notes["logged"]["accepted"],
            self.message_bytes,
        )
        numberer.numbered("place", after=pending_count).selectExpr(
            "* EXCEPT (place)",
            f"{first_batch}L + (place - 1) DIV {self.batch_size} AS batch_no",
        ).write.parquet(version.path("batched"))
        full_batches, remainder = divmod(
            pending_count + numberer.total, self.batch_size
        )
        self.state.update(open_batch=first_batch + full_batches, open_rows=remainder)
        if full_batches or not pending_count:
            self.state["opened_at"] = arrival_time

    def finish(self) -> None:
        if self.has_open_batch:
            with self.transaction():
                self._close_batch()

    def table(self) -> DataFrame:
        """Read the messages in all closed batches."""
        paths = [
            version.path("batched")
            for version in self.history()
            if version.notes.get("logged", {}).get("accepted")
        ]
        schema = self.accepted().withColumn("batch_no", F.lit(0).cast("bigint")).schema
        return read_parquet_parts(self.spark, paths, schema).filter(
            F.col("batch_no") < self.state["open_batch"]
        )

    def batches(self) -> DataFrame:
        """Return each closed batch's row count and offset range. Partial batches were closed on timeout or shutdown."""
        stats_df = self.table().groupBy("batch_no").agg(*_build_batch_aggregates())
        return stats_df.withColumn("is_full", F.col("row_count") == self.batch_size)


class HourlyBatcher(DeduplicatingJob):
    """Writes messages partitioned by the UTC date and hour of ``msg_time``, no matter how late they arrive."""

    fields = MESSAGE_FIELDS
    partition_by = ("msg_date", "msg_hour")

    def prepare(self, decoded_df: DataFrame) -> DataFrame:
        return decoded_df.withColumns(
            {"msg_date": utc_date("msg_time"), "msg_hour": utc_hour("msg_time")}
        )

    def rows_to_log(self, batch_df: DataFrame) -> DataFrame:
        counted_df = count_deliveries_by_hour(batch_df)
        if counted_df is None:
            return super().rows_to_log(batch_df)
        return self.prepare(messages.validate_messages(counted_df, self.fields))

    def batches(self) -> DataFrame:
        """Return the row count, running total and offset range for each hour that has messages."""
        hourly_df = (
            self.accepted()
            .groupBy(utc_hour_start("msg_time").alias("hour_start"))
            .agg(*_build_batch_aggregates())
        )
        totals_df = with_running_total(
            materialize(hourly_df),
            "row_count",
            F.unix_seconds("hour_start"),
            "cumulative_count",
        )
        return totals_df.select(
            "hour_start", "row_count", "cumulative_count", "first_offset", "last_offset"
        )
