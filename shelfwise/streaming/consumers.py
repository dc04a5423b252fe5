"""Consumers that write cumulative snapshots or train models directly from the topic."""

import logging
from abc import abstractmethod
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.ranking import ContiguousRowNumberer
from shelfwise.operators.thirds import (
    milestones,
    compute_snapshot_sizes,
    get_containing_snapshots,
)
from shelfwise.plans import training
from shelfwise.schema import FEATURES, MESSAGE_FIELDS
from shelfwise.sources.models import ModelStore
from shelfwise.sources.snapshots import SnapshotStore
from shelfwise.sources.topics import EARLIEST, Position, Topic
from shelfwise.streaming.topic_job import DeduplicatingJob

log = logging.getLogger(__name__)


class MilestoneError(RuntimeError):
    """Raised when a run ends with failed milestones. The next run retries them."""


class SnapshotConsumer(DeduplicatingJob):
    """Logs the topic and, after each run, writes CSV snapshots of the first third, two thirds and all messages."""

    fields = MESSAGE_FIELDS

    @property
    def snapshots(self) -> SnapshotStore:
        """The store that snapshots are written to."""
        return SnapshotStore(self.spark, f"{self.folder}/snapshots")

    @property
    def summary(self) -> dict[str, dict[str, Any]]:
        """For each written snapshot: ``row_count``, ``last_offset``, ``first_product_id`` and ``last_product_id``."""
        return self.state["summary"]

    def initial_state(self) -> dict[str, Any]:
        return super().initial_state() | {"flushed": 0, "summary": {}}

    def messages_to_keep(self) -> int:
        """Return the number of accepted messages in the full snapshot, starting from the lowest offset."""
        return self.state["accepted"]

    def write_snapshots(self, sizes: dict[str, int], keep_others: bool = False) -> None:
        """Write snapshots of the given sizes."""
        self.snapshots.replace(
            sizes, self._snapshot_rows(sizes), keep_others, self.message_bytes
        )

    def _snapshot_rows(self, sizes: dict[str, int]) -> DataFrame:
        numberer = self.ranking()
        if isinstance(numberer, ContiguousRowNumberer):
            # Scan partitions are too large to replicate for every snapshot, so scan once per snapshot.
            snapshot_dfs = (
                numberer.first(sizes[name], "record_no").withColumn(
                    "snapshot_name", F.lit(name)
                )
                for name in sizes
            )
            return reduce(DataFrame.unionByName, snapshot_dfs).sortWithinPartitions(
                "snapshot_name", "record_no"
            )
        # Range partitions are small, so shuffle and number each message once, then explode it into its snapshots.
        numbered_df = numberer.first(max(sizes.values()), "record_no")
        return numbered_df.withColumn(
            "snapshot_name",
            F.explode(get_containing_snapshots(F.col("record_no"), sizes)),
        )

    def finish(self) -> None:
        super().finish()
        total = self.messages_to_keep()
        if total == 0 or self.state["flushed"] == self.state["accepted"]:
            return
        sizes = compute_snapshot_sizes(total)
        boundary_rows = self.ranking().rows_at(
            [1, *sizes.values()], ["msg_offset", "product_id"]
        )
        summary = {
            name: {
                "row_count": size,
                "last_offset": boundary_rows[size]["msg_offset"],
                "first_product_id": boundary_rows[1]["product_id"],
                "last_product_id": boundary_rows[size]["product_id"],
            }
            for name, size in sizes.items()
        }
        self.write_snapshots(sizes)
        with self.transaction():
            self.state.update(flushed=self.state["accepted"], summary=summary)
        for name, stats in summary.items():
            log.info("saved snapshot %s: %s", name, stats)


class MilestoneJob(DeduplicatingJob):
    """Runs a handler once per milestone: when a third, two thirds and all of the expected messages are accepted.

    A milestone is deferred while the topic has an undelivered lower offset that belongs in it. A failed milestone
    stays pending and is retried after every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        expected_total: int,
        start: Position = EARLIEST,
    ):
        self.expected_total = expected_total
        self.milestones = milestones(expected_total)
        self._waiting_for: int | None = None
        super().__init__(spark, topic, folder, start)

    @property
    def reached(self) -> dict[str, int]:
        """The last message offset of each completed milestone."""
        return self.state["reached"]

    @property
    def failures(self) -> dict[str, str]:
        """The error message of each failed milestone that is awaiting a retry."""
        return self.state["failures"]

    def settings(self) -> dict[str, Any]:
        return {"expected_total": self.expected_total}

    def initial_state(self) -> dict[str, Any]:
        return super().initial_state() | {"reached": {}, "failures": {}}

    @abstractmethod
    def on_milestones(self, last_offsets: dict[str, int]) -> None:
        """Handle newly reached milestones. On return, they are marked complete unless recorded in ``failures``."""

    def after_batch(self) -> None:
        if not self._due(self.state["accepted"]) or self._is_still_waiting():
            return
        # Resuming from the last gap is enough to find the next one. Scan the full log only before running the handler.
        if self._waiting_for is not None and not self._due(
            self._count_before_gap(self._waiting_for)
        ):
            return
        if due := self._due(self._count_before_gap(None)):
            rows = self.ranking().rows_at(due.values(), ["msg_offset"])
            offsets = {name: rows[count]["msg_offset"] for name, count in due.items()}
            with self.transaction():
                self.state["failures"] = {
                    name: error
                    for name, error in self.failures.items()
                    if name not in due
                }
                self.on_milestones(offsets)
                self.reached.update(
                    {
                        name: offset
                        for name, offset in offsets.items()
                        if name not in self.failures
                    }
                )
            log.info("milestones reached at offsets: %s", self.reached)

    def _due(self, accepted_count: int) -> dict[str, int]:
        pending_milestones = (
            (name, count)
            for name, count in self.milestones.items()
            if name not in self.reached
        )
        return {
            name: count
            for name, count in pending_milestones
            if 0 < count <= accepted_count
        }

    def _count_before_gap(self, since: int | None) -> int:
        """Record the first undelivered offset to wait for, and count the accepted messages below it."""
        gap_offset = self._waiting_for = self.first_undelivered(since)
        return self.state["accepted"] - (
            0 if gap_offset is None else self.accepted(since=gap_offset).count()
        )

    def first_undelivered(self, since: int | None) -> int | None:
        """Return the topic's lowest undelivered offset between ``since`` and the highest logged offset."""
        end_offset = self.state["highest_offset"]
        return self.topic.first_undelivered(
            self.state["start"], since, end_offset, self.logged(since)
        )

    def _is_still_waiting(self) -> bool:
        offset = self._waiting_for
        return (
            offset is not None
            and self.logged(since=offset)
            .filter(F.col("msg_offset") == offset)
            .isEmpty()
        )

    def is_done(self) -> bool:
        return "full" in self.reached or "full" in self.failures

    def finish(self) -> None:
        self.after_batch()
        super().finish()
        if self.failures:
            raise MilestoneError(
                f"milestones that failed and stay open: {self.failures}"
            )


class BoundedConsumer(MilestoneJob, SnapshotConsumer):
    """Writes interim snapshots at the first two milestones, then stops at the third and writes the final snapshots."""

    def on_milestones(self, last_offsets: dict[str, int]) -> None:
        if sizes := {
            name: self.milestones[name] for name in last_offsets if name != "full"
        }:
            self.write_snapshots(sizes, keep_others=True)

    def messages_to_keep(self) -> int:
        return min(self.expected_total, self.state["accepted"])


class MilestoneTrainer(MilestoneJob):
    """Trains and saves a model at every milestone while the stream is running."""

    fields = FEATURES

    @property
    def models(self) -> ModelStore:
        """The store that models are saved to."""
        return ModelStore(self.spark, f"{self.folder}/models")

    @property
    def outcomes(self) -> dict[str, str]:
        """The ``training.Outcome`` status of each milestone's latest training run."""
        return self.state["outcomes"]

    def initial_state(self) -> dict[str, Any]:
        return super().initial_state() | {"outcomes": {}}

    def on_milestones(self, last_offsets: dict[str, int]) -> None:
        snapshot_col = F.explode(
            get_containing_snapshots(F.col("msg_offset"), last_offsets)
        ).alias("snapshot_name")
        snapshots = self.accepted().select(
            snapshot_col, F.col("msg_offset").alias("record_no"), *FEATURES
        )
        for outcome in training.train_snapshots(
            snapshots, self.models, list(last_offsets)
        ):
            self.outcomes[outcome.snapshot_name] = outcome.status
            if outcome.status == training.FAILED:
                self.failures[outcome.snapshot_name] = outcome.error

    def run_totals(self) -> dict[str, Any]:
        return super().run_totals() | {"milestones": self.outcomes}

    def clusters(self) -> DataFrame:
        """Return the clusters of the models trained so far, with each milestone's ``message_count``."""
        message_counts = F.create_map(
            *(F.lit(value) for pair in self.milestones.items() for value in pair)
        )
        trained_names = (
            name for name, status in self.outcomes.items() if status == training.TRAINED
        )
        clusters = training.cluster_table(self.models, trained_names)
        return clusters.withColumn(
            "message_count", message_counts[F.col("snapshot_name")].cast("bigint")
        )
