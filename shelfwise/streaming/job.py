"""Shared lifecycle for stateful streaming jobs: exactly-once micro-batch commits, graceful shutdown and recovery."""

import copy
import json
import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwise.sources.storage import Location, Version, VersionedFolder

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.1


class ChangedSettingsError(ValueError):
    """Raised when a job is restarted with settings that differ from those in its persisted state."""


def start_query(
    writer: DataStreamWriter, folder: str, follow_every: float | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder``.

    The query triggers every ``follow_every`` seconds. If that is None, it processes the available input and stops.
    """
    if follow_every is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{round(follow_every * 1000)} milliseconds"}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


class StreamJob(ABC):
    """A ``foreachBatch`` job that commits its tables and a small ``state`` dict atomically.

    Each micro-batch writes to a new version of the job's folder and commits it with the state and the batch ID.
    Spark replays the last batch after a restart. If that batch was already committed, it is skipped; otherwise it
    is reprocessed, and the files from the failed attempt are never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._versions = VersionedFolder(spark, f"{folder}/commits")
        latest_version = next(self._versions.history(), None)
        self.state: dict[str, Any] = (
            latest_version.notes["state"] if latest_version else self.initial_state()
        )
        self._pending: Version | None = None
        self._lock = threading.RLock()
        if self.state["settings"] != self.initial_state()["settings"]:
            raise ChangedSettingsError(
                f"{folder} belongs to a job with the settings {self.state['settings']}"
            )

    def settings(self) -> dict[str, Any]:
        """Return the settings that the stored results depend on. They must not change across restarts."""
        return {}

    def initial_state(self) -> dict[str, Any]:
        """Return the state before the first batch. It must be JSON-serializable."""
        return {
            "batch_id": -1,
            "settings": json.loads(
                json.dumps({"job": type(self).__name__} | self.settings())
            ),
        }

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @cached_property
    def stream(self) -> DataFrame:
        """The memoized result of ``source()``, which has the same schema as the micro-batches."""
        return self.source()

    @abstractmethod
    def process(self, batch_df: DataFrame, version: Version) -> None:
        """Write a micro-batch to ``version`` and update ``state``."""

    def after_batch(self) -> None:
        """Run post-commit work. Also called for replayed batches, so interrupted work is retried."""

    def on_clock(self) -> None:
        """Run periodic work between batches, even when no data arrives."""

    def is_done(self) -> bool:
        """Return whether the job should stop consuming input."""
        return False

    def finish(self) -> None:
        """Flush results when a run ends or is interrupted."""

    def history(self) -> Iterator[Version]:
        """Yield the pending version, if any, then the committed versions, newest first."""
        if self._pending:
            yield self._pending
        yield from self._versions.history()

    def path_in(self, version_number: int, table_name: str) -> str:
        """Return the path of a table in the given version."""
        return (self._versions.folder(version_number) / table_name).path

    @contextmanager
    def transaction(self) -> Iterator[Version]:
        """Commit the block's writes and ``state`` changes atomically, rolling back on failure."""
        with self._lock:
            previous_state, self.state = self.state, copy.deepcopy(self.state)
            try:
                with self._versions.publish() as self._pending:
                    self._pending.notes["state"] = self.state
                    yield self._pending
            except BaseException:
                self.state = previous_state
                raise
            finally:
                self._pending = None

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch idempotently. This is the ``foreachBatch`` callback."""
        with self._lock:
            if batch_id < self.state["batch_id"]:
                raise RuntimeError(
                    f"the checkpoint in {self.folder} is older than its commits"
                )
            if batch_id > self.state["batch_id"]:
                with self.transaction() as version:
                    self.state["batch_id"] = batch_id
                    self.process(batch_df, version)
            self.after_batch()

    def run(
        self,
        follow_every: float | None = None,
        interrupt_when: Callable[[], bool] = lambda: False,
    ) -> Self:
        """Process the available input and stop, or poll for new input every ``follow_every`` seconds.

        The run is interrupted by Ctrl-C or when ``interrupt_when`` returns true. Results are flushed in either
        case, and the start time, end time and outcome are recorded under ``runs``.
        """
        start_time, outcome = datetime.now(UTC), "failed"
        try:
            query = start_query(
                self.stream.writeStream.foreachBatch(self.handle_batch),
                self.folder,
                follow_every,
            )
            try:
                stop_reason = self._await(query, interrupt_when)
            except KeyboardInterrupt:
                stop_reason = "interrupted"
            finally:
                query.stop()
            with self._lock:
                self.finish()
            outcome = stop_reason
        finally:
            self._record_run(start_time, outcome)
        return self

    def _await(self, query: StreamingQuery, interrupt_when: Callable[[], bool]) -> str:
        while not query.awaitTermination(_POLL_SECONDS):
            with self._lock:
                self.on_clock()
                if self.is_done():
                    break
                if interrupt_when():
                    return "interrupted"
        return "completed"

    def run_totals(self) -> dict[str, Any]:
        """Return the metrics to include in the run record."""
        return {"batches": self.state["batch_id"] + 1}

    def _record_run(self, start_time: datetime, outcome: str) -> None:
        end_time = datetime.now(UTC)
        record = {
            "outcome": outcome,
            "started": start_time.isoformat(),
            "ended": end_time.isoformat(),
            "seconds": (end_time - start_time).total_seconds(),
            **self.run_totals(),
        }
        log.info("%s: %s", type(self).__name__, record)
        Location(
            self.spark, f"{self.folder}/runs/{start_time:%Y%m%dT%H%M%S%f}.json"
        ).write_json(record)

    def runs(self) -> list[dict[str, Any]]:
        """Return all run records in the job's folder, oldest first."""
        runs_folder = Location(self.spark, f"{self.folder}/runs")
        return [
            (runs_folder / name).read_json()
            for name in runs_folder.children()
            if name.endswith(".json")
        ]
