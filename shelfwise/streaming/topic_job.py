"""Base classes for topic consumers, with a persisted start position and a message log deduplicated by offset."""

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.columns import array_literal
from shelfwise.operators import messages
from shelfwise.operators.balancing import spread
from shelfwise.operators.messages import ACCEPTED_FILTER, REJECTED_FILTER
from shelfwise.operators.ranking import ContiguousRowNumberer, RowNumberer
from shelfwise.schema import FEATURES, MESSAGE_FIELDS
from shelfwise.sources.storage import Version, read_parquet_parts
from shelfwise.sources.topics import EARLIEST, InSourceOrder, Position, Topic
from shelfwise.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Batch output is partitioned by whether a message is late, i.e. at or below the highest offset of earlier batches.
_BATCH_TABLE = "messages"
_LATE_MESSAGES_TABLE = f"{_BATCH_TABLE}/behind=true"
LOG_TABLE = f"{_BATCH_TABLE}/behind=false"
_COMPACTED_TABLE = "merged"

# Compaction is triggered once the log has this many small parts of similar size.
PARTS_PER_COMPACTION = 8
SMALL_PART_ROWS = 2_000_000

# Log files are sorted by offset, so offset filters can skip Parquet pages. The default of 20,000 rows per page is
# too coarse for page skipping to be effective.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}
# Late messages count as sparse when the candidate log parts have more than this many rows per late message.
_SPARSE_LATE_MESSAGE_RATIO = 2

# A micro-batch expands to many times its on-disk size, so shuffle it into this many partitions per core.
_SHUFFLE_PARTITIONS_PER_CORE = 8
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Metrics tracked per batch and for the whole log.
_COUNT_METRICS = ("accepted", "rejected", "text_bytes")
_MIN_MAX_METRICS = {
    "lowest_offset": min,
    "highest_offset": max,
    "first_accepted": min,
    "last_accepted": max,
}


def min_or_max_non_null(agg_func: Callable, *values: Any) -> Any:
    """Apply ``min`` or ``max`` to the non-null values, returning None if there are none."""
    return agg_func((value for value in values if value is not None), default=None)


def _merge_metrics(totals: dict[str, Any], metrics: dict[str, Any]) -> None:
    totals.update({name: totals[name] + metrics[name] for name in _COUNT_METRICS})
    totals.update(
        {
            name: min_or_max_non_null(agg_func, totals[name], metrics[name])
            for name, agg_func in _MIN_MAX_METRICS.items()
        }
    )


def _configure_shuffle_partitions(batch_df: DataFrame) -> None:
    """Raise the initial shuffle partition count in the stream's session. AQE coalesces small partitions."""
    session = batch_df.sparkSession
    current_partitions = session.conf.get(
        _INITIAL_PARTITIONS_KEY, None
    ) or session.conf.get("spark.sql.shuffle.partitions")
    min_partitions = (
        _SHUFFLE_PARTITIONS_PER_CORE * session.sparkContext.defaultParallelism
    )
    session.conf.set(
        _INITIAL_PARTITIONS_KEY, max(int(current_partitions), min_partitions)
    )


@dataclass(frozen=True)
class LogPart:
    """Metadata for one part of the message log: its version, table, offset range and row counts."""

    version: int
    table: str
    lowest: int
    highest: int
    rows: int
    accepted: int

    @property
    def size_class(self) -> int:
        """The compaction tier. Row counts within a tier differ by less than a factor of ``PARTS_PER_COMPACTION``."""
        return int(math.log2(self.rows) / math.log2(PARTS_PER_COMPACTION))


def _prune_parts_by_offset(
    parts: list[LogPart], offsets_df: DataFrame
) -> list[LogPart]:
    """Return the parts that may contain any ``msg_offset`` in ``offsets_df``, based on their offset ranges."""
    if len(parts) < 2:
        return parts
    ranges = [asdict(part) | {"place": index} for index, part in enumerate(parts)]
    candidates = array_literal(
        ranges, "array<struct<place: int, lowest: bigint, highest: bigint>>"
    )
    matches = F.filter(
        candidates,
        lambda part: F.col("msg_offset").between(part["lowest"], part["highest"]),
    )
    return [
        parts[index]
        for (index,) in offsets_df.select(F.explode(matches["place"]))
        .distinct()
        .collect()
    ]


class TopicJob(StreamJob):
    """Consumes a topic. The first run begins at ``start``; later runs resume from the checkpoint."""

    def __init__(
        self, spark: SparkSession, topic: Topic, folder: str, start: Position = EARLIEST
    ):
        self.topic = topic
        super().__init__(spark, folder)
        if start != EARLIEST and not any(self.history()):
            with self.transaction():
                self.state["start"] = topic.pin(start)

    def initial_state(self) -> dict[str, Any]:
        state = super().initial_state()
        state["settings"]["source_order"] = isinstance(self.topic, InSourceOrder)
        return state | {"start": EARLIEST}

    def source(self) -> DataFrame:
        return self.topic.read_stream(self.state["start"])


class DeduplicatingJob(TopicJob):
    """Decodes a topic into a log deduplicated by offset. Rejected messages retain their raw bytes.

    Spark's streaming ``dropDuplicates`` is unsuitable here. Redeliveries can arrive arbitrarily late, so a watermark
    would drop messages, while the state store would grow unbounded without one. All duplicates of an offset would
    also go to a single task. Instead, batches are deduplicated against the log itself: only late messages (at or
    below the highest offset seen) are looked up, and only in parts whose offset range could contain them. A topic
    that arrives in order needs no lookups.

    The state lists the log's ``parts``. Each batch records its metrics in ``version.notes["logged"]``: the number of
    rows ``delivered``, the number of new offsets ``accepted`` and ``rejected``, and their minimum and maximum.
    """

    #: The payload fields to decode and log.
    fields: Sequence[str] = ()
    #: Partition columns of the log, added by ``prepare``.
    partition_by: Sequence[str] = ()

    _ranking: RowNumberer | None = None

    def initial_state(self) -> dict[str, Any]:
        return (
            super().initial_state()
            | dict.fromkeys(_COUNT_METRICS, 0)
            | dict.fromkeys(_MIN_MAX_METRICS)
            | {"parts": []}
        )

    @property
    def parts(self) -> list[LogPart]:
        """The tables that make up the log."""
        return [LogPart(**part) for part in self.state["parts"]]

    @property
    def message_bytes(self) -> int:
        """The average size in bytes of the logged text per accepted message."""
        return self.state["text_bytes"] // max(self.state["accepted"], 1)

    def prepare(self, decoded_df: DataFrame) -> DataFrame:
        """Transform each decoded message into exactly one log row."""
        return decoded_df

    def rows_to_log(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's prepared messages, deduplicated by offset and partitioned for writing."""
        return self._rebalanced(self._decode(batch_df))

    def on_accepted(self, accepted_df: DataFrame, version: Version) -> None:
        """Process the accepted messages that the current batch added to the log."""

    def process(self, batch_df: DataFrame, version: Version) -> None:
        self._merge_small_parts(version)
        if self.fields == MESSAGE_FIELDS:
            _configure_shuffle_partitions(batch_df)
        metrics = self._store(
            self.rows_to_log(batch_df), version, behind=self.state["highest_offset"]
        )
        late_count = metrics.pop("stragglers")
        min_late_offset = metrics.pop("lowest_straggler")
        if late_count:
            unseen_df = self._unseen_stragglers(version, late_count, min_late_offset)
            _merge_metrics(metrics, self._store(self._rebalanced(unseen_df), version))

        version.notes["logged"] = metrics
        _merge_metrics(self.state, metrics)
        if row_count := metrics["accepted"] + metrics["rejected"]:
            offset_range = metrics["lowest_offset"], metrics["highest_offset"]
            self.state["parts"].append(
                asdict(
                    LogPart(
                        version.number,
                        LOG_TABLE,
                        *offset_range,
                        row_count,
                        metrics["accepted"],
                    )
                )
            )
        log.info(
            "batch %(batch_id)d: %(accepted)d messages accepted and %(rejected)d rejected so far",
            self.state,
        )
        if metrics["accepted"]:
            self.on_accepted(
                messages.filter_accepted(self.read_parts([version.path(LOG_TABLE)])),
                version,
            )

    def _merge_small_parts(self, version: Version) -> None:
        """Run size-tiered compaction to keep the number of small parts logarithmic in the number of batches."""
        parts_by_tier: dict[int, list[LogPart]] = {}
        for part in self.parts:
            if part.rows < SMALL_PART_ROWS:
                parts_by_tier.setdefault(part.size_class, []).append(part)
        parts_to_compact = max(parts_by_tier.values(), key=len, default=[])
        if len(parts_to_compact) < PARTS_PER_COMPACTION:
            return
        reader = self.spark.read.schema(self._log_schema)
        merged_df = reduce(
            DataFrame.unionByName, map(reader.parquet, self.paths_of(parts_to_compact))
        )
        sorted_df = merged_df.hint(
            "rebalance", *self.partition_by
        ).sortWithinPartitions(*self.partition_by, "msg_offset")
        sorted_df.write.options(**_SMALL_PAGE_OPTIONS).partitionBy(
            *self.partition_by
        ).parquet(version.path(_COMPACTED_TABLE))
        offset_range = min(part.lowest for part in parts_to_compact), max(
            part.highest for part in parts_to_compact
        )
        counts = sum(part.rows for part in parts_to_compact), sum(
            part.accepted for part in parts_to_compact
        )
        remaining_parts = [part for part in self.parts if part not in parts_to_compact]
        self.state["parts"] = list(
            map(
                asdict,
                [
                    *remaining_parts,
                    LogPart(version.number, _COMPACTED_TABLE, *offset_range, *counts),
                ],
            )
        )

    def _decode(self, batch_df: DataFrame) -> DataFrame:
        # Deduplicate full payloads first to avoid parsing duplicates. For a few fields, parse first to shuffle less.
        if self.fields == MESSAGE_FIELDS:
            return self.prepare(
                messages.validate_messages(
                    messages.count_deliveries(batch_df), self.fields
                )
            )
        return self.prepare(
            messages.count_deliveries(
                messages.validate_messages(spread(batch_df), self.fields)
            )
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        # Rebalancing keeps the file count per partition low while still splitting skewed partitions.
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    @cached_property
    def _log_schema(self) -> StructType:
        return self._decode(self.stream).schema

    def _store(
        self, df: DataFrame, version: Version, behind: int | None = None
    ) -> dict[str, Any]:
        """Write rows to the log and return metrics. Late rows (at or below offset ``behind``) are staged separately."""
        is_late = "false" if behind is None else f"msg_offset <= {behind}"
        text_sizes = (
            f"coalesce(octet_length(`{name}`), 0)"
            for name in self.fields
            if name not in FEATURES
        )
        # Metrics observed in the write stage are counted once per task, even if the task is retried.
        observation = Observation()
        df = df.observe(
            observation,
            F.expr("coalesce(sum(deliveries), 0) AS delivered"),
            F.expr(f"count_if({ACCEPTED_FILTER} AND NOT {is_late}) AS accepted"),
            F.expr(f"count_if({REJECTED_FILTER} AND NOT {is_late}) AS rejected"),
            F.expr(
                f"min(IF({ACCEPTED_FILTER} AND NOT {is_late}, msg_offset, NULL)) AS first_accepted"
            ),
            F.expr(
                f"max(IF({ACCEPTED_FILTER} AND NOT {is_late}, msg_offset, NULL)) AS last_accepted"
            ),
            F.expr(
                f"coalesce(sum(IF({is_late}, 0L, {' + '.join(['0L', *text_sizes])})), 0) AS text_bytes"
            ),
            F.expr(f"min(IF({is_late}, NULL, msg_offset)) AS lowest_offset"),
            F.expr(f"max(IF({is_late}, NULL, msg_offset)) AS highest_offset"),
            F.expr(f"count_if({is_late}) AS stragglers"),
            F.expr(f"min(IF({is_late}, msg_offset, NULL)) AS lowest_straggler"),
        )
        if behind is None:
            df.write.options(**_SMALL_PAGE_OPTIONS).parquet(
                version.path(LOG_TABLE), "append", list(self.partition_by) or None
            )
        else:
            writer = df.withColumn("behind", F.expr(is_late)).write.options(
                **_SMALL_PAGE_OPTIONS
            )
            writer.partitionBy("behind", *self.partition_by).parquet(
                version.path(_BATCH_TABLE)
            )
        return observation.get

    def _unseen_stragglers(
        self, version: Version, late_count: int, min_late_offset: int
    ) -> DataFrame:
        late_df = self.spark.read.schema(self._log_schema).parquet(
            version.path(_LATE_MESSAGES_TABLE)
        )
        candidate_parts = _prune_parts_by_offset(
            self.parts_reaching(min_late_offset), late_df
        )
        existing_df = self.read_parts(self.paths_of(candidate_parts)).filter(
            F.col("msg_offset") >= min_late_offset
        )
        if (
            sum(part.rows for part in candidate_parts)
            > _SPARSE_LATE_MESSAGE_RATIO * late_count
        ):
            # The semi-join lets Spark broadcast a small set of late messages instead of shuffling the log.
            existing_df = existing_df.join(late_df, "msg_offset", "left_semi")
        return late_df.join(existing_df, "msg_offset", "left_anti")

    def paths_of(self, parts: Iterable[LogPart]) -> list[str]:
        """Return the paths of the given log parts."""
        return [self.path_in(part.version, part.table) for part in parts]

    def read_parts(self, paths: Sequence[str]) -> DataFrame:
        """Read the given log paths, excluding the partition columns and ``deliveries``."""
        excluded_columns = {"deliveries", *self.partition_by}
        schema = StructType(
            [field for field in self._log_schema if field.name not in excluded_columns]
        )
        return read_parquet_parts(self.spark, paths, schema)

    def parts_reaching(self, min_offset: int | None) -> list[LogPart]:
        """Return the parts with offsets at or above ``min_offset``, or all parts if it is None."""
        return [
            part
            for part in self.parts
            if min_offset is None or part.highest >= min_offset
        ]

    def logged(self, since: int | None = None) -> DataFrame:
        """Read the log, optionally starting at offset ``since`` (inclusive)."""
        log_df = self.read_parts(self.paths_of(self.parts_reaching(since)))
        return log_df if since is None else log_df.filter(F.col("msg_offset") >= since)

    def accepted(self, since: int | None = None) -> DataFrame:
        """Return the accepted messages in the log."""
        return messages.filter_accepted(self.logged(since))

    def ranking(self) -> RowNumberer | ContiguousRowNumberer:
        """Return a row numberer for accepted messages in offset order, recomputing it only when the log has grown."""
        total = self.state["accepted"]
        first_offset = self.state["first_accepted"]
        last_offset = self.state["last_accepted"]
        if total and last_offset - first_offset + 1 == total:
            return ContiguousRowNumberer(
                self.accepted(), "msg_offset", first_offset, total
            )
        if self._ranking is None or self._ranking.total != total:
            bounds = (first_offset, last_offset) if total else None
            self._ranking = RowNumberer(
                self.accepted(), ["msg_offset"], total, self.message_bytes, bounds
            )
        return self._ranking

    def quarantine(self) -> DataFrame:
        """Return the rejected messages in the log, with their rejection reason and raw bytes."""
        return (
            self.logged()
            .filter(REJECTED_FILTER)
            .select("msg_offset", "msg_key", "msg_time", "reason", "msg_value")
        )

    def run_totals(self) -> dict[str, Any]:
        return super().run_totals() | {
            "accepted": self.state["accepted"],
            "rejected": self.state["rejected"],
        }
