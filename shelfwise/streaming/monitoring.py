"""Streaming metrics: progress, delivery counts, segment counts and feature statistics."""

import math
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.aggregates import exact_deviation, exact_mean
from shelfwise.functions.segments import RULE_FEATURES, segment_labels
from shelfwise.functions.times import utc_date
from shelfwise.operators.listings import count_segments
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.operators.messages import ACCEPTED_FILTER, REJECTED_FILTER
from shelfwise.schema import FEATURES
from shelfwise.sources.storage import Version, read_parquet_parts
from shelfwise.streaming.batches import NumberingJob
from shelfwise.streaming.topic_job import LOG_TABLE, DeduplicatingJob


class ProgressLog(NumberingJob):
    """Records the offset and timestamp of every tenth accepted message and of the latest one."""

    step = 10

    def _is_noted(self, latest_record_no: int) -> str:
        return f"record_no % {self.step} = 0 OR record_no = {latest_record_no}"

    def derive(self, numbered_df: DataFrame) -> DataFrame:
        return numbered_df.filter(self._is_noted(self.state["accepted"])).select(
            "record_no", "msg_offset", "msg_time"
        )

    def progress(self, expected_total: int | None = None) -> DataFrame:
        """Return the progress log with percentages of ``expected_total`` (default: the message count so far)."""
        latest_record_no = self.state["numbered"]
        return (
            self.table()
            .filter(self._is_noted(latest_record_no))
            .selectExpr(
                "record_no AS running_count",
                "msg_offset",
                "msg_time",
                f"try_divide(100D * record_no, {expected_total or latest_record_no}) AS percent_done",
            )
        )


class RunReport(DeduplicatingJob):
    """Stores per-batch counts of delivered, redelivered, accepted and rejected messages."""

    _SCHEMA = (
        "batch_id bigint, delivered bigint, redelivered bigint, accepted bigint, rejected bigint, "
        "first_offset bigint, last_offset bigint, first_time timestamp, last_time timestamp"
    )

    def process(self, batch_df: DataFrame, version: Version) -> None:
        super().process(batch_df, version)
        metrics = version.notes["logged"]
        self.read_parts(
            [] if metrics["highest_offset"] is None else [version.path(LOG_TABLE)]
        ).selectExpr(
            f"{self.state['batch_id']}L AS batch_id",
            f"{metrics['delivered']}L AS delivered",
            f"{metrics['delivered']}L - count(*) AS redelivered",
            f"count_if({ACCEPTED_FILTER}) AS accepted",
            f"count_if({REJECTED_FILTER}) AS rejected",
            f"min(msg_offset) FILTER (WHERE {ACCEPTED_FILTER}) AS first_offset",
            f"max(msg_offset) FILTER (WHERE {ACCEPTED_FILTER}) AS last_offset",
            f"min(msg_time) FILTER (WHERE {ACCEPTED_FILTER}) AS first_time",
            f"max(msg_time) FILTER (WHERE {ACCEPTED_FILTER}) AS last_time",
        ).write.parquet(
            version.path("counts")
        )

    def batches(self) -> DataFrame:
        """Return the stored counts, one row per batch."""
        paths = [
            version.path("counts")
            for version in self.history()
            if "logged" in version.notes
        ]
        return read_parquet_parts(self.spark, paths, self._SCHEMA)

    def totals(self) -> DataFrame:
        """Aggregate the metrics of all batches into a single row."""
        return self.batches().selectExpr(
            *(
                f"coalesce(sum({name}), 0) AS {name}"
                for name in ("delivered", "redelivered", "accepted", "rejected")
            ),
            "min(first_offset) AS first_offset",
            "max(last_offset) AS last_offset",
            "min(first_time) AS first_time",
            "max(last_time) AS last_time",
        )


class DailySegmentCounts(DeduplicatingJob):
    """Counts messages per segment and UTC date. There is no watermark, so late messages are always counted."""

    fields = RULE_FEATURES
    _SCHEMA = (
        "msg_date date, rule_name string, description string, message_count bigint"
    )

    def initial_state(self) -> dict[str, Any]:
        return super().initial_state() | {"counts_version": None}

    def on_accepted(self, accepted_df: DataFrame, version: Version) -> None:
        labelled_df = accepted_df.select(
            utc_date("msg_time").alias("msg_date"), *segment_labels()
        )
        counts_df = count_segments(labelled_df, "msg_date", "message_count")
        if self.state["counts_version"]:
            grouped_counts = counts_df.unionByName(self.counts()).groupBy(
                "msg_date", "rule_name", "description"
            )
            counts_df = grouped_counts.agg(
                F.sum("message_count").alias("message_count")
            )
        counts_df.write.parquet(version.path("counts"))
        self.state["counts_version"] = version.number

    def counts(self) -> DataFrame:
        """Return the stored message counts per segment and date."""
        version_no = self.state["counts_version"]
        return read_parquet_parts(
            self.spark,
            [self.path_in(version_no, "counts")] if version_no else [],
            self._SCHEMA,
        )


class RunningScaler(DeduplicatingJob):
    """Incrementally updates each feature's count, mean and population standard deviation (Chan et al., 1979)."""

    fields = FEATURES

    def initial_state(self) -> dict[str, Any]:
        return super().initial_state() | {
            "moments": {name: [0, 0.0, 0.0] for name in FEATURES}
        }

    def on_accepted(self, accepted_df: DataFrame, version: Version) -> None:
        agg_exprs = (
            f"struct(count({name}), {exact_mean(name)}, {exact_deviation(name, 'stddev_pop')})"
            for name in FEATURES
        )
        for name, (batch_count, batch_mean, batch_stddev) in zip(
            FEATURES, accepted_df.selectExpr(*agg_exprs).first()
        ):
            if batch_count:
                count, mean, stddev = self.state["moments"][name]
                old_weight = count / (count + batch_count)
                new_weight = batch_count / (count + batch_count)
                # To avoid overflow, never square values and apply the weights before subtracting.
                between_stddev = (
                    math.sqrt(old_weight * new_weight) * batch_mean
                    - math.sqrt(old_weight * new_weight) * mean
                )
                merged_stddev = math.hypot(
                    math.sqrt(old_weight) * stddev,
                    math.sqrt(new_weight) * batch_stddev,
                    between_stddev,
                )
                merged_mean = (
                    mean
                    if mean == batch_mean
                    else old_weight * mean + new_weight * batch_mean
                )
                self.state["moments"][name] = [
                    count + batch_count,
                    merged_mean,
                    merged_stddev,
                ]

    def figures(self) -> DataFrame:
        """Return each feature's non-null count, null count, mean and sample standard deviation (ignoring nulls)."""
        records = (
            {
                "feature": name,
                "present_count": count,
                "missing_count": self.state["accepted"] - count,
                "scale_mean": mean if count else None,
                "scale_deviation": (
                    stddev * math.sqrt(count / max(count - 1, 1)) if count else None
                ),
            }
            for name, (count, mean, stddev) in self.state["moments"].items()
        )
        schema = "feature string, present_count bigint, missing_count bigint, scale_mean double, scale_deviation double"
        return create_local_dataframe(self.spark, records, schema)
