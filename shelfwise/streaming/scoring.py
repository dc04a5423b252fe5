"""Streaming model jobs: message scoring, daily cluster center updates and request handling."""

import logging
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.clustering.given_centers import update_centers
from shelfwise.clustering.model import Model
from shelfwise.clustering.scaling import filter_complete_rows
from shelfwise.functions.columns import unpack_array
from shelfwise.functions.times import utc_date
from shelfwise.operators import requests
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.operators.messages import ACCEPTED_FILTER
from shelfwise.schema import FEATURES, build_feature_schema
from shelfwise.sources.storage import Location, Version
from shelfwise.sources.topics import EARLIEST, Position, Topic
from shelfwise.streaming.job import start_query
from shelfwise.streaming.topic_job import (
    LOG_TABLE,
    DeduplicatingJob,
    min_or_max_non_null,
)
from shelfwise.streaming.upserts import UpsertTable

log = logging.getLogger(__name__)

_RESPONSE_SCHEMA = "request_id bigint, status int, item_count int, response_body string"


class MessageScorer(DeduplicatingJob):
    """Scores every message with a fixed, pretrained model. Scores are stored directly in the message log."""

    fields = FEATURES
    SCHEMA = "msg_offset bigint, msg_key string, cluster_id int, squared_distance double, filled_cells int"
    _SCORE = ("cluster_id", "squared_distance", "filled_cells")

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        model: Model,
        start: Position = EARLIEST,
    ):
        self.model = model
        super().__init__(spark, topic, folder, start)

    def settings(self) -> dict[str, Any]:
        return {"model": self.model.parameters()}

    def prepare(self, decoded_df: DataFrame) -> DataFrame:
        return self.model.transform(decoded_df).select(
            *decoded_df.drop(*FEATURES).columns, *self._SCORE
        )

    def scores(self) -> DataFrame:
        """Return the score of every accepted message."""
        return self.accepted().select("msg_offset", "msg_key", *self._SCORE)


class OnlineKMeans(DeduplicatingJob):
    """Updates cluster centers one UTC date at a time. Each center is the running mean of its assigned messages.

    A date is processed once a message dated more than ``lateness`` after it arrives, or when the run ends. Centers
    are snapshotted after every date, so a message beyond the allowed lateness only requires reprocessing from its
    own date onward. Reprocessing is deferred until the next date closes, so that a steady flow of late messages
    does not trigger it on every batch.

    The state tracks only the latest date seen, the last processed date with its resulting ``clusters``, and the
    earliest stale date.
    """

    fields = FEATURES
    partition_by = ("msg_date",)
    SCHEMA = f"msg_date date, cluster_id int, day_count bigint, total_count bigint, {build_feature_schema('center')}"
    _STORED = (
        "msg_date string, version int, "
        "clusters array<struct<cluster_id: int, day_count: bigint, total_count: bigint, center: array<double>>>"
    )

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        model: Model,
        lateness: timedelta = timedelta(days=2),
        start: Position = EARLIEST,
    ):
        self.model = model
        self.lateness = lateness
        super().__init__(spark, topic, folder, start)

    def settings(self) -> dict[str, Any]:
        return {"model": self.model.parameters()}

    def initial_state(self) -> dict[str, Any]:
        return super().initial_state() | {
            "latest_day": None,
            "taken_up_to": "",
            "stale_from": None,
            "clusters": None,
        }

    @property
    def _after_each_date(self) -> UpsertTable:
        return UpsertTable(
            self, "centers", self._STORED, key="msg_date", order="version"
        )

    def prepare(self, decoded_df: DataFrame) -> DataFrame:
        return decoded_df.withColumn("msg_date", utc_date("msg_time"))

    def on_accepted(self, accepted_df: DataFrame, version: Version) -> None:
        batch_dates = self._folders_by_date([version.path(LOG_TABLE)])
        self.state["latest_day"] = min_or_max_non_null(
            max, self.state["latest_day"], *batch_dates
        )
        self.state["stale_from"] = min_or_max_non_null(
            min, self.state["stale_from"], *batch_dates
        )

    def after_batch(self) -> None:
        stale_dates = self._stale_dates()
        latest_date = (
            date.fromisoformat(self.state["latest_day"]) if stale_dates else None
        )
        closed_dates = {
            day: paths
            for day, paths in stale_dates.items()
            if latest_date - date.fromisoformat(day) > self.lateness
        }
        if max(closed_dates, default="") > self.state["taken_up_to"]:
            self._advance(
                closed_dates,
                stale_from=min(stale_dates.keys() - closed_dates.keys(), default=None),
            )

    def finish(self) -> None:
        if stale_dates := self._stale_dates():
            self._advance(stale_dates, stale_from=None)

    def _folders_by_date(self, part_paths: list[str]) -> dict[str, list[str]]:
        paths_by_date: dict[str, list[str]] = {}
        for part_path in part_paths:
            for name in Location(self.spark, part_path).children():
                if name.startswith("msg_date="):
                    paths_by_date.setdefault(name.removeprefix("msg_date="), []).append(
                        f"{part_path}/{name}"
                    )
        return paths_by_date

    def _stale_dates(self) -> dict[str, list[str]]:
        """Return the log partition paths for each date that needs processing, in date order."""
        stale_from = self.state["stale_from"]
        paths_by_date = (
            self._folders_by_date(self.paths_of(self.parts)) if stale_from else {}
        )
        return {
            day: paths_by_date[day]
            for day in sorted(paths_by_date)
            if day >= stale_from
        }

    def _advance(
        self, paths_by_date: dict[str, list[str]], stale_from: str | None
    ) -> None:
        with self.transaction() as version:
            clusters, records = self._clusters_before(min(paths_by_date)), []
            for day, paths in paths_by_date.items():
                if updated_clusters := self._take_up(day, paths, clusters):
                    clusters = updated_clusters
                    records.append(
                        {
                            "msg_date": day,
                            "version": version.number,
                            "clusters": clusters,
                        }
                    )
            self._after_each_date.upsert(
                create_local_dataframe(self.spark, records, self._STORED), version
            )
            self.state.update(
                clusters=clusters, stale_from=stale_from, taken_up_to=max(paths_by_date)
            )

    def _clusters_before(self, day: str) -> list[dict[str, Any]]:
        clusters = self.state["clusters"]
        if day <= self.state["taken_up_to"]:
            prior_snapshots_df = self._after_each_date.read().filter(
                F.col("msg_date") < day
            )
            (clusters,) = (
                prior_snapshots_df.agg(F.max_by("clusters", "msg_date"))
                .toArrow()[0]
                .to_pylist()
            )
        return clusters or [
            {"total_count": 0, "center": center} for center in self.model.centers
        ]

    def _take_up(
        self, day: str, paths: list[str], clusters: list[dict[str, Any]]
    ) -> list[dict[str, Any]]:
        """Return the clusters updated with one date's messages, or an empty list if no message has all features."""
        scaled_df = self.model.scaler.transform(
            filter_complete_rows(
                self.read_parts(paths).filter(ACCEPTED_FILTER), FEATURES
            )
        )
        updates = update_centers(
            scaled_df, FEATURES, [cluster["center"] for cluster in clusters]
        )
        updated_clusters = []
        log.info(
            "%s: %s messages per centre", day, [update.row_count for update in updates]
        )
        for cluster, update in zip(clusters, updates):
            total_count = cluster["total_count"] + update.row_count
            weight = update.row_count / max(total_count, 1)
            center = [
                old + weight * (new - old)
                for old, new in zip(cluster["center"], update.center)
            ]
            counts = {"day_count": update.row_count, "total_count": total_count}
            updated_clusters.append(
                {"cluster_id": update.cluster_id, **counts, "center": center}
            )
        return updated_clusters if any(update.row_count for update in updates) else []

    def centers(self) -> DataFrame:
        """Return the cluster centers as of each date that had at least one message with all features."""
        clusters_df = self._after_each_date.read().select(
            F.col("msg_date").cast("date"), F.inline("clusters")
        )
        return clusters_df.select(
            "*", *unpack_array("center", "center", FEATURES)
        ).drop("center")


def start_response_stream(
    requests_df: DataFrame, folder: str, follow_every: float | None = None
) -> StreamingQuery:
    """Start a query that writes one response per request. The file sink is exactly-once, even across restarts."""
    writer = (
        requests.build_responses(requests_df)
        .writeStream.format("parquet")
        .option("path", f"{folder}/responses")
    )
    return start_query(writer, folder, follow_every)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses committed by ``start_response_stream``."""
    return spark.read.schema(_RESPONSE_SCHEMA).parquet(f"{folder}/responses")
