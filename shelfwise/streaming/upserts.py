"""Upsert tables that keep the latest row per key, and the streaming jobs built on them."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import listings, messages, uploads
from shelfwise.operators.balancing import spread
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.plans.loading import store_uploads
from shelfwise.schema import FEATURES
from shelfwise.sources.storage import Version, read_parquet_parts
from shelfwise.streaming.job import StreamJob
from shelfwise.streaming.topic_job import TopicJob


@dataclass(frozen=True)
class UpsertTable:
    """A streaming job's merge-on-read table, which keeps the row with the highest ``order`` value per ``key``.

    Rewriting the whole table on every batch would get more expensive as the stream runs. Instead, a batch is
    compacted only with parts that span no more batches than the merge has accumulated so far. Each row is therefore
    rewritten a logarithmic number of times, and reads merge a logarithmic number of parts.
    """

    job: StreamJob
    name: str
    schema: str
    key: str
    order: str

    def _parts(self) -> list[dict[str, int]]:
        return self.job.state.get(self.name, [])

    def _stored(self, parts: list[dict[str, int]]) -> DataFrame:
        paths = [self.job.path_in(part["version"], self.name) for part in parts]
        return read_parquet_parts(self.job.spark, paths, self.schema)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(
            F.struct(*(name for name in df.columns if name != self.key)), self.order
        )
        return (
            df.groupBy(self.key)
            .agg(latest_row.alias("winner"))
            .select(self.key, "winner.*")
        )

    def upsert(self, updates_df: DataFrame, version: Version) -> None:
        """Upsert rows into the table within the job's open transaction."""
        remaining_parts = list(self._parts())
        parts_to_compact = []
        batch_count = 1
        while remaining_parts and remaining_parts[-1]["batches"] <= batch_count:
            parts_to_compact.append(remaining_parts.pop())
            batch_count += parts_to_compact[-1]["batches"]
        self._newest(
            self._stored(parts_to_compact).unionByName(updates_df)
        ).write.parquet(version.path(self.name))
        self.job.state[self.name] = [
            *remaining_parts,
            {"version": version.number, "batches": batch_count},
        ]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._stored(self._parts())
        return self._newest(df) if len(self._parts()) > 1 else df


class LatestListings(TopicJob):
    """Keeps the accepted message with the highest offset per product, including its null values.

    Redeliveries cannot change the highest offset, so this job needs no deduplication log.
    """

    _FIELDS = ("product_name", "category", *FEATURES)
    _SCHEMA = (
        "msg_key string, msg_offset bigint, msg_time timestamp, product_name string, category string, "
        + ", ".join(f"{name} double" for name in FEATURES)
    )

    @property
    def table(self) -> UpsertTable:
        """The upsert table of current listings."""
        return UpsertTable(
            self, "listings", self._SCHEMA, key="msg_key", order="msg_offset"
        )

    def source(self) -> DataFrame:
        return super().source().filter("msg_key IS NOT NULL")

    def process(self, batch_df: DataFrame, version: Version) -> None:
        self.table.upsert(messages.accepted(spread(batch_df), self._FIELDS), version)


class UploadIngest(StreamJob):
    """Ingests and cleans uploaded files. The latest valid upload of a file name supersedes earlier ones.

    Records are written once. Replacing a file upserts one row in a small table that maps each file name to its
    current upload, and reads return only the records of current uploads.
    """

    def __init__(self, spark: SparkSession, files_df: DataFrame, folder: str):
        super().__init__(spark, folder)
        self._files = files_df
        self._current = UpsertTable(
            self,
            "current_files",
            "file_name string, file_id bigint",
            "file_name",
            "file_id",
        )

    def source(self) -> DataFrame:
        return self._files

    def process(self, batch_df: DataFrame, version: Version) -> None:
        version.notes["loaded"] = store_uploads(
            batch_df, version.path("records"), listings.clean
        )
        self._current.upsert(uploads.get_valid_files(self._stored([version])), version)

    def _stored(self, versions: Iterable[Version]) -> DataFrame:
        schema = listings.clean(
            create_local_dataframe(self.spark, [], uploads.PARSED_UPLOAD_SCHEMA)
        ).schema
        return read_parquet_parts(
            self.spark, [version.path("records") for version in versions], schema
        )

    def listings(self) -> DataFrame:
        """Return the cleaned records from the current upload of each file name."""
        records_df = uploads.get_valid_records(self._stored(self.history()))
        return records_df.join(
            self._current.read(), ["file_name", "file_id"], "left_semi"
        )

    def set_aside(self) -> DataFrame:
        """Return the rejected files and records with their rejection reasons."""
        return uploads.set_aside(self._stored(self.history()))
