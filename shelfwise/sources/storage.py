"""Hadoop file system helpers and versioned outputs that are replaced without deleting data.

A job writes each output to a new version folder and then publishes it with a commit marker. Readers use the
latest marker, so they never see a partial write and a failed run leaves the previous version in place.
"""

import hashlib
import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_COMMIT_MARKER = "_published.json"


def to_safe_folder_name(name: str) -> str:
    """Convert a data value to a folder name, keeping simple lowercase identifiers and hashing anything else.

    The result is valid and distinct on every file system, even if the input is empty, very long, ``..`` or non-ASCII.
    """
    return (
        name
        if re.fullmatch(r"[a-z][a-z0-9_-]{0,63}", name)
        else f"0x{hashlib.sha256(name.encode()).hexdigest()}"
    )


class Location:
    """A file or folder path, with metadata operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        file_system, path = self._resolve()
        return file_system.isDirectory(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of any file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Parse this file as JSON."""
        return json.loads(self.read_bytes())

    def write_json(self, document: Any) -> None:
        """Write JSON atomically by renaming a temporary file. Raise ``FileExistsError`` if the target exists."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was written by another run")


@dataclass
class Version:
    """A numbered version of an output. ``notes`` is the metadata stored in its commit marker."""

    number: int
    location: Location
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of a table or file in this version."""
        return (self.location / name).path


class VersionedFolder:
    """A versioned output folder that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self._last_number: int | None = None

    def folder(self, number: int) -> Location:
        """Return the folder for a version number."""
        return self.root / f"v{number:08d}"

    def _highest_number(self) -> int:
        if self._last_number is None:
            numbers = [
                int(name[1:])
                for name in self.root.children()
                if re.fullmatch(r"v\d{8,}", name)
            ]
            self._last_number = max(numbers, default=0)
        while self.folder(self._last_number + 1).exists():
            self._last_number += 1
        return self._last_number

    def history(self) -> Iterator[Version]:
        """Yield published versions, newest first. Commit markers are read lazily and not cached."""
        for number in range(self._highest_number(), 0, -1):
            marker = self.folder(number) / _COMMIT_MARKER
            if marker.exists():
                yield Version(number, self.folder(number), marker.read_json())

    def latest(self) -> Version:
        """Return the latest published version."""
        for version in self.history():
            return version
        raise FileNotFoundError(f"nothing has been published in {self.root.path}")

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a new version and commit it if the block exits without an exception."""
        number = self._highest_number() + 1
        version = Version(number, self.folder(number))
        yield version
        (version.location / _COMMIT_MARKER).write_json(version.notes)


def read_parquet_parts(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Recursively read the Parquet files under zero or more folders."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to a new Parquet folder and read them back to truncate their lineage."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def publish_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a new version of the table in ``folder`` and read it back."""
    with VersionedFolder(rows.sparkSession, folder).publish() as version:
        return write_and_read(rows, version.path("table"), partition_by)


def get_published_path(spark: SparkSession, folder: str) -> str:
    """Return the Parquet path of the latest table that ``publish_table`` wrote to ``folder``."""
    return VersionedFolder(spark, folder).latest().path("table")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest table that ``publish_table`` wrote to ``folder``."""
    return spark.read.parquet(get_published_path(spark, folder))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory, configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared checkpoint directory, so they are computed once and survive executor loss."""
    return write_and_read(rows, new_scratch_path(rows.sparkSession, "materialized"))
