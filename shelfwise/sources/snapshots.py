"""CSV snapshots, written by the consumer and read by training."""

import csv
import io
import posixpath
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, reduce
from itertools import groupby
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.schema import SOURCE_COLUMNS, SOURCE_SCHEMA
from shelfwise.sources.storage import Location, VersionedFolder, to_safe_folder_name

_SCHEMA = f"record_no bigint, {SOURCE_SCHEMA}, timestamp string, snapshot_name string"
_FIRST_READ_BYTES = 4 << 10
_TERMINATED_RECORD_PATTERN = re.compile(r'[\r\n]*+(?:[^"\r\n]++|"[^"]*+")++[\r\n]')

# Maps numbered file names to the three standard snapshot names.
_SNAPSHOT_NAME_ALIASES = {"model_1": "small", "model_2": "medium", "model_3": "full"}

# Multiline CSV is not splittable, so limit each file to roughly the size of one scan task.
_FILE_BYTES = 256 << 20
# Record size excluding text: the record number, features, quotes and delimiters.
_RECORD_OVERHEAD_BYTES = 100

# Spark's defaults escape with a backslash and trim whitespace, which shifts columns and alters values.
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {"quoteAll": True, "lineSep": "\n", **_RFC_4180_OPTIONS}
# By default, the reader treats a NUL in a quoted field as an escape character.
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
    **_RFC_4180_OPTIONS,
}


class SnapshotSource(Protocol):
    """A set of named CSV snapshots."""

    def headers(self) -> dict[str, list[str]]:
        """Return the column names available in each snapshot."""

    def read(self) -> DataFrame:
        """Read all rows as strings, with ``snapshot_name`` and ``record_no``. A malformed record fails the read."""


class SnapshotStore:
    """Stores a consumer's snapshots, one CSV folder each, with ``record_no`` and the 17 message fields."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._versions = VersionedFolder(spark, folder)

    def replace(
        self,
        names: Iterable[str],
        snapshots: DataFrame,
        keep_others: bool = False,
        text_bytes: int = 1_000,
    ) -> None:
        """Publish a new version of the named snapshots, partitioned by ``snapshot_name``.

        ``text_bytes`` is the average text size per record and determines the maximum number of records per file.
        """
        names = list(names)
        output_df = snapshots.selectExpr(
            "snapshot_name", "record_no", *SOURCE_COLUMNS, "timestamp"
        )
        writer = _rename_snapshots(
            output_df, {name: to_safe_folder_name(name) for name in names}
        ).write.partitionBy("snapshot_name")
        retained_versions = self._written_in() if keep_others else {}
        with self._versions.publish() as version:
            records_per_file = max(
                _FILE_BYTES // (text_bytes + _RECORD_OVERHEAD_BYTES), 1
            )
            writer.options(
                maxRecordsPerFile=records_per_file, **_CSV_WRITE_OPTIONS
            ).csv(version.path("csv"))
            version.notes["written_in"] = retained_versions | dict.fromkeys(
                names, version.number
            )

    def _written_in(self) -> dict[str, int]:
        """Map each current snapshot to the number of the version that contains it."""
        return next(
            (version.notes["written_in"] for version in self._versions.history()), {}
        )

    def folders(self) -> dict[str, Location]:
        """Return the current folder of each snapshot."""
        return {
            name: self._versions.folder(version_number)
            / f"csv/snapshot_name={to_safe_folder_name(name)}"
            for name, version_number in self._written_in().items()
        }

    def headers(self) -> dict[str, list[str]]:
        return {
            name: next(map(_read_header, _files(folder)), [])
            for name, folder in self.folders().items()
        }

    def read(self) -> DataFrame:
        folders = self.folders()
        reader = self.spark.read.schema(_SCHEMA).options(
            lineSep="\n", enforceSchema=False, **_CSV_READ_OPTIONS
        )
        paths = sorted(folder.path for folder in folders.values())
        dfs = [
            reader.option("basePath", base).csv(list(group))
            for base, group in groupby(paths, posixpath.dirname)
        ]
        return _rename_snapshots(
            _union_by_name(self.spark, dfs),
            {to_safe_folder_name(name): name for name in folders},
        )


class ExternalSnapshotSource:
    """Reads externally produced snapshots, each a CSV file or folder. Column order may differ between files."""

    def __init__(self, spark: SparkSession, locations: Mapping[str, Location]):
        self.spark = spark
        self.locations = dict(locations)

    @cached_property
    def _layouts(self) -> dict[str, dict[tuple[str, ...], list[str]]]:
        """The paths of each snapshot's non-empty files, grouped by header."""
        layouts = {name: {} for name in self.locations}
        for name, location in self.locations.items():
            for file in _files(location):
                if header := tuple(_read_header(file)):
                    layouts[name].setdefault(header, []).append(file.path)
        return layouts

    def headers(self) -> dict[str, list[str]]:
        return {
            name: [
                column
                for column in next(iter(headers), ())
                if all(column in header for header in headers)
            ]
            for name, headers in self._layouts.items()
        }

    def read(self) -> DataFrame:
        return _union_by_name(
            self.spark,
            [
                self._read_snapshot(name)
                for name, layouts in self._layouts.items()
                if layouts
            ],
        )

    def _read_snapshot(self, name: str) -> DataFrame:
        df = _union_by_name(
            self.spark,
            [self._read_files(*layout) for layout in self._layouts[name].items()],
        )
        # These files have no record numbers. The generated IDs have gaps, but training only needs them to be unique.
        return df.select(
            F.monotonically_increasing_id().alias("record_no"),
            "*",
            F.lit(name).alias("snapshot_name"),
        )

    def _read_files(self, header: Sequence[str], paths: list[str]) -> DataFrame:
        schema = StructType(
            [StructField(f"cell_{index}", StringType()) for index in range(len(header))]
        )
        select_exprs = (
            f"{f'cell_{header.index(column)}' if column in header else 'string(NULL)'} AS `{column}`"
            for column in (*SOURCE_COLUMNS, "timestamp")
        )
        return (
            self.spark.read.schema(schema)
            .options(**_CSV_READ_OPTIONS)
            .csv(paths)
            .selectExpr(*select_exprs)
        )


def open_snapshots(spark: SparkSession, folder: str) -> SnapshotSource:
    """Open a folder's ``NAME.csv`` entries as external snapshots, or a ``SnapshotStore`` if there are none."""
    root = Location(spark, folder)
    stems = [
        child.removesuffix(".csv")
        for child in root.children()
        if child.endswith(".csv")
    ]
    files = {
        _SNAPSHOT_NAME_ALIASES.get(stem, stem): root / f"{stem}.csv" for stem in stems
    }
    return (
        ExternalSnapshotSource(spark, files) if files else SnapshotStore(spark, folder)
    )


def _union_by_name(spark: SparkSession, parts: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, parts)
        if parts
        else spark.createDataFrame([], _SCHEMA)
    )


def _rename_snapshots(
    snapshots: DataFrame, name_mapping: Mapping[str, str]
) -> DataFrame:
    replacements = {old: new for old, new in name_mapping.items() if old != new}
    return (
        snapshots.replace(replacements, subset="snapshot_name")
        if replacements
        else snapshots
    )


def _files(location: Location) -> Iterator[Location]:
    if location.is_folder():
        for child in location.children():
            if not child.startswith(("_", ".")):
                yield from _files(location / child)
    elif location.exists():
        yield location


def _read_header(file: Location, limit: int = _FIRST_READ_BYTES) -> list[str]:
    """Read the first CSV record, increasing the byte limit until the whole record fits."""
    prefix = file.read_bytes(limit)
    text = prefix.decode("utf-8-sig", "replace")
    if len(prefix) == limit and not _TERMINATED_RECORD_PATTERN.match(text):
        return _read_header(file, 4 * limit)
    return next(filter(None, csv.reader(io.StringIO(text, newline=""))), [])
