"""Load CSV exports into a table that holds both valid records and rejected input."""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import uploads
from shelfwise.operators.balancing import SizeSplit, spread
from shelfwise.sources import csv_files
from shelfwise.sources.storage import Version, VersionedFolder, read_parquet_parts

log = logging.getLogger(__name__)

# Maximum size of a CSV file parsed in a single task, which holds several copies of the text in memory.
WHOLE_FILE_BYTES = 32 << 20


@dataclass(frozen=True)
class LoadResult:
    """The valid ``records``, rejected input (``set_aside``) and ``counts`` of a load. See ``store_uploads``."""

    records: DataFrame
    set_aside: DataFrame
    counts: dict[str, int]


def _append_and_count(parsed: DataFrame, path: str) -> Counter[str]:
    observation = Observation()
    parsed.observe(
        observation,
        F.expr(f"count_if({uploads.VALID_FILE_FIRST_ROW_FILTER}) AS files"),
        F.expr(f"count_if({uploads.VALID_RECORD_FILTER}) AS records"),
        F.expr(
            "count_if(problem IS NOT NULL AND record_no IS NULL) AS files_set_aside"
        ),
        F.expr(
            "count_if(problem IS NOT NULL AND record_no IS NOT NULL) AS records_set_aside"
        ),
    ).write.parquet(path, mode="append")
    log.info("added to %s: %s", path, observation.get)
    return Counter(observation.get)


def store_uploads(
    files: DataFrame,
    path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, int]:
    """Parse uploads (one file per row), apply ``transform`` to the parsed rows and append the result to ``path``.

    Returns the loaded counts (``files``, ``records``) and rejected counts (``files_set_aside``, ``records_set_aside``).
    """
    by_size = SizeSplit(spread(files), F.octet_length("csv_text"), WHOLE_FILE_BYTES)
    counts = _append_and_count(transform(uploads.parse_uploads(by_size.small)), path)
    if by_size.has_large():
        counts.update(
            _append_and_count(
                transform(
                    uploads.parse_upload_lines(
                        uploads.split_into_line_blocks(by_size.large)
                    )
                ),
                path,
            )
        )
    return counts


def parse_exports(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Parse a CSV file of any size, or all files under a folder. The output matches ``uploads.parse_uploads``."""
    parsed = uploads.parse_uploads(
        csv_files.read_small_files(spark, path, whole_file_bytes)
    )
    lines = csv_files.read_large_files(spark, path, whole_file_bytes)
    return (
        parsed
        if lines is None
        else parsed.unionByName(uploads.parse_upload_lines(lines))
    )


def _read_load_result(spark: SparkSession, version: Version) -> LoadResult:
    parsed = read_parquet_parts(
        spark, [version.path("table")], uploads.PARSED_UPLOAD_SCHEMA
    )
    return LoadResult(
        uploads.get_valid_records(parsed), uploads.set_aside(parsed), version.notes
    )


def load_uploads(files: DataFrame, folder: str) -> LoadResult:
    """Replace the table in ``folder`` with the parsed uploads. ``uploads.set_aside`` selects its rejected rows."""
    with VersionedFolder(files.sparkSession, folder).publish() as version:
        version.notes.update(store_uploads(files, version.path("table")))
    return _read_load_result(files.sparkSession, version)


def load_exports(spark: SparkSession, path: str, folder: str) -> LoadResult:
    """Load a CSV file of any size, or all files under a folder, in the same way as ``load_uploads``."""
    with VersionedFolder(spark, folder).publish() as version:
        version.notes.update(
            _append_and_count(parse_exports(spark, path), version.path("table"))
        )
    return _read_load_result(spark, version)
