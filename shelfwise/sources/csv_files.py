"""Read CSV exports from a file system as one ``UPLOAD_SCHEMA`` row per file, or line by line for large files."""

import codecs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.csv_lines import FILE_KEY
from shelfwise.operators.lookup import Lookup
from shelfwise.sources.storage import materialize
from shelfwise.sources.tables import build_file_stream_options

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FOLDER_HASH_BITS = 20


def _build_file_identity_columns() -> list[Column]:
    # file_id increases with modification time. Its low bits hash the folder, so (file_id, file_name) identifies a file.
    folder = F.expr(
        "left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name))"
    )
    mtime_bits = F.shiftleft(
        F.unix_millis("_metadata.file_modification_time"), _FOLDER_HASH_BITS
    )
    return [
        (mtime_bits + F.pmod(F.xxhash64(folder), F.lit(1 << _FOLDER_HASH_BITS))).alias(
            "file_id"
        ),
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
    ]


def _to_uploads(files_df: DataFrame) -> DataFrame:
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return files_df.select(
        *_build_file_identity_columns(),
        F.col("modificationTime").alias("arrived_at"),
        text.alias("csv_text"),
    )


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )


def read_small_files(spark: SparkSession, path: str, max_bytes: int) -> DataFrame:
    """Recursively read files of at most ``max_bytes`` from ``path``, one row per file."""
    return _to_uploads(_files(spark, path).filter(F.col("length") <= max_bytes))


def _terminate_last_line(lines_df: DataFrame) -> DataFrame:
    """Append a CR to a file's last line if it has no LF, so a trailing CR in the data is not read as part of a CRLF."""
    # The reader strips LFs and the byte order mark, so compare byte counts to detect a missing final LF.
    size_diff = F.sum(F.col("line_bytes") + 1) - F.max("file_size")
    position = F.struct("block_start", "line_id")
    unterminated_position = F.when(
        size_diff.isin(1, 1 - len(codecs.BOM_UTF8)), F.max(position)
    ).alias("open_end")
    file_lookup = Lookup(
        lines_df.groupBy(*FILE_KEY).agg(
            unterminated_position, F.count("*").alias("lines")
        ),
        FILE_KEY,
        size_column="lines",
    )
    line = F.when(
        position == F.col("open_end"), F.concat("line", F.lit("\r"))
    ).otherwise(F.col("line"))
    return file_lookup.attach(lines_df).select(
        *FILE_KEY, "block_start", "line_id", line.alias("line")
    )


def read_large_files(
    spark: SparkSession, path: str, max_bytes: int
) -> DataFrame | None:
    """Read files over ``max_bytes`` as lines for ``csv_lines.assemble_records``. Return ``None`` if there are none."""
    if _files(spark, path).filter(F.col("length") > max_bytes).isEmpty():
        return None
    text_df = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.filter(F.col("_metadata.file_size") > max_bytes).select(
        *_build_file_identity_columns(),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.octet_length("value").alias("line_bytes"),
        F.make_valid_utf8("value").alias("line"),
    )
    # Materialize because a rescan could produce different input splits if the cluster is resized.
    return _terminate_last_line(materialize(lines_df))


def stream_csv_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive in a folder, one row per file.

    Spark reads each path once, so a new version of a file must arrive under the same name in a different subfolder.
    """
    options = {
        "recursiveFileLookup": True,
        **build_file_stream_options(spark, files_per_batch),
    }
    return _to_uploads(
        spark.readStream.load(str(folder), "binaryFile", _BINARY_FILE_SCHEMA, **options)
    )
