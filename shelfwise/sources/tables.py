"""Readers for the Parquet tables in a data directory, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schema import (
    FEATURES,
    REQUEST_SCHEMA,
    SOURCE_SCHEMA,
    TOPIC_SCHEMA,
    UPLOAD_SCHEMA,
)

TABLE_SCHEMAS = {
    "raw_listings": f"row_no bigint, {SOURCE_SCHEMA}",
    "listing_files": UPLOAD_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "snapshot_rows": f"snapshot_name string, record_no bigint, {SOURCE_SCHEMA}, sent_at string",
    "segment_requests": REQUEST_SCHEMA,
    "feature_rows": "row_id bigint, product_id string, category string, "
    + ", ".join(f"{name} double" for name in FEATURES),
}

# Size each micro-batch at roughly two scan tasks per cluster core.
_BATCH_BYTES_PER_CORE = 256 << 20
# By default the file source silently skips a file that is a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "3650000d"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def build_file_stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int | str]:
    """Build file source options with no file age limit, capping micro-batches by file count or by bytes per core."""
    size_limit = {
        "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }
    return {"maxFileAge": _UNLIMITED_FILE_AGE} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else size_limit
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a folder of incoming Parquet files, as a stream."""
    # The file source rejects a single-file path, but accepts a glob that matches a file or a folder.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(
        **build_file_stream_options(spark, files_per_batch)
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")
