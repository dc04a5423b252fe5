"""Read corpus tables from a data directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import get_table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with its schema from ``CORPUS_SCHEMAS``."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
