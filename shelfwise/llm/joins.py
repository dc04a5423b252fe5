"""Helpers for joining results back to documents, including those with null or duplicate ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 48

DOCUMENT_KEY = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return a hash column that distinguishes different texts with the same ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Scan ``df`` to estimate its size and add a broadcast hint if it fits ``BROADCAST_BYTES``; otherwise it is shuffled."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def join_on(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Non-key columns of ``right`` replace same-named columns of ``rows``."""
    value_columns = [name for name in right.columns if name not in keys]
    conditions = [F.equal_null(f"_rows.{key}", f"_table.{key}") for key in keys]
    joined = (
        rows.drop(*value_columns)
        .alias("_rows")
        .join(right.alias("_table"), conditions, how)
    )
    return joined.select("_rows.*", *(f"_table.{name}" for name in value_columns))


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    condition = F.equal_null("_docs.doc_id", "_listed.doc_id") & (
        F.xxhash64("_docs.text") == F.col("_listed.text_hash")
    )
    return docs.alias("_docs").join(
        doc_keys.select(*DOCUMENT_KEY).alias("_listed"), condition, how
    )


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is in ``doc_keys``."""
    return _join_on_document_key(docs, doc_keys, "left_semi")


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is not in ``doc_keys``."""
    return _join_on_document_key(docs, doc_keys, "left_anti")
