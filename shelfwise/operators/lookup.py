"""Lookup tables of per-group values, such as means or centroids, that are computed once and joined back to rows."""

import copy
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from shelfwise.functions.columns import array_literal
from shelfwise.sources.storage import materialize

CONSTANT_ROWS = 8
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 64 << 20

# A key is hot if it accounts for more than 1 in this many rows, which also bounds the number of hot keys.
HOT_KEY_ONE_IN = 10_000


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records, such as centroids. Uses Arrow to bypass Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def _fits_broadcast(rows: int, size: int) -> bool:
    return rows <= BROADCAST_ROWS and size <= BROADCAST_BYTES


class Lookup:
    """An eagerly evaluated lookup table with one row per combination of ``keys``.

    Its measured size determines the join strategy:

    * up to ``CONSTANT_ROWS`` rows are inlined into the query plan as literals;
    * up to ``BROADCAST_ROWS`` and ``BROADCAST_BYTES``, the table is broadcast;
    * larger tables are materialized to shared storage and shuffle-joined. If ``size_column`` gives each group's row
      count, hot keys are still broadcast to avoid skew.

    By default, the table is first collected on the assumption that it is small. With ``may_be_large`` it is
    materialized first, so its plan runs only once, and is collected only if the result is small.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str] = (),
        size_column: str | None = None,
        may_be_large: bool = False,
    ):
        self.keys = tuple(keys)
        self.size_column = size_column
        head = None if may_be_large else table.limit(BROADCAST_ROWS + 1).toArrow()
        if head is not None and _fits_broadcast(head.num_rows, head.nbytes):
            self._hold(table, head)
        else:
            self._hold_stored(materialize(table))

    def _hold(self, table: DataFrame, local_table: pa.Table | None) -> None:
        self._local = local_table
        self.table = (
            table
            if local_table is None
            else table.sparkSession.createDataFrame(local_table, table.schema)
        )

    def _hold_stored(self, materialized: DataFrame) -> None:
        size_stats = materialized.selectExpr(
            "count(*)", "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).first()
        self._hold(
            materialized,
            materialized.toArrow() if _fits_broadcast(*size_stats) else None,
        )

    @property
    def is_small(self) -> bool:
        """Whether the table can be joined without a shuffle."""
        return self._local is not None

    def records(self) -> Iterator[dict[str, Any]]:
        """Iterate over the table's rows as dicts, for per-group work such as saving a model."""
        if self.is_small:
            return iter(self._local.to_pylist())
        return (row.asDict(recursive=True) for row in self.table.toLocalIterator())

    def any(self, flag_column: str) -> bool:
        """Return whether the boolean ``flag_column`` is true for any group."""
        return (
            any(self._local[flag_column].to_pylist())
            if self.is_small
            else not self.table.where(flag_column).isEmpty()
        )

    def attach(self, rows: DataFrame, only: str | None = None) -> DataFrame:
        """Join the table's columns to ``rows``, optionally restricted to groups matching the predicate ``only``.

        Unmatched rows are dropped. Join keys are compared with null-safe equality.
        """
        if only and self.is_small:
            return self.attach(rows).where(only)
        if only:
            filtered_lookup = copy.copy(self)
            filtered_lookup._hold_stored(self.table.where(only))
            return filtered_lookup.attach(rows)
        if not self.is_small:
            return self._attach_stored(rows)
        if self._local.num_rows <= CONSTANT_ROWS or not self.keys:
            return self._attach_constants(rows)
        return self._join(rows, F.broadcast(self.table))

    def _attach_constants(self, rows: DataFrame) -> DataFrame:
        value_schema = StructType(
            [field for field in self.table.schema if field.name not in self.keys]
        )
        values = F.lit(None).cast(ArrayType(value_schema))
        for record in self.records():
            keys_match = _all(
                F.equal_null(key, F.lit(record.pop(key))) for key in self.keys
            )
            values = F.when(
                keys_match, array_literal([record], ArrayType(value_schema))
            ).otherwise(values)
        if self.keys or not self._local.num_rows:
            # The inline generator drops unmatched rows and stops downstream filters from re-evaluating the lookup.
            return rows.select("*", F.inline(values))
        return rows.withColumn("_values", values[0]).selectExpr(
            "* EXCEPT (_values)", "_values.*"
        )

    def _attach_stored(self, rows: DataFrame) -> DataFrame:
        if not self.size_column:
            return self._join(rows, self.table)
        total_rows = self.table.agg(F.sum(self.size_column)).first()[0]
        hot_keys = F.broadcast(
            self.table.where(F.col(self.size_column) > total_rows / HOT_KEY_ONE_IN)
        )
        return self._join(rows, hot_keys).unionByName(
            self._join(self._join(rows, hot_keys, "left_anti"), self.table)
        )

    def _join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        aliases = {key: f"_lookup_{key}" for key in self.keys}
        join_condition = _all(
            F.equal_null(key, alias) for key, alias in aliases.items()
        )
        return rows.join(
            lookup_df.withColumnsRenamed(aliases), join_condition, how
        ).drop(*aliases.values())
