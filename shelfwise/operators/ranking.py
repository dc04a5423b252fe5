"""Exact global row numbering without a single-partition sort."""

import math
import operator
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfwise.functions.columns import array_literal, uniform_draw

# Each range is processed by one task. Use one range per core, or more if they would exceed the target size.
MIN_RANGE_ROWS = 250
TARGET_RANGE_ROWS = 500_000
TARGET_RANGE_BYTES = 32 << 20
MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 100
_BINS_PER_RANGE = 100
# Align ranges with histogram bins only if no bin exceeds this fraction of a range.
_MAX_BIN_SHARE = 0.1


class _RangeBucket(NamedTuple):
    """A histogram bin covering keys ``lowest`` to ``highest`` and row numbers ``start + 1`` to ``end``."""

    lowest: int
    highest: int
    start: int
    end: int


class _Histogram:
    """An exact equal-width histogram of one integer column, with a ``sample`` collected in the same scan."""

    def __init__(
        self,
        keys: DataFrame,
        bounds: tuple[int, int],
        num_bins: int,
        is_sampled: Column,
    ):
        (key,) = keys.columns
        bin_width = (bounds[1] - bounds[0]) // num_bins + 1
        bins_df = keys.groupBy(F.expr(f"`{key}` DIV {bin_width} AS bin")).agg(
            F.min(key).alias("lowest"),
            F.max(key).alias("highest"),
            F.count("*").alias("size"),
            F.collect_list(F.when(is_sampled, F.col(key))).alias("sample"),
        )
        self._bins = bins_df.toArrow().sort_by("bin")
        self._ends = self._bins["size"].to_numpy().cumsum()
        self.sample = pa.table({key: pc.list_flatten(self._bins["sample"])})

    def is_fine(self, max_bin_rows: float) -> bool:
        """Return whether the histogram is non-empty, has no null keys and has no bin above ``max_bin_rows``."""
        largest_size = pc.max(self._bins["size"]).as_py()
        return (
            largest_size is not None
            and largest_size <= max_bin_rows
            and not self._bins["bin"].null_count
        )

    def holding(self, rank: int) -> _RangeBucket:
        """Return the bin containing row number ``rank``."""
        bin_index = bisect_left(self._ends, rank)
        min_key, max_key, size = (
            self._bins[name][bin_index].as_py()
            for name in ("lowest", "highest", "size")
        )
        end = int(self._ends[bin_index])
        return _RangeBucket(min_key, max_key, end - size, end)

    def closing(self, num_ranges: int) -> list[_RangeBucket]:
        """Split the bins into at most ``num_ranges`` balanced ranges and return the last bin of each."""
        total = int(self._ends[-1])
        return sorted(
            {self.holding(total * i // num_ranges) for i in range(1, num_ranges + 1)}
        )


class RangePartitioner:
    """Partition rows into ranges of roughly equal size by a unique sort key of non-null numbers or strings.

    Range boundaries come from a fixed-size sample and are embedded in the plan as literals. Unlike with
    ``repartitionByRange``, range assignment is therefore deterministic across jobs and task retries.
    ``total`` is the row count or an upper bound on it. ``row_bytes`` is the average row size, used to reduce the
    rows per range for wide rows.

    If ``bounds`` gives the minimum and maximum of a single integer key, the same scan also builds a ``histogram``.
    Unless the keys are skewed toward a few bins, boundaries then align with bin edges and ``ends`` holds the exact
    cumulative row count at the end of each range.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        total: int,
        row_bytes: int = 0,
        bounds: tuple[int, int] | None = None,
    ):
        ranges_by_cores = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total / MIN_RANGE_ROWS),
        )
        ranges_by_size = math.ceil(
            max(total / TARGET_RANGE_ROWS, total * row_bytes / TARGET_RANGE_BYTES)
        )
        num_ranges = min(max(ranges_by_size, ranges_by_cores, 1), MAX_RANGES)
        self._leading = order_by[0]
        self._key = F.struct(*order_by)
        keys = rows.select(*order_by)
        is_sampled = (
            uniform_draw(self._key, "ranges") * total < num_ranges * _SAMPLES_PER_RANGE
        )
        histogram = (
            _Histogram(keys, bounds, num_ranges * _BINS_PER_RANGE, is_sampled)
            if bounds
            else None
        )
        if histogram and histogram.is_fine(max(_MAX_BIN_SHARE * total / num_ranges, 1)):
            boundary_bins = histogram.closing(num_ranges)
            boundaries = [
                {self._leading: bucket.highest} for bucket in boundary_bins[:-1]
            ]
            self.histogram = histogram
            self.ends = [bucket.end for bucket in boundary_bins]
        else:
            sample = (
                histogram.sample if histogram else keys.filter(is_sampled).toArrow()
            )
            sample = sample.sort_by([(name, "ascending") for name in order_by])
            indices = (
                sorted({len(sample) * i // num_ranges for i in range(1, num_ranges)})
                if len(sample)
                else []
            )
            boundaries = sample.take(indices).to_pylist() if indices else []
            self.histogram, self.ends = None, None
        self._cuts = array_literal(boundaries, ArrayType(keys.schema))
        self.count = len(boundaries) + 1

    def index(self) -> Column:
        """Return each row's 0-based range index: the number of boundaries below its key, found by binary search."""

        def search_step(acc: Column, step: Column) -> Column:
            return F.when(
                F.get(self._cuts, acc + step - 1) < self._key, acc + step
            ).otherwise(acc)

        steps = [1 << bit for bit in reversed(range((self.count - 1).bit_length()))]
        return F.aggregate(array_literal(steps, "array<int>"), F.lit(0), search_step)

    def is_split(self, range_index: Column) -> Column:
        """Return whether rows sharing this row's leading sort column value may fall outside ``range_index``."""
        boundaries = (
            F.get(self._cuts, i)[self._leading] for i in (range_index - 1, range_index)
        )
        return F.coalesce(F.col(self._leading).isin(*boundaries), F.lit(False))


class RowNumberer:
    """Assign 1-based global row numbers by a unique sort key.

    Range boundaries and per-range counts are computed by scanning only the sort columns. A row's number is the
    row count of all preceding ranges plus its position in its own range. Passing a known ``total`` saves a scan,
    and passing the ``bounds`` of a single integer key saves another unless its values are skewed.
    Each task buffers its entire range, so pass the average ``row_bytes`` for wide rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        total: int | None = None,
        row_bytes: int = 0,
        bounds: tuple[int, int] | None = None,
    ):
        self._order_by = order_by
        partitioner = RangePartitioner(
            rows, order_by, rows.count() if total is None else total, row_bytes, bounds
        )
        self._rows = rows.withColumn("_range", partitioner.index())
        self._histogram = partitioner.histogram
        self._starts = [0, *(partitioner.ends or self._count_ends(partitioner.count))]

    def _count_ends(self, num_ranges: int) -> Iterable[int]:
        range_sizes = dict(self._rows.groupBy("_range").count().collect())
        return accumulate(range_sizes.get(index, 0) for index in range(num_ranges))

    @property
    def total(self) -> int:
        """The total row count."""
        return self._starts[-1]

    def _number(self, rows: DataFrame, name: str, after: int = 0) -> DataFrame:
        offset = F.get(
            array_literal([after + start for start in self._starts], "array<bigint>"),
            "_range",
        )
        row_num = F.row_number().over(
            Window.partitionBy("_range").orderBy(*self._order_by)
        )
        return rows.withColumn(name, offset + row_num).drop("_range")

    def _range_holding(self, rank: int) -> int:
        return max(bisect_left(self._starts, rank) - 1, 0)

    def _numbered_around(self, ranks: Sequence[int], name: str) -> DataFrame:
        """Return the numbered rows of the bins containing ``ranks``, or of whole ranges if there is no histogram."""
        if not self._histogram:
            return self._number(
                self._rows.filter(
                    F.col("_range").isin(list(map(self._range_holding, ranks)))
                ),
                name,
            )
        key = F.col(self._order_by[0])
        # Unlike a filter on the range index, these key filters support predicate pushdown.
        filters = {
            b.start: key.between(b.lowest, b.highest)
            for b in map(self._histogram.holding, ranks)
        }
        offset = F.coalesce(
            *(F.when(condition, start) for start, condition in filters.items())
        ).cast("bigint")
        row_num = F.row_number().over(Window.partitionBy(offset).orderBy(key))
        return (
            self._rows.filter(reduce(operator.or_, filters.values()))
            .withColumn(name, offset + row_num)
            .drop("_range")
        )

    def numbered(self, name: str, after: int = 0) -> DataFrame:
        """Add consecutive row numbers from ``after + 1`` in column ``name``. Partitions follow the sort order."""
        return self._number(
            self._rows.repartitionById(len(self._starts) - 1, "_range"), name, after
        )

    def first(self, limit: int, name: str) -> DataFrame:
        """Return the first ``limit`` rows, numbered in column ``name``. Later ranges are not shuffled."""
        if limit >= self.total:
            return self.numbered(name)
        num_ranges = self._range_holding(limit) + 1
        rows = self._rows.filter(F.col("_range") < num_ranges).repartitionById(
            num_ranges, "_range"
        )
        return self._number(rows, name).filter(F.col(name) <= limit)

    def rows_at(self, ranks: Iterable[int], columns: Sequence[str]) -> dict[int, Row]:
        """Collect ``columns`` for the rows at ``ranks``, keyed by rank. Out-of-range ranks are ignored."""
        targets = sorted({rank for rank in ranks if 1 <= rank <= self.total})
        if not targets:
            return {}
        df = (
            self._numbered_around(targets, "_rank")
            .filter(F.col("_rank").isin(targets))
            .select("_rank", *columns)
        )
        return {row["_rank"]: row for row in df.collect()}


class ContiguousRowNumberer:
    """A shuffle-free ``RowNumberer`` for a column of consecutive integers starting at ``min_key``."""

    def __init__(self, rows: DataFrame, order_by: str, min_key: int, total: int):
        self.total = total
        self._rows = rows
        self._key = F.col(order_by)
        self._lowest = min_key

    def first(self, limit: int, name: str) -> DataFrame:
        """Return the first ``limit`` rows, numbered in column ``name``."""
        rows = self._rows.filter(self._key <= self._lowest + min(limit, self.total) - 1)
        return rows.withColumn(name, self._key - self._lowest + 1)

    def rows_at(self, ranks: Iterable[int], columns: Sequence[str]) -> dict[int, Row]:
        """Collect ``columns`` for the rows at ``ranks``, keyed by rank. Out-of-range ranks are ignored."""
        is_target = self._key.isin(
            [self._lowest + rank - 1 for rank in ranks if 1 <= rank <= self.total]
        )
        df = self._rows.filter(is_target).select(
            (self._key - self._lowest + 1).alias("_rank"), *columns
        )
        return {row["_rank"]: row for row in df.collect()}


def with_running_total(
    rows: DataFrame, value_col: str, sort_key: Column, name: str
) -> DataFrame:
    """Add the inclusive running total of an integer column, ordered by a unique numeric ``sort_key``."""
    keyed_df = rows.withColumn("_position", sort_key)
    partitioner = RangePartitioner(keyed_df, ["_position"], rows.count())
    ranged_df = keyed_df.withColumn("_range", partitioner.index())
    sums = dict(ranged_df.groupBy("_range").sum(value_col).collect())
    offsets = array_literal(
        [0, *accumulate(sums.get(i, 0) for i in range(partitioner.count))],
        "array<bigint>",
    )
    local_total = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_position")
    )
    return ranged_df.withColumn(name, F.get(offsets, "_range") + local_total).drop(
        "_position", "_range"
    )
