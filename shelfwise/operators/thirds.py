"""Compute sizes and row membership for the three cumulative snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import array_literal
from shelfwise.operators.ranking import RowNumberer
from shelfwise.schema import SNAPSHOT_NAMES


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def compute_snapshot_sizes(total: int) -> dict[str, int]:
    """Return each snapshot's final size: 1, 2 and 3 times ``ceil(total / 3)``, capped at ``total``."""
    third_size = _ceil_div(total, 3)
    return {
        name: min(third_size * i, total)
        for i, name in enumerate(SNAPSHOT_NAMES, start=1)
    }


def milestones(expected_total: int) -> dict[str, int]:
    """Return the row count thresholds for one third, two thirds and all of ``expected_total``.

    The middle threshold can be one less than the final size of ``medium``, which is rounded up before doubling.
    """
    return {
        name: _ceil_div(expected_total * i, 3)
        for i, name in enumerate(SNAPSHOT_NAMES, start=1)
    }


def get_containing_snapshots(record_no: Column, sizes: dict[str, int]) -> Column:
    """Return the names of the snapshots that contain ``record_no``, given their ``sizes``, or null if none does."""
    names = sorted(sizes, key=sizes.get)
    return F.coalesce(
        *(
            F.when(record_no <= sizes[name], F.lit(names[index:]))
            for index, name in enumerate(names)
        )
    )


def split_in_thirds(df: DataFrame, order_by: str) -> DataFrame:
    """Add ``record_no``, ``third`` (1 to 3) and ``first_snapshot``, the smallest snapshot containing the row."""
    numberer = RowNumberer(df, [order_by])
    small_size, medium_size, _ = compute_snapshot_sizes(numberer.total).values()
    record_no = F.col("record_no")
    third = (
        F.when(record_no <= small_size, 1)
        .when(record_no <= medium_size, 2)
        .otherwise(3)
    )
    first_snapshot = F.element_at(array_literal(SNAPSHOT_NAMES, "array<string>"), third)
    return numberer.numbered("record_no").withColumns(
        {"third": third, "first_snapshot": first_snapshot}
    )


def get_cumulative_snapshot(thirds_df: DataFrame, snapshot_name: str) -> DataFrame:
    """Filter ``split_in_thirds`` output to one snapshot. Tables partitioned by ``third`` get partition pruning."""
    return thirds_df.filter(F.col("third") <= SNAPSHOT_NAMES.index(snapshot_name) + 1)
