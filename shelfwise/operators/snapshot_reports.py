"""Snapshot data quality checks: presence, prefix consistency, missing and out-of-range values, and drift."""

import math
from collections.abc import Collection
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.aggregates import exact_mean
from shelfwise.functions.numbers import parse_decimal
from shelfwise.operators import training_rows
from shelfwise.operators.lookup import Lookup, create_local_dataframe
from shelfwise.operators.ranking import RangePartitioner
from shelfwise.operators.training_rows import BY_SNAPSHOT, is_valid_discount
from shelfwise.schema import FEATURES, SNAPSHOT_NAMES
from shelfwise.sources.storage import materialize

_SNAPSHOT_PAIRS = tuple(pairwise(SNAPSHOT_NAMES))


class MissingSnapshotsError(FileNotFoundError):
    """Raised when any of the three required snapshots is missing."""


def _filter_required_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(F.col("snapshot_name").isin(*SNAPSHOT_NAMES))


def list_snapshot_names(snapshots: DataFrame) -> list[str]:
    """Return the sorted names of all non-empty snapshots."""
    return sorted(
        row[0] for row in snapshots.select("snapshot_name").distinct().collect()
    )


def require_snapshot_names(present_names: Collection[str]) -> None:
    """Raise ``MissingSnapshotsError`` listing any required snapshots missing from ``present_names``."""
    missing = [name for name in SNAPSHOT_NAMES if name not in present_names]
    if missing:
        raise MissingSnapshotsError(
            f"required snapshots are absent: {', '.join(missing)}"
        )


def require_snapshots(snapshots: DataFrame) -> None:
    """Fail fast at startup unless all three required snapshots have rows."""
    require_snapshot_names(list_snapshot_names(_filter_required_snapshots(snapshots)))


def build_inventory(snapshots: DataFrame) -> DataFrame:
    """Report each snapshot's row count and first and last product, including required snapshots that are missing."""
    stats_df = snapshots.groupBy("snapshot_name").agg(
        F.count("*").alias("row_count"),
        F.min_by("product_id", "record_no").alias("first_product_id"),
        F.max_by("product_id", "record_no").alias("last_product_id"),
    )
    inventory_df = Lookup(stats_df, BY_SNAPSHOT).table
    present_names = [
        row["snapshot_name"]
        for row in _filter_required_snapshots(inventory_df).collect()
    ]
    missing = [
        {"snapshot_name": name, "row_count": 0}
        for name in SNAPSHOT_NAMES
        if name not in present_names
    ]
    missing_df = create_local_dataframe(
        snapshots.sparkSession, missing, "snapshot_name string, row_count bigint"
    )
    return inventory_df.unionByName(missing_df, allowMissingColumns=True).select(
        "snapshot_name",
        F.col("snapshot_name").isin(*SNAPSHOT_NAMES).alias("is_required"),
        (F.col("row_count") > 0).alias("is_present"),
        "row_count",
        "first_product_id",
        "last_product_id",
        F.lit(not missing).alias("all_ready"),
    )


def find_prefix_mismatches(snapshots: DataFrame) -> DataFrame:
    """Return the records that prevent a snapshot from being a prefix of the next larger one."""
    max_record_nos = dict(
        _filter_required_snapshots(snapshots)
        .groupBy("snapshot_name")
        .max("record_no")
        .collect()
    )
    prefix_ends = {
        smaller: F.lit(max_record_nos.get(smaller)).cast("bigint")
        for smaller, _ in _SNAPSHOT_PAIRS
    }
    values = F.array(
        *(
            name
            for name in snapshots.columns
            if name not in ("snapshot_name", "record_no")
        )
    )
    # record_no is unique per snapshot, so one shuffle groups all three versions of a record for both comparisons.
    pivoted_df = (
        _filter_required_snapshots(snapshots)
        .filter(F.col("record_no") <= F.greatest(*prefix_ends.values()))
        .groupBy("record_no")
        .agg(
            *(
                F.first(F.when(F.col("snapshot_name") == name, values), True).alias(
                    name
                )
                for name in SNAPSHOT_NAMES
            )
        )
    )
    pairs = [
        F.struct(
            F.lit(smaller).alias("smaller_snapshot"),
            F.lit(larger).alias("larger_snapshot"),
            (F.col("record_no") <= prefix_ends[smaller]).alias("in_reach"),
            F.col(smaller).alias("before"),
            F.col(larger).alias("after"),
        )
        for smaller, larger in _SNAPSHOT_PAIRS
    ]
    mismatches_df = pivoted_df.select("record_no", F.inline(F.array(*pairs))).filter(
        "in_reach AND NOT before <=> after"
    )
    return mismatches_df.selectExpr(
        "smaller_snapshot",
        "larger_snapshot",
        "record_no",
        """CASE WHEN after IS NULL THEN 'only_in_smaller'
                WHEN before IS NULL THEN 'only_in_larger'
                ELSE 'differs' END AS problem""",
        "array_size(array_remove(zip_with(before, after, (a, b) -> a <=> b), true)) AS differing_cells",
    )


def count_missing_cells(snapshots: DataFrame) -> DataFrame:
    """Count null and unparsable values per snapshot and feature, and report the mean that training would impute."""
    parsed_df = snapshots.withColumns(
        {f"parsed_{name}": parse_decimal(F.col(name)) for name in FEATURES}
    )
    feature_stats = [F.expr(f"""struct(
                '{name}' AS feature,
                count(*) AS row_count,
                count(*) - count({name}) AS null_cells,
                count({name}) - count(parsed_{name}) AS unparsable_cells,
                count(*) - count(parsed_{name}) AS missing_cells,
                {exact_mean(f"parsed_{name}")} AS fill_value)""") for name in FEATURES]
    stats_df = parsed_df.groupBy("snapshot_name").agg(
        F.array(*feature_stats).alias("figures")
    )
    return stats_df.select("snapshot_name", F.inline("figures"))


def audit_ranges(snapshots: DataFrame) -> DataFrame:
    """Return rows with an out-of-range discount or rating, flagging whether they pass the training filter."""
    typed_df = training_rows.cast_features(snapshots, ("discount_percentage", "rating"))
    discount = F.col("discount_percentage")
    means_df = typed_df.groupBy(*BY_SNAPSHOT).agg(
        F.expr(exact_mean("discount_percentage")).alias("mean_discount")
    )
    flags = {
        "bad_discount": ~is_valid_discount(discount),
        "bad_rating": ~F.col("rating").between(0, 5),
        "passes_filter": is_valid_discount(F.coalesce(discount, "mean_discount")),
    }
    flagged_df = (
        Lookup(means_df, BY_SNAPSHOT)
        .attach(typed_df)
        .withColumns(
            {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}
        )
    )
    return flagged_df.filter("bad_discount OR bad_rating").select(
        "snapshot_name",
        "record_no",
        "product_id",
        "discount_percentage",
        "rating",
        *flags,
    )


def _align_imputed_training_rows(snapshots: DataFrame) -> DataFrame:
    """Return training rows for the three required snapshots, unifying fill values that differ only by rounding.

    All imputed values of a feature are identical within a snapshot, so a last-bit difference between snapshots would
    appear as a CDF gap as large as the fraction of imputed rows.
    """
    typed_df = training_rows.cast_features(_filter_required_snapshots(snapshots))
    profile = training_rows.profile_snapshots(typed_df)
    records = list(profile.records())
    for first, second in combinations(records, 2):
        pairs = zip(first["fill_values"], second["fill_values"])
        second["fill_values"] = [
            a if a and b and math.isclose(a, b, rel_tol=1e-12) else b for a, b in pairs
        ]
    aligned_profile_df = create_local_dataframe(
        snapshots.sparkSession, records, profile.table.schema.toDDL()
    )
    return training_rows.impute_and_filter(
        typed_df, Lookup(aligned_profile_df, BY_SNAPSHOT)
    )


def measure_drift(snapshots: DataFrame) -> DataFrame:
    """Compute per-feature means and the exact Kolmogorov-Smirnov distance for consecutive snapshots' training rows.

    The distance is the maximum absolute CDF difference, a running sum over all values of a feature. Each value range
    computes the minimum and maximum of its local running sum, which are then offset by the total of preceding ranges.
    """
    long_df = _align_imputed_training_rows(snapshots).unpivot(
        "snapshot_name", list(FEATURES), "feature", "value"
    )
    histogram_df = materialize(
        long_df.groupBy("feature", "value").agg(
            *(
                F.count_if(F.col("snapshot_name") == name).alias(f"in_{name}")
                for name in SNAPSHOT_NAMES
            )
        )
    )
    sums = (F.sum(f"in_{name}").alias(f"all_{name}") for name in SNAPSHOT_NAMES)
    totals = Lookup(
        histogram_df.groupBy("feature").agg(F.count("*").alias("values"), *sums),
        ["feature"],
    )
    partitioner = RangePartitioner(
        histogram_df,
        ["feature", "value"],
        sum(row["values"] for row in totals.records()),
    )
    frequency_exprs = [
        F.expr(f"""struct(
                '{smaller}' AS from_snapshot,
                '{larger}' AS to_snapshot,
                try_divide(in_{smaller}, all_{smaller}) AS from_share,
                try_divide(in_{larger}, all_{larger}) AS to_share)""")
        for smaller, larger in _SNAPSHOT_PAIRS
    ]
    frequencies_df = (
        totals.attach(histogram_df)
        .withColumn("value_range", partitioner.index())
        .repartitionById(partitioner.count, "value_range")
        .select("feature", "value", "value_range", F.inline(F.array(*frequency_exprs)))
        .withColumn("step", F.col("from_share") - F.col("to_share"))
        .filter("step IS NOT NULL")
    )
    group_keys = ("from_snapshot", "to_snapshot", "feature")
    range_window = Window.partitionBy(*group_keys, "value_range").orderBy("value")
    range_stats_df = (
        frequencies_df.withColumn("gap", F.sum("step").over(range_window))
        .groupBy(*group_keys, "value_range")
        .agg(
            F.expr("sum(from_share * value) AS from_mean"),
            F.expr("sum(to_share * value) AS to_mean"),
            F.sum("step").alias("step"),
            F.min("gap").alias("lowest"),
            F.max("gap").alias("highest"),
        )
    )
    preceding_total = F.sum("step").over(
        Window.partitionBy(*group_keys).orderBy("value_range")
    ) - F.col("step")
    return (
        range_stats_df.withColumn("earlier", preceding_total)
        .groupBy(*group_keys)
        .agg(
            F.sum("from_mean").alias("from_mean"),
            F.sum("to_mean").alias("to_mean"),
            F.expr(
                "least(max(greatest(abs(earlier + lowest), abs(earlier + highest))), 1D) AS max_gap"
            ),
        )
    )
