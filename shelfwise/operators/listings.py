"""Clean source listings and report on their segments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.aggregates import exact_mean
from shelfwise.functions.numbers import (
    clean_feature,
    clean_numeric_feature,
    parse_source_feature,
)
from shelfwise.functions.segments import LABEL_COLUMNS, unpivot_labels, segment_labels
from shelfwise.schema import FEATURES, require_columns


def clean(listings: DataFrame) -> DataFrame:
    """Cast the five features to numbers, defaulting null or unparsable values to 0. Other columns are unchanged."""
    require_columns(listings.columns, FEATURES)
    dtypes = dict(listings.dtypes)
    return listings.withColumns(
        {
            name: (
                clean_feature(name)
                if dtypes[name] == "string"
                else clean_numeric_feature(name)
            )
            for name in FEATURES
        }
    )


def feature_averages() -> list[Column]:
    """Return an ``avg_<feature>`` aggregate expression for each feature."""
    return [F.expr(exact_mean(feature)).alias(f"avg_{feature}") for feature in FEATURES]


def audit_defaults(listings: DataFrame) -> DataFrame:
    """Report, per feature, how many values cleaning defaults to 0, and the mean with and without those defaults."""
    parsed = listings.withColumns(
        {f"parsed_{feature}": parse_source_feature(feature) for feature in FEATURES}
    )
    feature_stats = [F.expr(f"""struct(
                '{feature}' AS feature,
                count(*) - count({feature}) AS null_cells,
                count({feature}) - count(parsed_{feature}) AS unparsable_cells,
                count(parsed_{feature}) AS parsed_cells,
                count_if(parsed_{feature} = 0) AS true_zeros,
                avg(coalesce(parsed_{feature}, 0)) AS mean_cleaned,
                avg(parsed_{feature}) AS mean_parsed)""") for feature in FEATURES]
    return parsed.agg(F.array(*feature_stats).alias("figures")).select(
        F.inline("figures")
    )


def explode_by_segment(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot to one row per non-null segment label, with ``columns``, ``rule_name`` and ``description``."""
    return df.select(*columns, unpivot_labels()).filter(F.isnotnull("description"))


def profile_segments(listings: DataFrame) -> DataFrame:
    """Return the listing count, distinct product count and feature averages for each segment of typed listings."""
    labelled = listings.select("product_id", *FEATURES, *segment_labels())
    return (
        explode_by_segment(labelled, "product_id", *FEATURES)
        .groupBy("rule_name", "description")
        .agg(
            F.count("*").alias("listing_count"),
            F.count_distinct("product_id").alias("product_count"),
            *feature_averages(),
        )
    )


def count_segments(
    labelled: DataFrame, group_column: str, count_column: str
) -> DataFrame:
    """Count rows per group and segment. Label combinations are pre-aggregated, so only the counts are unpivoted."""
    combination_counts = labelled.groupBy(group_column, *LABEL_COLUMNS).count()
    return (
        explode_by_segment(combination_counts, group_column, "count")
        .groupBy(group_column, "rule_name", "description")
        .agg(F.sum("count").alias(count_column))
    )


def compute_segment_distribution(
    df: DataFrame, group_column: str, count_column: str, share_column: str
) -> DataFrame:
    """Compute each segment's count and share of typed rows, per group and rule."""
    counts = count_segments(
        df.select(group_column, *segment_labels()), group_column, count_column
    )
    # Each window partition has at most three rows, one per segment.
    group_size = F.sum(count_column).over(Window.partitionBy(group_column, "rule_name"))
    return counts.withColumn(share_column, F.col(count_column) / group_size)
