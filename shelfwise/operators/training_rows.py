"""Prepare snapshots for training: cast features, impute missing values with the mean and drop invalid discounts."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.aggregates import exact_mean
from shelfwise.functions.numbers import finite_or_null, parse_decimal
from shelfwise.operators.lookup import Lookup
from shelfwise.schema import FEATURES, require_columns

log = logging.getLogger(__name__)

BY_SNAPSHOT = ("snapshot_name",)


def is_valid_discount(percent: Column) -> Column:
    """Return whether a discount is between 0 and 100 percent, inclusive."""
    return percent.between(0, 100)


def cast_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Cast string or numeric feature columns to double. Unparsable and non-finite values become null."""
    require_columns(df.columns, features)
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                parse_decimal(F.col(name))
                if dtypes[name] == "string"
                else finite_or_null(F.col(name).cast("double"))
            )
            for name in features
        }
    )


def profile_snapshots(typed_df: DataFrame) -> Lookup:
    """Compute ``input_rows``, ``missing_cells``, ``fill_values`` and ``fillable`` for each snapshot.

    The ``missing_cells`` and ``fill_values`` arrays follow the order of ``FEATURES``.
    """
    profile_df = typed_df.groupBy(*BY_SNAPSHOT).agg(
        F.count("*").alias("input_rows"),
        F.array(*(F.expr(f"count(*) - count({name})") for name in FEATURES)).alias(
            "missing_cells"
        ),
        F.array(*(F.expr(exact_mean(name)) for name in FEATURES)).alias("fill_values"),
        F.expr(" AND ".join(f"count({name}) > 0" for name in FEATURES)).alias(
            "fillable"
        ),
    )
    return Lookup(profile_df, BY_SNAPSHOT, size_column="input_rows")


def get_all_null_features(snapshot_profile: dict) -> list[str]:
    """Return the all-null features of a ``profile_snapshots`` record, which have no mean to impute."""
    return [
        name
        for name, fill_value in zip(FEATURES, snapshot_profile["fill_values"])
        if fill_value is None
    ]


def log_missing_values(profile: Lookup) -> None:
    """Log each snapshot's imputed value counts, or warn if all-null features make it unusable."""
    for snapshot_profile in profile.records():
        name = snapshot_profile["snapshot_name"]
        if all_null_features := get_all_null_features(snapshot_profile):
            log.warning(
                "snapshot %r has no value at all for: %s",
                name,
                ", ".join(all_null_features),
            )
        else:
            imputed_counts = dict(zip(FEATURES, snapshot_profile["missing_cells"]))
            log.info(
                "snapshot %r: cells filled with the mean: %s", name, imputed_counts
            )


def impute_features(
    df: DataFrame, features: Sequence[str], fill_values: Column
) -> DataFrame:
    """Impute null features from the ``fill_values`` array and count the imputed values in ``filled_cells``."""
    imputed = {
        name: F.coalesce(name, F.get(fill_values, index))
        for index, name in enumerate(features)
    }
    return df.withColumns(
        {
            **imputed,
            "filled_cells": F.expr(
                " + ".join(f"int({name} IS NULL)" for name in features)
            ),
        }
    )


def impute_and_filter(typed_df: DataFrame, profile: Lookup) -> DataFrame:
    """Return the training rows. Imputation runs first, so the discount filter also applies to imputed values."""
    imputed_df = impute_features(
        profile.attach(typed_df, only="fillable"), FEATURES, F.col("fill_values")
    )
    return imputed_df.select(*typed_df.columns, "filled_cells").filter(
        is_valid_discount(F.col("discount_percentage"))
    )


def prepare(snapshots: DataFrame) -> DataFrame:
    """Build the model input for each snapshot. Snapshots with an all-null feature are logged and produce no rows."""
    typed_df = cast_features(snapshots)
    profile = profile_snapshots(typed_df)
    log_missing_values(profile)
    return impute_and_filter(typed_df, profile)
