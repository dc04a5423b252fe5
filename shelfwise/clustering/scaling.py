"""Z-score standardization, applied globally or per group."""

import logging
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.aggregates import exact_deviation, exact_mean
from shelfwise.functions.numbers import is_finite
from shelfwise.operators.lookup import Lookup
from shelfwise.schema import require_columns
from shelfwise.sources.storage import materialize

log = logging.getLogger(__name__)


def is_complete(features: Sequence[str]) -> Column:
    """Return a predicate that is true when all of a row's features are finite numbers."""
    return reduce(operator.and_, map(is_finite, features))


def filter_complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep the rows whose features are all finite. Fail fast if a feature column is missing."""
    require_columns(df.columns, features)
    return df.filter(is_complete(features))


def fit_scalers(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    many_groups: bool = False,
) -> Lookup:
    """Compute ``training_rows`` and the ``scale_mean`` and ``scale_deviation`` arrays per group of complete rows.

    Uses the sample standard deviation, which is exactly 0 for a constant feature or a single row.
    """
    stats_df = df.groupBy(*keys).agg(
        F.count("*").alias("training_rows"),
        F.expr(f"array({', '.join(map(exact_mean, features))}) AS scale_mean"),
        F.expr(
            f"array({', '.join(map(exact_deviation, features))}) AS scale_deviation"
        ),
    )
    return Lookup(stats_df, keys, size_column="training_rows", may_be_large=many_groups)


def with_z_scores(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``z_<feature>`` columns using ``scale_mean`` and ``scale_deviation``, then drop those two columns."""

    def build_z_score_expr(index: int, name: str) -> str:
        mean = f"get(scale_mean, {index})"
        stddev = f"get(scale_deviation, {index})"
        # Halve the operands to avoid overflow when subtracting very large values of opposite signs.
        factor = f"IF({stddev} > 1D, 0.5D, 1D)"
        return f"coalesce(try_divide({name} * {factor} - {mean} * {factor}, {stddev} * {factor}), 0D) AS z_{name}"

    return df.selectExpr(
        "* EXCEPT (scale_mean, scale_deviation)",
        *starmap(build_z_score_expr, enumerate(features)),
    )


def standardize(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the complete rows with their z-scores and their group size as ``training_rows``."""
    complete_df = filter_complete_rows(df, features)
    scalers = fit_scalers(complete_df, features, keys, many_groups=bool(keys))
    points = with_z_scores(scalers.attach(complete_df), features)
    # The points are scanned many times, so materialize them if their lineage includes a shuffle join.
    return points if scalers.is_small else materialize(points)


def report_incomplete_rows(df: DataFrame, points: DataFrame) -> int:
    """Log and return the number of rows ``standardize`` dropped, without a full scan of the ungrouped ``points``."""
    rejected_count = df.count() - sum(
        row[0] for row in points.select("training_rows").take(1)
    )
    log.info(
        "%d rows were rejected for a null, NaN or infinite feature", rejected_count
    )
    return rejected_count
