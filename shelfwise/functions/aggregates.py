"""SQL expressions for mean and standard deviation that handle all finite values and are exact for constant columns.

Summation introduces rounding error. Imputing a constant feature with a mean that is off by one bit gives it non-zero
variance, and scaling then amplifies that error to a whole standard deviation.

Squares overflow above 1e154 and underflow below 1e-162, so the same pass also computes moments on scaled-down and
scaled-up values. The column's maximum absolute value selects the result. Scaling by powers of two is exact.
"""

import sys

_SCALE_FACTOR = f"{2.0**600}D"
_LARGE, _SMALL = "1e120D", "1e-120D"


def _max_abs(column: str) -> str:
    return f"greatest(max({column}), -min({column}))"


def exact_mean(column: str) -> str:
    """Return SQL for the mean of a column."""
    return f"""CASE WHEN min({column}) = max({column}) THEN min({column})
        WHEN {_max_abs(column)} > {_LARGE} THEN avg({column} / {_SCALE_FACTOR}) * {_SCALE_FACTOR}
        ELSE avg({column}) END"""


def exact_deviation(column: str, function: str = "stddev_samp") -> str:
    """Return SQL for the standard deviation of a column, which is 0 for a single value and never infinite."""
    return f"""CASE WHEN min({column}) = max({column}) THEN 0D
        WHEN {_max_abs(column)} > {_LARGE} THEN least({function}({column} / {_SCALE_FACTOR}) * {_SCALE_FACTOR}, {sys.float_info.max}D)
        WHEN {_max_abs(column)} < {_SMALL} THEN {function}({column} * {_SCALE_FACTOR}) / {_SCALE_FACTOR}
        ELSE {function}({column}) END"""
