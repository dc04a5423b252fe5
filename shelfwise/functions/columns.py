"""General column helpers."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def array_literal(values: Sequence[Any], array_type: DataType | str) -> Column:
    """Build an array literal of any length or depth, sent to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values)), array_type)


def evaluated_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would parse the same text
    again for every condition. It does not push filters through a generator.
    """
    return F.explode(F.array(expr))


def unpack_array(
    array: Column | str, prefix: str, names: Sequence[str]
) -> list[Column]:
    """Return one ``<prefix>_<name>`` column per array element."""
    return [
        F.get(array, index).alias(f"{prefix}_{name}")
        for index, name in enumerate(names)
    ]


def uniform_draw(row_id: Column | str, seed: int | str) -> Column:
    """Hash the row id and seed to a uniform value in [0, 1), so that a retried task samples the same rows."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11) / float(1 << 53)
