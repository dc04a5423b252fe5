"""Deduplicate redelivered messages and partition them by hour in a single shuffle."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import array_literal, uniform_draw
from shelfwise.operators.messages import count_deliveries

# Hours this far apart share a slot, so the size histogram has a fixed length for any time range.
_SLOTS = 2_048
# Size of a decoded row, excluding its key and value.
_ROW_OVERHEAD_BYTES = 200
MIN_TASK_BYTES = 1 << 20
# An offset is a hot key if its duplicates would exceed this fraction of a task's target size.
_SKEW_THRESHOLD = 0.25


def _hour_slot() -> Column:
    hour = F.coalesce(F.floor(F.unix_seconds("msg_time") / 3_600), F.lit(0))
    return F.pmod(hour, F.lit(_SLOTS)).cast("int")


def _target_partition_bytes(spark: SparkSession) -> int:
    """Return the advisory partition size. It is applied to uncompressed bytes because a task sorts its rows twice."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return max(
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        ),
        MIN_TASK_BYTES,
    )


def _in_even_tasks(
    messages: DataFrame, sizes: Mapping[int, int], task_bytes: int
) -> DataFrame:
    """Range-partition messages by hour slot into evenly sized partitions, with the partition id in ``_task``.

    Small hours share a partition and large hours are split. A message's offset determines its position within the
    hour, so its duplicates are co-located.
    """
    boundaries = [0, *accumulate(sizes.get(slot, 0) for slot in range(_SLOTS))]
    total_bytes = boundaries[-1]
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        total_bytes // task_bytes + 1, min(num_cores, total_bytes // MIN_TASK_BYTES)
    )
    start, end = (
        F.get(array_literal(boundaries, "array<bigint>"), _hour_slot() + step)
        for step in (0, 1)
    )
    position = start + F.floor((end - start) * uniform_draw("msg_offset", "hours"))
    return messages.withColumn(
        "_task", (position / (total_bytes // num_tasks + 1)).cast("int")
    ).repartitionById(num_tasks, "_task")


def count_deliveries_by_hour(messages: DataFrame) -> DataFrame | None:
    """Collect size statistics, then run ``count_deliveries`` on evenly sized partitions that each span few hours.

    Returns None if duplicates of an offset fall in different hour slots, which can happen when a message is resent.
    """
    task_bytes = _target_partition_bytes(messages.sparkSession)
    row_bytes = sum(
        (
            F.coalesce(F.octet_length(name), F.lit(0))
            for name in ("msg_key", "msg_value")
        ),
        _ROW_OVERHEAD_BYTES,
    )
    offset_stats = messages.groupBy("msg_offset").agg(
        F.min(_hour_slot()).alias("slot"),
        F.max(_hour_slot()).alias("last_slot"),
        F.sum(row_bytes).alias("size"),
    )
    is_hot = F.col("size") > _SKEW_THRESHOLD * task_bytes
    aggregates = (
        F.sum(F.when(is_hot, 0).otherwise(F.col("size"))).alias("size"),
        F.collect_list(F.when(is_hot, F.col("msg_offset"))).alias("heavy"),
        F.bool_or(F.col("slot") != F.col("last_slot")).alias("has_copies_elsewhere"),
    )
    slot_stats = offset_stats.groupBy("slot").agg(*aggregates).collect()
    if any(row.has_copies_elsewhere for row in slot_stats):
        return None

    hot_offsets = [offset for row in slot_stats for offset in row.heavy]
    has_hot_offset = F.coalesce(F.col("msg_offset").isin(hot_offsets), F.lit(False))
    non_skewed = _in_even_tasks(
        messages.filter(~has_hot_offset),
        {row.slot: row.size for row in slot_stats},
        task_bytes,
    )
    counts = count_deliveries(non_skewed, within=["_task"]).drop("_task")
    # Pre-aggregate hot offsets before the shuffle, or all their duplicates would go to a single task.
    return (
        counts.unionByName(count_deliveries(messages.filter(has_hot_offset)))
        if hot_offsets
        else counts
    )
