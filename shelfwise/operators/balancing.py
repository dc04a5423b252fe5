"""Helpers for balancing the parsing of long texts across tasks."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them. Larger scans and streams are unchanged.

    Text compresses so well that the few megabytes Spark assigns to one task can take many seconds to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = (
        not df.isStreaming and 0 < df.rdd.getNumPartitions() <= num_cores // 2
    )
    return df.repartition(num_cores) if is_underpartitioned else df


class SizeSplit:
    """Split rows by a size expression. An observation counts the large rows while ``small`` is processed."""

    def __init__(self, rows: DataFrame, size: Column, threshold: int):
        is_large = F.coalesce(size, F.lit(0)) > threshold
        self._observation = Observation()
        self.small = rows.observe(
            self._observation, F.count_if(is_large).alias("large")
        ).filter(~is_large)
        self.large = rows.filter(is_large)

    def has_large(self) -> bool:
        """Return whether there are large rows. Blocks until an action on ``small`` completes, so run one first."""
        return bool(self._observation.get.get("large"))
