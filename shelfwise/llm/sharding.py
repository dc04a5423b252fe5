"""Shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards take their next free slot in
round-robin order. Slot counts differ by at most one, and adding or removing a shard moves few documents between the
other shards. Assigning a document costs one hash and one lookup in the broadcast table.
"""

import math
from collections.abc import Iterable
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.storage import publish_table

SHARDS = 64
TABLE_SIZE = 65_537
# Caps the broadcast size; each slot stores two integers.
MAX_TABLE_SIZE = 2_100_000


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. The result depends on the set of shard ids, not their order."""
    shards = sorted(set(shards))
    if size > MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"the table size must be a prime below {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(shards) <= size:
        raise ValueError(
            f"a table of {size} slots takes 1 to {size} shards, not {len(shards)}"
        )
    next_slot = {
        shard: xxhash.xxh64_intdigest(f"offset {shard}".encode()) % size
        for shard in shards
    }
    skip = {
        shard: xxhash.xxh64_intdigest(f"skip {shard}".encode()) % (size - 1) + 1
        for shard in shards
    }
    table = [None] * size
    for shard in islice(cycle(shards), size):
        while table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + skip[shard]) % size
        table[next_slot[shard]] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int] = SHARDS,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle. ``shards`` is a shard count or the active shard ids.

    Assignment depends only on the key: rows with equal keys, including nulls, are all retained and go to the same
    shard. Existing ``slot`` and ``shard`` columns are overwritten, and all other columns pass through unchanged.
    Empty input produces empty output.
    """
    slot_to_shard = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, table_size
    )
    lookup = pa.table(
        {
            "slot": np.arange(table_size, dtype=np.int32),
            "shard": pa.array(slot_to_shard, pa.int32()),
        }
    )
    hashed_df = df.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")
    ).drop("shard")
    lookup_df = F.broadcast(df.sparkSession.createDataFrame(lookup))
    return hashed_df.join(lookup_df, hashed_df["slot"] == lookup_df["slot"]).drop(
        lookup_df["slot"]
    )


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Repartition and sort rows by shard for writing. Oversized shards are split across multiple tasks."""
    return df.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")


def write_shards(
    df: DataFrame,
    folder: str,
    shards: int | Iterable[int] = SHARDS,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Publish the output of ``assign_shards`` as Parquet partitioned by shard, and return the published table."""
    return publish_table(
        repartition_by_shard(assign_shards(df, shards, key, table_size)),
        folder,
        ["shard"],
    )
