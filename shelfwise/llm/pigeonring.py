"""Hamming distance search over 64-bit fingerprints using the pigeonring principle (Qin and Xiao, VLDB 2018).

The bits form a ring of d + 1 segments. If two fingerprints differ in at most d bits, there is a starting segment from
which every chain of l consecutive segments has at most l * d / (d + 1) differing bits. A chain of length 1 must match
exactly, so fingerprints are bucketed by segment value. Longer chains then prune the candidate pairs in each bucket, and
only the remaining pairs get the full Hamming distance check.

Oversized buckets are split, never truncated: the bits that vary within the bucket are distributed round-robin into
d + 1 parts, and any pair within distance d matches on at least one part.
"""

import operator
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import array_literal
from shelfwise.llm.batches import split_by_size, sizes_to_offsets
from shelfwise.llm.joins import join_on
from shelfwise.sources.storage import materialize

BITS = 64
BUCKET_LIMIT = 4096

_BUCKET_KEY = ("chain_start", "mask", "value")
# Buckets are processed in batches of about this many fingerprints so that they fit in the CPU cache.
_BATCH_FINGERPRINTS = 1 << 15


def _split_bits_round_robin(bits_col: str, num_parts: int) -> Column:
    """Distribute the set bits of ``bits_col`` round-robin across ``num_parts`` masks."""
    set_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit({bits_col}, bit) = 1)"
    part_bits = f"filter({set_bits}, (bit, turn) -> turn % {num_parts} = part)"
    mask = f"aggregate({part_bits}, 0L, (dealt, bit) -> dealt | shiftleft(1L, bit))"
    return F.expr(f"transform(sequence(0, {num_parts - 1}), part -> {mask})")


def _segment_masks(num_segments: int) -> list[int]:
    return [
        sum(1 << bit for bit in range(segment, BITS, num_segments))
        for segment in range(num_segments)
    ]


def chain_budgets(start: int, max_distance: int) -> list[tuple[int, int]]:
    """Return (mask, distance budget) for each chain from segment ``start``, from the shortest to the full ring."""
    ring = _segment_masks(max_distance + 1)
    masks = accumulate(ring[start:] + ring[:start], operator.or_)
    return [
        (mask, length * max_distance // len(ring))
        for length, mask in enumerate(masks, 1)
    ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. Path compression keeps every ``roots`` entry at the lowest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _spanning_links(
    buckets: pa.ListArray, chains: list[tuple[int, int]]
) -> pa.RecordBatch:
    """Return at most one edge per member, preserving the connected components of each bucket's near-duplicate pairs."""
    members = buckets.flatten().to_numpy()
    bits = members.view(np.uint64)
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
    roots = np.arange(len(members))
    active = np.arange(len(members))
    for offset in range(1, sizes.max()):
        active = active[active + offset < bucket_ends[active]]
        candidates = active
        diff_bits = bits[active] ^ bits[active + offset]
        for mask, budget in chains[1:]:
            within_budget = np.flatnonzero(
                np.bitwise_count(diff_bits & np.uint64(mask)) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        _union_sets(roots, candidates, candidates + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    return pa.record_batch(
        {"left": members[non_roots], "right": members[roots[non_roots]]}
    )


def _link_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(max_distance + 1):
            buckets = batch["members"].filter(pc.equal(batch["chain_start"], start))
            for chunk in split_by_size(
                buckets, buckets.value_lengths().to_numpy(), _BATCH_FINGERPRINTS
            ):
                yield _spanning_links(chunk, chain_budgets(start, max_distance))


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct, non-null values in the bigint column ``fingerprint``. Buckets larger than
    ``bucket_limit`` are split; the limit affects performance but not the resulting components.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must lie in [0, {BITS}), not {max_distance}")
    num_parts = max_distance + 1
    masked_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    masks = array_literal(
        np.array(_segment_masks(num_parts), np.uint64).view(np.int64).tolist(),
        "array<bigint>",
    )
    segments = F.posexplode(masks).alias("chain_start", "mask")
    pending = fingerprints.select("fingerprint", segments).withColumn(
        "value", masked_value
    )
    finalised = []
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        buckets = pending.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = materialize(
            buckets.filter(
                (F.col("size") > bucket_limit) & (F.bit_count("varying") >= num_parts)
            )
        )
        if oversized.isEmpty():
            break
        finalised.append(
            join_on(pending, oversized.select(*_BUCKET_KEY), _BUCKET_KEY, "left_anti")
        )
        to_split = join_on(
            pending,
            oversized.select(
                *_BUCKET_KEY,
                _split_bits_round_robin("varying", num_parts).alias("parts"),
            ),
            _BUCKET_KEY,
        )
        refined_masks = F.transform("parts", lambda part: part.bitwiseOR(F.col("mask")))
        rebucketed = to_split.withColumn("mask", F.explode(refined_masks)).withColumn(
            "value", masked_value
        )
        pending = materialize(rebucketed.drop("parts").distinct())
    return (
        reduce(DataFrame.unionByName, finalised, pending)
        .groupBy(*_BUCKET_KEY)
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
        .mapInArrow(
            partial(_link_buckets, max_distance=max_distance),
            "left bigint, right bigint",
        )
    )
