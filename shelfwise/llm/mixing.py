"""Temperature-based data mixing: source weights, document sampling and training order.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 keeps the original distribution
and 0 makes it uniform over sources. The weight sets the source's quota of the token budget. The quota is filled by
iterating over the source's documents, with the blocks reshuffled every epoch, until it is exhausted.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.joins import join_on
from shelfwise.llm.text import SPACED_WORD, range_array, word_count
from shelfwise.operators.lookup import Lookup
from shelfwise.sources.storage import materialize

TARGET_ENTROPY = 0.95
MAX_EPOCHS = 4.0
BLOCK_TOKENS = 32_768
# A single task sorts each source's blocks, so cap the block count and give larger sources larger blocks.
MAX_BLOCKS = 1 << 20
_BISECTION_STEPS = 50


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a training mix.

    ``sources`` has columns source, source_docs, source_tokens, weight and quota. ``draws`` has one row each time a
    document is sampled: doc_id, source, epoch, block, n_tokens, weight, offset (tokens already drawn from its source)
    and position. Sorting by ``position``, which ranges from 0 to 1, interleaves the sources evenly by weight.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame

    def apply(
        self, docs: DataFrame, columns: Sequence[str] = ("epoch", "position")
    ) -> DataFrame:
        """Return each document once per draw, adding or replacing ``columns`` with values from ``draws``."""
        return join_on(
            docs, self.draws.select("doc_id", "source", *columns), ["doc_id", "source"]
        )


@dataclass(frozen=True)
class _SourceShares:
    """Histogram of token shares: the distinct shares and the number of sources with each."""

    shares: np.ndarray
    counts: np.ndarray

    def normaliser(self, exponent: float) -> float:
        return float(self.counts @ self.shares**exponent)

    def weights(self, exponent: float) -> np.ndarray:
        return self.shares**exponent / self.normaliser(exponent)

    def entropy(self, exponent: float) -> float:
        weights = self.weights(exponent)
        return float(self.counts @ (-weights * np.log(weights))) / math.log(
            self.counts.sum()
        )

    def largest_boost(self, exponent: float) -> float:
        return float((self.weights(exponent) / self.shares).max())

    def choose_exponent(self, target_entropy: float, max_boost: float) -> float:
        """Find the exponent by bisection. Entropy and the smallest source's upsampling factor both fall as it rises."""
        if len(self.shares) < 2:
            return 1.0
        entropy_exponent = _bisect(
            lambda exponent: self.entropy(exponent) >= target_entropy,
            safe=0.0,
            wanted=1.0,
        )
        return _bisect(
            lambda exponent: self.largest_boost(exponent) <= max_boost,
            safe=1.0,
            wanted=entropy_exponent,
        )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Return the value closest to ``wanted`` that satisfies a monotonic predicate known to be true at ``safe``."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def _shuffled_token_offset(
    tokens: str, partition_cols: list[str], id_col: str, seed: int
) -> Column:
    """Return the cumulative token count before each row in a pseudo-random ordering of its window partition."""
    window = Window.partitionBy(*partition_cols).orderBy(
        F.xxhash64(F.lit(seed), *partition_cols, id_col), id_col
    )
    return F.sum(tokens).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        tokens
    )


def _sample_documents(
    doc_sizes: DataFrame, sources: Lookup, block_tokens: int, seed: int
) -> DataFrame:
    """Sample up to each quota, permuting blocks and then documents within blocks so no task sorts a whole source."""
    block_count = F.least(
        F.ceil(F.col("source_tokens") / block_tokens), F.lit(MAX_BLOCKS)
    )
    doc_blocks = sources.attach(doc_sizes).withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), block_count)
    )
    epochs = F.ceil(F.col("quota") / F.col("source_tokens")).cast("int")
    offset_in_epoch = _shuffled_token_offset(
        "block_tokens", ["source", "epoch"], "block", seed
    )
    block_schedule = (
        doc_blocks.groupBy("source", "block", "source_tokens", "quota")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", F.explode(range_array(epochs)))
        .withColumn(
            "block_offset", F.col("epoch") * F.col("source_tokens") + offset_in_epoch
        )
        .filter(F.col("block_offset") < F.col("quota"))
        .select("source", "block", "epoch", "block_offset")
    )
    offset_in_block = _shuffled_token_offset(
        "n_tokens", ["source", "epoch", "block"], "doc_id", seed
    )
    return (
        join_on(doc_blocks, block_schedule, ["source", "block"])
        .withColumn("offset", F.col("block_offset") + offset_in_block)
        .withColumn(
            "position", (F.col("offset") + F.col("n_tokens") / 2) / F.col("quota")
        )
        .filter(F.col("position") < 1)
        .select(
            "doc_id",
            "source",
            "epoch",
            "block",
            "n_tokens",
            "weight",
            "offset",
            "position",
        )
    )


def plan_mixture(
    docs: DataFrame,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
    budget: int | None = None,
    tokens: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``budget`` tokens (default: the corpus size) from documents with a ``source`` column.

    Picks the largest exponent whose weights reach ``target_entropy``, given as a fraction of the uniform entropy, then
    increases it as needed so that no source exceeds ``max_epochs``. A target of 1 therefore gives the most uniform mix
    within that limit. A document is sampled if its midpoint falls within the quota, so each source is at most half a
    document off its quota. ``tokens`` is the token count per document and defaults to the word count plus an end token.

    A null source is treated like any other. Every document counts as at least one token, even if its text is null or
    empty. Rows with the same source and id, including a null id, are sampled together. Permutation ties are broken by
    id, so the plan is independent of partitioning. Long texts are not truncated or split. Other columns are ignored,
    and empty input yields no draws.
    """
    if (
        not 0 <= target_entropy <= 1
        or block_tokens < 1
        or (budget is not None and budget < 1)
    ):
        raise ValueError(
            "the target entropy must lie in [0, 1], and the budget and block size be positive"
        )
    token_count = F.greatest(
        (
            word_count("text", SPACED_WORD) + 1
            if tokens is None
            else tokens.cast("bigint")
        ),
        F.lit(1),
    )
    doc_sizes = materialize(
        docs.groupBy("doc_id", "source").agg(F.sum(token_count).alias("n_tokens"))
    )
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("source_docs"), F.sum("n_tokens").alias("source_tokens")
    )

    # Safe to collect: n tokens allow fewer than sqrt(2n) distinct source sizes, regardless of the number of sources.
    histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    source_tokens, counts = (column.to_numpy() for column in histogram.columns)
    total_tokens = int(source_tokens @ counts)
    budget = budget or total_tokens
    if total_tokens and budget > max_epochs * total_tokens:
        raise ValueError(
            f"{max_epochs} epochs of {total_tokens} tokens cannot fill a budget of {budget}"
        )
    shares = _SourceShares(source_tokens / total_tokens, counts)
    exponent = (
        shares.choose_exponent(target_entropy, max_epochs * total_tokens / budget)
        if total_tokens
        else 1.0
    )

    weight = F.pow(F.col("source_tokens") / total_tokens, exponent) / shares.normaliser(
        exponent
    )
    quotas = totals.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("bigint")}
    )
    sources = Lookup(quotas, ["source"], "source_docs")
    return Mixture(
        exponent,
        sources.table,
        _sample_documents(doc_sizes, sources, block_tokens, seed),
    )
