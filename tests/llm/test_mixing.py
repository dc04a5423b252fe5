"""Tests that temperature mixing meets its entropy target and per-source sampling quotas."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.mixing import plan_mixture
from shelfwise.operators import lookup
from tests.compare import assert_same_rows, rows_of
from tests.llm import brute_force, corpus

SCHEMA = "doc_id bigint, text string, source string"
_RNG = random.Random(3)
_SOURCES = ["hot"] * 500 + ["mid"] * 100 + [None] * 40 + ["tiny"] * 10
ROWS = [
    (doc_id, corpus.generate_text(_RNG, _RNG.randrange(40)), source)
    for doc_id, source in enumerate(_SOURCES)
]
TOKEN_COUNTS = {
    doc_id: len(brute_force.tokenize_whitespace(text)) + 1 for doc_id, text, _ in ROWS
}


@pytest.fixture(scope="module")
def docs(spark):
    return corpus.make_dataframe(spark, ROWS, SCHEMA)


@pytest.fixture(scope="module")
def mixture(docs):
    return plan_mixture(docs, target_entropy=0.8, max_epochs=10, block_tokens=300)


@pytest.fixture(scope="module")
def draws(mixture):
    return sorted(rows_of(mixture.draws), key=lambda draw: draw["position"])


def test_weights_are_temperature_scaled_to_target_entropy(mixture):
    sources = rows_of(mixture.sources)
    raw_weights = [
        sum(TOKEN_COUNTS[row[0]] for row in ROWS if row[2] == source["source"])
        ** mixture.exponent
        for source in sources
    ]
    weights = [source["weight"] for source in sources]
    assert weights == pytest.approx(
        [raw_weight / sum(raw_weights) for raw_weight in raw_weights]
    )
    assert -sum(weight * math.log(weight, 4) for weight in weights) == pytest.approx(
        0.8
    )


def test_each_source_fills_quota_with_full_epochs_then_partial_epoch(mixture, draws):
    for source in rows_of(mixture.sources):
        source_draws, offset = [
            draw for draw in draws if draw["source"] == source["source"]
        ], 0
        for draw in source_draws:
            assert (draw["offset"], draw["epoch"]) == (
                offset,
                offset // source["source_tokens"],
            )
            offset += TOKEN_COUNTS[draw["doc_id"]]
        assert (
            abs(offset - source["weight"] * sum(TOKEN_COUNTS.values()))
            <= max(TOKEN_COUNTS.values()) / 2 + 1
        )
        assert len({(draw["doc_id"], draw["epoch"]) for draw in source_draws}) == len(
            source_draws
        )


def test_blocks_are_contiguous_and_reshuffled_between_epochs(draws):
    draws_by_epoch = [
        [draw for draw in draws if (draw["source"], draw["epoch"]) == (None, epoch)]
        for epoch in (0, 1)
    ]
    first, second = (
        [draw["doc_id"] for draw in epoch_draws] for epoch_draws in draws_by_epoch
    )
    assert first != second and sorted(first) == sorted(second)
    blocks = [draw["block"] for draw in draws_by_epoch[0]]
    assert len(set(blocks)) > 1 and blocks == sorted(blocks, key=blocks.index)


def test_max_epochs_overrides_target_entropy(docs):
    capped_mixture = plan_mixture(
        docs, target_entropy=1, max_epochs=2, budget=500, tokens=F.lit(1)
    )
    assert max(
        row["weight"] * 500 / row["source_docs"]
        for row in rows_of(capped_mixture.sources)
    ) == pytest.approx(2)
    with pytest.raises(ValueError, match="cannot fill"):
        plan_mixture(docs, max_epochs=2, budget=3 * sum(TOKEN_COUNTS.values()))


def test_mixture_is_independent_of_partitioning_and_broadcast_threshold(
    spark, draws, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 2)
    replanned = plan_mixture(
        corpus.make_dataframe(spark, ROWS[::-1], SCHEMA, 1),
        0.8,
        max_epochs=10,
        block_tokens=300,
    )
    assert_same_rows(replanned.draws, draws)


def test_single_source_samples_all_edge_case_rows_in_every_epoch(spark):
    rows = [
        (*row, None)
        for row in corpus.with_edge_case_rows(corpus.numbered(["a b", "c"]))
    ]
    docs = corpus.make_dataframe(spark, rows, SCHEMA)
    total_tokens = sum(
        len(brute_force.tokenize_whitespace(text)) + 1 for _, text, _ in rows
    )
    mixed_rows = rows_of(plan_mixture(docs, budget=2 * total_tokens).apply(docs))
    draw_counts = Counter(
        (row["doc_id"], row["text"], row["source"], row["epoch"]) for row in mixed_rows
    )
    assert draw_counts == Counter((*row, epoch) for row in rows for epoch in (0, 1))
    assert {row["weight"] for row in mixed_rows} == {"extra"}
