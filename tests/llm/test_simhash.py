"""Tests that pigeonring filtering and star contraction yield the same components as an all-pairs comparison."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm.components import connected_components
from shelfwise.llm.pigeonring import chain_budgets, find_near_duplicate_links
from shelfwise.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.compare import assert_same_rows
from tests.llm import brute_force, corpus


def flip_random_bits(rng, value, count, among=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), count))


@given(st.integers(0, 9), st.data())
def test_every_near_duplicate_pair_has_chain_within_budget(distance, data):
    diff_bits = sum(
        1 << bit for bit in data.draw(st.sets(st.integers(0, 63), max_size=distance))
    )
    rings = [chain_budgets(start, distance) for start in range(distance + 1)]
    assert any(
        all((diff_bits & mask).bit_count() <= budget for mask, budget in chains)
        for chains in rings
    )
    assert all(
        chains[0][1] == 0 and chains[-1] == (2**64 - 1, distance) for chains in rings
    )


@pytest.mark.parametrize("distance, bucket_limit", [(4, 4096), (4, 60), (2, 4096)])
def test_link_components_match_brute_force(spark, distance, bucket_limit):
    rng = random.Random(13)
    centers = [rng.getrandbits(64) for _ in range(150)]
    neighbors = [
        flip_random_bits(rng, center, rng.randrange(3, 7)) for center in centers * 2
    ]
    dense_cluster = [
        flip_random_bits(rng, centers[0], rng.randrange(1, 9), among=30)
        for _ in range(300)
    ]
    fingerprints = set(
        map(
            brute_force.signed,
            [0, 1, 2**63, 2**64 - 1, *centers, *neighbors, *dense_cluster],
        )
    )
    fingerprints_df = corpus.make_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    links = find_near_duplicate_links(fingerprints_df, distance, bucket_limit).collect()
    assert brute_force.find_connected_components(
        fingerprints, links
    ) == brute_force.find_hamming_components(fingerprints, distance)


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(14).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    components_df = connected_components(
        corpus.make_dataframe(spark, [*edges, (None, 5)], "left bigint, right bigint")
    )
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(15)
    original = corpus.generate_text(rng, 2_000)
    texts = (
        [corpus.generate_text(rng, 50) for _ in range(10)]
        + [f"{original} {n}" for n in range(10)]
        + [original.upper()] * 5
    )
    return [
        *corpus.with_edge_case_rows(corpus.numbered(texts)),
        (None, "a text that has no id"),
    ]


@pytest.fixture(scope="module")
def groups(rows):
    fingerprints = [brute_force.signed(brute_force.simhash(text)) for _, text in rows]
    roots = brute_force.find_hamming_components(fingerprints, 4)
    rows_by_root = {}
    for (doc_id, text), fingerprint in zip(rows, fingerprints):
        rows_by_root.setdefault(roots[fingerprint], []).append(
            (doc_id, text, fingerprint)
        )
    return [
        sorted(group, key=lambda row: (row[0] is None, row[0] or 0))
        for group in rows_by_root.values()
    ]


def test_edge_case_rows_are_grouped_by_text(spark, rows, groups):
    expected = [
        {"doc_id": row[0], "fingerprint": row[2], "component_id": group[0][0]}
        for group in groups
        for row in group
    ]
    assert_same_rows(
        group_near_duplicates(corpus.make_dataframe(spark, rows)), expected
    )


def test_deduplication_keeps_one_row_per_group(spark, rows, groups):
    assert max(map(len, groups)) > 10
    expected_df = corpus.make_dataframe(spark, [group[0][:2] for group in groups])
    assert_same_rows(
        drop_near_duplicates(corpus.make_dataframe(spark, rows)), expected_df
    )
