"""Tests that winnowing detects every matching benchmark window with no false positives."""

import random

import pytest

from shelfwise.llm import decontamination, joins
from shelfwise.llm.decontamination import (
    SEGMENT_WORDS,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows, rows_of
from tests.llm import brute_force, corpus

ITEM_SCHEMA = "item_id bigint, text string"


def build_expected_row(doc_id, text, items, window):
    words = brute_force.tokenize_normalized(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        if length := min(
            window, len(item_words := brute_force.tokenize_normalized(item))
        ):
            positions = brute_force.get_covered_positions(
                words, length, set(brute_force.get_ngrams(item_words, length))
            )
            hit_positions |= positions
            item_ids |= {item_id} - {None} if positions else set()
    counts = {"doc_id": doc_id, "n_words": len(words), "n_hit": len(hit_positions)}
    return counts | {
        "spans": brute_force.positions_to_spans(hit_positions),
        "item_ids": sorted(item_ids),
    }


@pytest.mark.parametrize(
    "window, gram, broadcast_bytes", [(10, 5, joins.BROADCAST_BYTES), (6, 2, -1)]
)
def test_hits_match_brute_force_with_and_without_broadcast(
    spark, monkeypatch, window, gram, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(7)
    rows = corpus.with_edge_case_rows(
        corpus.numbered(corpus.generate_text(rng, 200, 3) for _ in range(30))
    )
    items = corpus.numbered(
        corpus.generate_text(rng, size, 3)
        for size in (4, 5, 7, 9, 10, 11, 40, 2 * SEGMENT_WORDS)
    )
    items += [
        items[0],
        (0, "two, three"),
        (None, "one"),
        (50, None),
        (51, ""),
        (52, "la " * 30),
        (53, "οδος"),
    ]
    result = find_contamination(
        corpus.make_dataframe(spark, rows),
        corpus.make_dataframe(spark, items, ITEM_SCHEMA),
        window,
        gram,
    )
    assert_same_rows(result, [build_expected_row(*row, items, window) for row in rows])


def test_detects_full_window_across_segments_but_not_shorter_overlap(spark):
    rng = random.Random(8)
    item_words = corpus.generate_text(rng, 40).split()
    prefixes = {shift: "pad " * (SEGMENT_WORDS - shift) for shift in range(-1, 12)}
    contaminated = [
        (shift, text + " ".join(item_words[shift + 1 : shift + 11]))
        for shift, text in prefixes.items()
    ]
    clean = [
        (shift, text + " ".join(item_words[shift + 1 : shift + 10]))
        for shift, text in prefixes.items()
    ]
    clean += [(None, None)] * 2
    benchmark = corpus.make_dataframe(spark, [(1, " ".join(item_words))], ITEM_SCHEMA)
    assert_same_rows(
        drop_contaminated(
            corpus.make_dataframe(spark, contaminated + clean), benchmark
        ),
        corpus.make_dataframe(spark, clean),
    )


@pytest.mark.parametrize("lengths", [(1, 9), (3, 4, 8), (7, 9)], ids=str)
def test_short_items_match_in_full_across_segments_and_at_end_of_text(spark, lengths):
    rng = random.Random(10)
    items = corpus.numbered(corpus.generate_text(rng, length) for length in lengths)
    suffixes = [
        suffix
        for _, item in items
        for suffix in (item, f"{item} pad", item.rpartition(" ")[0])
    ]
    rows = corpus.numbered(
        "pad " * (SEGMENT_WORDS - shift) + suffix
        for shift in range(-1, 11)
        for suffix in suffixes
    )
    result = find_contamination(
        corpus.make_dataframe(spark, rows),
        corpus.make_dataframe(spark, items, ITEM_SCHEMA),
    )
    assert_same_rows(result, [build_expected_row(*row, items, 10) for row in rows])


def test_winnowing_density_is_about_two_sevenths(spark):
    texts = corpus.make_dataframe(
        spark, [(1, corpus.generate_text(random.Random(9), 7_000))]
    ).select("text")
    assert decontamination.winnow(texts, [], 10, 5).count() == pytest.approx(
        2_000, rel=0.05
    )


def test_empty_benchmark_produces_no_hits(spark):
    result = find_contamination(
        corpus.make_dataframe(spark, [(1, "a b")]),
        corpus.make_dataframe(spark, [], ITEM_SCHEMA),
    )
    assert rows_of(result) == [
        {"doc_id": 1, "n_words": 2, "n_hit": 0, "spans": [], "item_ids": []}
    ]
