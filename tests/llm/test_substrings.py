"""Tests that substring deduplication removes exactly the words in windows shared with earlier documents."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm import window_index
from shelfwise.llm.substrings import (
    duplicate_spans,
    factor_lengths,
    remove_duplicate_spans,
)
from shelfwise.llm.window_index import IndexLayout, find_reference_links
from tests.compare import rows_of
from tests.llm import brute_force, corpus

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


def build_expected_rows(rows, length):
    for doc_id, text in rows:
        earlier_texts = [
            other
            for other_id, other in rows
            if None not in (doc_id, other_id) and other_id < doc_id
        ]
        seen_windows = {
            window
            for other in earlier_texts
            for window in brute_force.get_ngrams(
                brute_force.tokenize_whitespace(other), length
            )
        }
        words = brute_force.tokenize_whitespace(text)
        removed_positions = brute_force.get_covered_positions(
            words, length, seen_windows
        )
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(
            removed_positions
        ), brute_force.positions_to_spans(removed_positions)


def test_factorization_is_greedy():
    assert list(factor_lengths("abcdexab", "abc-bcde")) == [3, 2, 1, 2]


def test_finds_window_spanning_factor_boundary():
    assert list(duplicate_spans(b"a b c d e", b"a b c - b c d e", 4)) == [(1, 5)]


@given(WORDS, WORDS, st.integers(1, 6))
def test_duplicate_spans_cover_exactly_the_shared_windows(block, reference, length):
    spans = duplicate_spans(b" ".join(block), b" ".join(reference), length)
    expected = brute_force.get_covered_positions(
        block, length, set(brute_force.get_ngrams(reference, length))
    )
    assert {position for span in spans for position in range(*span)} == expected


@pytest.mark.parametrize(
    "length, layout",
    [
        (13, IndexLayout()),
        (
            6,
            IndexLayout(block_words=7, bucket_text_bytes=4_000, fan_out=3, max_tasks=4),
        ),
    ],
    ids=["one round", "several rounds"],
)
def test_removal_matches_brute_force(spark, monkeypatch, length, layout):
    monkeypatch.setattr(window_index, "_LINKS_PER_MERGE", 20)
    rng = random.Random(5)
    long_text = corpus.generate_text(rng, 3_000)
    texts = [
        corpus.generate_text(rng, rng.randrange(20, 150), rng.choice([2, 4]))
        for _ in range(25)
    ]
    rows = corpus.with_edge_case_rows(
        corpus.numbered(
            [*texts, long_text, long_text[4_000:9_000].replace(" ", "\n\t"), "la " * 13]
        )
    )
    actual = [
        (
            row["doc_id"],
            brute_force.tokenize_whitespace(row["text"]),
            row["n_words"],
            row["n_removed"],
            row["spans"],
        )
        for row in rows_of(
            remove_duplicate_spans(corpus.make_dataframe(spark, rows), length, layout)
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        build_expected_rows(rows, length), key=repr
    )


def test_preserves_formatting_of_remaining_text(spark):
    docs = corpus.make_dataframe(
        spark, [(1, "b c d"), (2, " A\n\nb  c d É\tF\n"), (3, None), (4, "b c d")]
    )
    text_by_id = {
        row["doc_id"]: row["text"] for row in rows_of(remove_duplicate_spans(docs, 3))
    }
    assert text_by_id == {1: "b c d", 2: " A\n\nÉ\tF\n", 3: "", 4: ""}


def test_removes_all_repeats_of_passage_first_seen_in_another_partition(spark):
    rng = random.Random(6)
    passage = corpus.generate_text(rng, 13)
    later_df = corpus.make_dataframe(
        spark, [(2, f"{passage} {corpus.generate_text(rng, 1_000)} {passage}")]
    )
    deduplicated_df = remove_duplicate_spans(
        later_df.union(corpus.make_dataframe(spark, [(1, passage)]))
    )
    assert {row["doc_id"]: row["n_removed"] for row in rows_of(deduplicated_df)} == {
        1: 0,
        2: 26,
    }


def test_each_duplicate_document_has_one_reference_link(spark):
    docs = corpus.make_dataframe(
        spark, corpus.numbered([corpus.generate_text(random.Random(1), 100)] * 500)
    )
    assert sorted(
        row["doc_id"] for row in rows_of(find_reference_links(docs, 13))
    ) == list(range(1, 500))
