"""Tests that the license scan's filtered join matches a brute-force comparison of all blocks and templates."""

import random
from fractions import Fraction

import pytest

from shelfwise.llm.license_notices import TEMPLATES
from shelfwise.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, rows_of
from tests.llm import brute_force, corpus


def build_expected_row(doc_id, text, templates, phrases, threshold, stride):
    words, matches, phrase_hits = brute_force.tokenize_normalized(text), set(), []
    for label, template in templates:
        target_words = set(brute_force.tokenize_normalized(template))
        for start in range(0, max(len(words) - stride, 1), stride):
            containment = Fraction(
                len(target_words.intersection(words[start : start + 2 * stride])),
                len(target_words),
            )
            if containment >= Fraction(str(threshold)):
                matches.add(
                    (
                        start,
                        min(start + 2 * stride, len(words)),
                        label,
                        float(containment),
                    )
                )
    for label, phrase in phrases:
        target_words = brute_force.tokenize_normalized(phrase)
        phrase_hits += [
            (start, label)
            for start in range(len(words))
            if words[start : start + len(target_words)] == target_words
        ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "phrases": [dict(zip(("start", "label"), hit)) for hit in sorted(phrase_hits)],
        "matches": [
            dict(zip(("start", "end", "label", "containment"), match))
            for match in sorted(matches)
        ],
        "labels": sorted(
            {hit[1] for hit in phrase_hits} | {match[2] for match in matches}
        ),
        "score": (
            1.0 if phrase_hits else max((match[3] for match in matches), default=0.0)
        ),
    }


@pytest.mark.parametrize("threshold", [0.7, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(11)
    templates = [
        (f"t{n % 9}", corpus.generate_text(rng, rng.randrange(1, 14), 25))
        for n in range(15)
    ]
    phrases = [
        ("p", "w1 w2"),
        ("q", "W1, w2 w3"),
        ("la", "la la"),
        ("ends", "THREE nul"),
    ]
    rows = corpus.with_edge_case_rows(
        corpus.numbered(
            corpus.generate_text(rng, size, 30) for size in [*range(60, 0, -1), 5_000]
        )
    )
    result = scan_licenses(
        corpus.make_dataframe(spark, rows), templates, phrases, threshold, stride=8
    )
    assert_same_rows(
        result,
        [build_expected_row(*row, templates, phrases, threshold, 8) for row in rows],
    )


def test_detects_default_notices_regardless_of_offset_and_line_wrapping(spark):
    rng = random.Random(12)
    notices = [
        (label, notice.replace(" ", "\n # "), offset)
        for label, notice in TEMPLATES
        for offset in range(30, 70, 3)
    ]
    texts = [
        f"{corpus.generate_text(rng, offset)} {notice} {corpus.generate_text(rng, 80)}"
        for _, notice, offset in notices
    ]
    docs = corpus.make_dataframe(
        spark,
        corpus.numbered([*texts, "A driving license is issued under the general law."]),
    )
    labels = {row["doc_id"]: row["labels"] for row in rows_of(scan_licenses(docs))}
    assert all(label in labels[doc_id] for doc_id, (label, _, _) in enumerate(notices))
    assert labels[len(texts)] == []


def test_detects_long_template_without_false_positives_for_short_templates(spark):
    rng = random.Random(13)
    full_text = corpus.generate_text(rng, 200)
    texts = [
        f"{'pad ' * offset}{full_text}{' pad' * 600}" for offset in range(0, 700, 50)
    ]
    docs = corpus.make_dataframe(
        spark, corpus.numbered([*texts, f"free {'pad ' * 70} use", "free for use"])
    )
    rows = rows_of(
        scan_licenses(docs, [("long", full_text), ("short", "free use")]).orderBy(
            "doc_id"
        )
    )
    assert [row["labels"] for row in rows] == [*[["long"]] * len(texts), [], ["short"]]


def test_empty_templates_and_phrases_produce_no_matches(spark):
    (row,) = rows_of(
        scan_licenses(
            corpus.make_dataframe(spark, [(1, "cc by")]), templates=(), phrases=()
        )
    )
    assert (row["n_words"], row["labels"], row["score"]) == (2, [], 0)
