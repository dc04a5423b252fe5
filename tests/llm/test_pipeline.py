"""End-to-end pipeline tests with documents targeting each stage. The toxic text is synthetic test data."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfwise.sources.storage import materialize
from tests.compare import rows_of
from tests.llm import corpus

_RNG = random.Random(27)
BENCHMARK_ITEM = corpus.generate_text(_RNG, 30)
CLEAN_DOCS = corpus.numbered(corpus.generate_text(_RNG, 40, 300) for _ in range(300))
TOXIC_DOCS = corpus.numbered(
    (f"{corpus.generate_text(_RNG, 40, 300)} stupid clown" for _ in range(60)), 1_000
)
DUPLICATE_DOCS = corpus.numbered((text.upper() for _, text in CLEAN_DOCS[:20]), 2_000)
CONTAMINATED_DOCS = corpus.numbered(
    (f"{corpus.generate_text(_RNG, 90, 300)} {BENCHMARK_ITEM}" for _ in range(5)), 3_000
)


def get_source(doc_id):
    return "hot" if doc_id % 5 else "rare"


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    rows = CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    return corpus.write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "en", get_source(doc_id), len(text)) for doc_id, text in rows
        ],
        labels=[
            (doc_id, 1, int(doc_id >= 1_000))
            for doc_id, _ in CLEAN_DOCS[:200] + TOXIC_DOCS[:40]
        ],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_pipeline_keeps_only_clean_documents_and_rebalances_sources(spark, planted_dir):
    result = corpus_pipeline.run(spark, planted_dir)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "slot",
        "shard",
    ]
    rows = rows_of(result)
    output_docs = {(row["doc_id"], row["text"]) for row in rows}
    assert (
        {row for row in CLEAN_DOCS if get_source(row[0]) == "rare"}
        < output_docs
        < set(CLEAN_DOCS)
    )
    assert len(rows) == pytest.approx(len(CLEAN_DOCS), abs=1)
    # With two sources, weights of 0.369 and 0.631 give 95% of the maximum entropy.
    assert Counter(row["source"] for row in rows)["rare"] == pytest.approx(
        0.369 * len(CLEAN_DOCS), abs=1
    )


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, planted_dir):
    rows = [
        (*row, None)
        for row in corpus.with_edge_case_rows(
            CLEAN_DOCS[:100] + TOXIC_DOCS[:30] + DUPLICATE_DOCS + CONTAMINATED_DOCS
        )
    ]
    docs = corpus.make_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )
    columns, row_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, planted_dir))
        row_counts[name] = docs.count()
    n_distinct = 100 + len(CONTAMINATED_DOCS) + len(corpus.EDGE_CASE_TEXTS) - 2
    assert list(row_counts.values()) == [
        len(rows) - 30,
        n_distinct,
        *[n_distinct - len(CONTAMINATED_DOCS)] * 3,
    ]


def test_empty_tables_produce_no_shards(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).count() == 0
