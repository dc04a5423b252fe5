"""Tests for the corpus queries against DuckDB and brute-force references, and on empty tables."""

import json
import os
import re
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import queries, queries_sql
from shelfwise.llm.__main__ import main
from shelfwise.llm.tables import CORPUS_SCHEMAS
from shelfwise.sources.tables import get_table_path
from tests.compare import assert_same_rows, get_physical_plan, rows_of, table
from tests.llm import brute_force, corpus
from tests.test_plans import MAX_JIT_METHOD_BYTES

REFERENCE_SQL = {
    queries.substring_dedup: queries_sql.WORDS_LEFT_AFTER_DEDUP,
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS,
    queries.license_scan: queries_sql.LICENSE_PHRASES,
    queries.repetition_quality: queries_sql.REPETITION_METRICS,
    queries.url_verdicts: queries_sql.LONGEST_SITE_RULES,
}


def by_name(query):
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=by_name)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(corpus_dir, name)}'"
            )
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    result = query(spark, corpus_dir)
    assert result.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(result.select(*expected.column_names), expected.to_pylist())


@pytest.mark.parametrize("query", queries.CORPUS_QUERIES, ids=by_name)
def test_empty_tables_produce_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_decontamination_avoids_python_udfs_and_shuffling_on_text(spark, shop_dir):
    plan = get_physical_plan(queries.benchmark_contamination(spark, shop_dir))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    assert not re.search(r"hashpartitioning\(text", plan)
    assert re.search(r"BroadcastHashJoin \[fingerprint", plan) and re.search(
        r"BroadcastHashJoin \[window", plan
    )


def test_winnowing_codegen_stays_below_jit_method_size_limit(spark, shop_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    generated_code = get_physical_plan(
        queries.benchmark_contamination(session, shop_dir), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_JIT_METHOD_BYTES
    )


def test_simhash_groups_match_brute_force(spark, corpus_dir):
    fingerprints = {
        row["doc_id"]: brute_force.simhash(row["text"])
        for row in table(corpus_dir, "documents")
    }
    roots = brute_force.find_hamming_components(fingerprints.values(), 4)
    min_doc_ids = {
        roots[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min_doc_ids[roots[fingerprint]],
        }
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)


def test_token_shards_round_trip_token_ids(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected, start = [], 0
    for row in sorted(table(corpus_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum,
            }
        )
        start += len(ids)
    assert_same_rows(queries.grammar_token_shards(spark, corpus_dir), expected)


def test_sharding_preserves_all_documents(spark, corpus_dir):
    sharded_docs = queries.lookup_table_shards(spark, corpus_dir)
    assert_same_rows(sharded_docs.drop("slot", "shard"), table(corpus_dir, "documents"))


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table(large_dir, "labels")}
    rows = rows_of(queries.toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    outcomes = [
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.8
        and true_pos / (true_pos + false_pos) > 0.9
    )


def test_cli_runs_query(spark, awkward_corpus_dir, tmp_path, capsys):
    main(["repetition_quality", awkward_corpus_dir, str(tmp_path)])
    summary = json.loads(capsys.readouterr().out)
    assert (
        summary["rows"]
        == spark.read.parquet(summary["result"]).count()
        == len(corpus.make_edge_case_tables()["documents"])
    )
