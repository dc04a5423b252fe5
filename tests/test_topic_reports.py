"""Tests for the quarantine table and the reports on a stored topic."""

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import ranking
from shelfwise.plans.quarantine import append_to_quarantine
from shelfwise.queries import messages
from shelfwise.queries.common_sql import explode_segments
from shelfwise.queries.messages_sql import DECODED_TOPIC_CTE, SEGMENT_CHANGES
from shelfwise.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, query_duckdb, rows_of


def test_quarantine_preserves_raw_bytes_and_is_idempotent(spark, awkward_dir, tmp_path):
    topic_df = read_table(spark, awkward_dir, "topic_messages")
    append_to_quarantine(topic_df.filter(F.col("msg_key") == "HOT"), tmp_path)
    append_to_quarantine(topic_df, tmp_path)
    expected = query_duckdb(
        awkward_dir,
        f"{DECODED_TOPIC_CTE} SELECT * EXCLUDE (body) FROM judged WHERE reason IS NOT NULL",
    )
    assert_same_rows(append_to_quarantine(topic_df, tmp_path), expected)


@pytest.mark.parametrize("range_rows", [3, 20])
def test_detects_segment_changes_across_range_boundaries_of_hot_key(
    spark, awkward_dir, monkeypatch, range_rows
):
    monkeypatch.setattr(ranking, "TARGET_RANGE_ROWS", range_rows)
    assert_same_rows(
        messages.segment_changes(spark, awkward_dir),
        query_duckdb(awkward_dir, SEGMENT_CHANGES),
    )


def test_approximate_cutoffs_are_within_rank_error_tolerance(spark, data_dir):
    offsets = [
        row["msg_offset"]
        for row in query_duckdb(
            data_dir, f"{DECODED_TOPIC_CTE} FROM accepted ORDER BY msg_offset"
        )
    ]
    cutoffs = {
        row["snapshot_name"]: row
        for row in rows_of(messages.approx_thirds_cutoffs(spark, data_dir))
    }
    assert len(cutoffs) == 3
    for name, exact in brute_force.build_cumulative_snapshots(offsets).items():
        cutoff = cutoffs[name]
        assert (cutoff["accepted"], cutoff["target_rows"]) == (len(offsets), len(exact))
        assert cutoff["row_count"] == offsets.index(cutoff["cutoff_offset"]) + 1
        assert abs(cutoff["row_count"] - len(exact)) <= (
            0 if name == "full" else math.ceil(len(offsets) / 1000)
        )


def test_segment_reach_is_within_five_percent(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        f"""{DECODED_TOPIC_CTE} SELECT description, count(*) AS messages, count(DISTINCT msg_key) AS products
        FROM {explode_segments("decoded")} GROUP BY ALL""",
    )
    estimates = {
        row["description"]: row
        for row in rows_of(messages.approx_segment_reach(spark, data_dir))
    }
    assert len(estimates) == len(exact_counts)
    for segment in exact_counts:
        estimate = estimates[segment["description"]]
        assert estimate["message_count"] == segment["messages"]
        assert (
            abs(estimate["product_estimate"] - segment["products"])
            <= 0.05 * segment["products"]
        )
