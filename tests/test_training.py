"""Tests for training, saving, reloading and comparing snapshot models."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfwise.operators.snapshot_reports import (
    MissingSnapshotsError,
    build_inventory,
    measure_drift,
    require_snapshots,
)
from shelfwise.plans import end_to_end, refresh
from shelfwise.queries import listings, listings_sql, snapshots_sql
from shelfwise.schema import FEATURES, SNAPSHOT_NAMES
from shelfwise.sources.models import ModelStore
from shelfwise.sources.tables import read_table
from shelfwise.streaming.consumers import SnapshotConsumer
from tests import brute_force
from tests.brute_force import assert_cluster_stats_match, group_by, nearest, scores
from tests.compare import query_duckdb, rows_of


def expected_training_rows(data_dir):
    return group_by(
        query_duckdb(data_dir, snapshots_sql.TRAINING_ROWS), "snapshot_name"
    )


@pytest.fixture
def snapshots(spark, awkward_dir):
    return read_table(spark, awkward_dir, "snapshot_rows").filter(
        F.col("snapshot_name").isin(*SNAPSHOT_NAMES)
    )


def check_end_to_end_result(result_df, data_dir):
    source_rows = query_duckdb(
        data_dir, f"{listings_sql.CLEANED_LISTINGS} ORDER BY row_no"
    )
    clusters = group_by(rows_of(result_df), "snapshot_name")
    assert len(clusters) == 3
    for name, rows in brute_force.build_cumulative_snapshots(source_rows).items():
        assert_cluster_stats_match(clusters[name], brute_force.impute_and_filter(rows))


def test_pipeline_trains_on_cumulative_snapshots_of_source(spark, data_dir):
    check_end_to_end_result(listings.listings_to_models(spark, data_dir), data_dir)


def test_pipeline_recovers_from_crash_without_duplicating_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source_df = read_table(spark, awkward_dir, "raw_listings")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotConsumer, "finish", lambda self: 1 / 0)
        end_to_end.run_pipeline(source_df, tmp_path)
    check_end_to_end_result(end_to_end.run_pipeline(source_df, tmp_path), awkward_dir)


def test_refresh_retrains_only_changed_snapshots(spark, snapshots, tmp_path):
    store = ModelStore(spark, tmp_path)

    def run_refresh(df):
        report = {
            row.snapshot_name: row
            for row in refresh.refresh_models(df, store).collect()
        }
        assert all(
            store.load(name).is_stale == (report[name].outcome == "stale")
            for name in store.source_digests()
        )
        return [
            (report[name].outcome, report[name].model_run) for name in SNAPSHOT_NAMES
        ]

    assert run_refresh(snapshots.filter("snapshot_name != 'full'")) == [
        ("trained", 1),
        ("trained", 1),
        ("no_model", None),
    ]
    assert run_refresh(snapshots.filter("snapshot_name != 'medium'")) == [
        ("kept", 1),
        ("stale", 1),
        ("trained", 2),
    ]
    edited_img_link = F.expr(
        "IF(snapshot_name = 'full' AND record_no % 7 = 0, 'edited', img_link)"
    )
    edited_df = snapshots.withColumn("img_link", edited_img_link).repartition(3)
    assert run_refresh(edited_df) == [("kept", 1), ("kept", 1), ("trained", 3)]
    assert len(list(tmp_path.glob("model=medium/*/model.json"))) == 1


def test_missing_snapshots_are_reported_and_fail_startup_check(snapshots):
    require_snapshots(snapshots)
    medium_df = snapshots.filter("snapshot_name = 'medium'")
    inventory = {
        (row["snapshot_name"], row["is_present"], row["all_ready"])
        for row in rows_of(build_inventory(medium_df))
    }
    assert inventory == {
        ("small", False, False),
        ("medium", True, False),
        ("full", False, False),
    }
    with pytest.raises(MissingSnapshotsError, match="small, full"):
        require_snapshots(medium_df)


def test_equal_snapshots_have_zero_drift_regardless_of_summation_order(spark):
    values = ["0.1", "0.2", "0.3", None]
    orderings = {"small": values, "medium": values[::-1]}
    rows = [
        (name, *[value] * len(FEATURES))
        for name, ordering in orderings.items()
        for value in ordering
    ]
    drift_df = measure_drift(
        spark.createDataFrame(rows, ["snapshot_name", *FEATURES]).coalesce(1)
    )
    assert [row.max_gap for row in drift_df.collect()] == [0] * len(FEATURES)
