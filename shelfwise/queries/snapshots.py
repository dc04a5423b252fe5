"""Queries that validate and prepare ``snapshot_rows``, the training input."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import snapshot_reports, training_rows
from shelfwise.plans.training import training_set
from shelfwise.schema import FEATURES, SOURCE_COLUMNS
from shelfwise.sources.snapshots import SnapshotStore
from shelfwise.sources.storage import publish_table, new_scratch_path
from shelfwise.sources.tables import read_table


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_rows")


def snapshot_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots to CSV and read them back with typed features, as in the consumer-to-training handoff."""
    store = SnapshotStore(spark, new_scratch_path(spark, "snapshots"))
    snapshots_df = _read_snapshots(spark, data_dir).withColumnRenamed(
        "sent_at", "timestamp"
    )
    store.replace(snapshot_reports.list_snapshot_names(snapshots_df), snapshots_df)
    raw_df = store.read().selectExpr(
        "snapshot_name", "record_no", *SOURCE_COLUMNS, "timestamp AS sent_at"
    )
    return training_rows.cast_features(raw_df)


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which snapshots exist, with their row counts and first and last product IDs."""
    return snapshot_reports.build_inventory(_read_snapshots(spark, data_dir))


def snapshot_nesting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each snapshot is a prefix of the next larger one and return the mismatched records."""
    return snapshot_reports.find_prefix_mismatches(_read_snapshots(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing value count and imputation mean per snapshot and feature."""
    return snapshot_reports.count_missing_cells(_read_snapshots(spark, data_dir))


def snapshot_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows with out-of-range discounts or ratings (a sign of shifted columns) and whether training keeps them."""
    return snapshot_reports.audit_ranges(_read_snapshots(spark, data_dir))


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each snapshot's training rows: cast features, impute with means and drop out-of-range discounts."""
    raw_df = _read_snapshots(spark, data_dir).select(
        "snapshot_name", "record_no", "product_id", *FEATURES
    )
    return training_rows.prepare(raw_df)


def fit_snapshot_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the imputation values and scaling parameters for each snapshot."""
    with training_set(_read_snapshots(spark, data_dir)) as training_data:
        return publish_table(
            training_data.scaler_table(), new_scratch_path(spark, "scalers")
        )


def snapshot_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between consecutive snapshots."""
    return snapshot_reports.measure_drift(_read_snapshots(spark, data_dir))
