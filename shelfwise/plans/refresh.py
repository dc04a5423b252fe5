"""Refresh saved models incrementally, retraining only those whose snapshot data has changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.clustering.kmeans import CLUSTER_COUNT
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.plans import training
from shelfwise.schema import SNAPSHOT_NAMES, build_feature_schema, to_feature_dict
from shelfwise.sources.models import ModelStore

KEPT = "kept"
STALE = "stale"
NO_MODEL = "no_model"

_REPORT_SCHEMA = f"snapshot_name string, outcome string, model_run int, training_rows bigint, {build_feature_schema('mean')}"


def compute_snapshot_digests(snapshots: DataFrame, k: int) -> dict[str, str]:
    """Compute a digest of each snapshot's contents and the cluster count, independent of row order."""
    row_json = F.to_json(F.struct(*sorted(set(snapshots.columns) - {"snapshot_name"})))
    row_hashes = snapshots.select("snapshot_name", F.sha2(row_json, 256).alias("hash"))
    hash_sums = (
        F.sum(F.conv(F.substring("hash", start, 16), 16, 10).cast("decimal(38, 0)"))
        for start in (1, 17)
    )
    return dict(
        row_hashes.groupBy("snapshot_name")
        .agg(F.concat_ws(" ", F.lit(k), F.count("*"), *hash_sums))
        .collect()
    )


def refresh_models(
    snapshots: DataFrame, store: ModelStore, k: int = CLUSTER_COUNT
) -> DataFrame:
    """Retrain outdated models, and report on every snapshot that is present, is required or has a model.

    The ``outcome`` is ``kept`` (the training data is unchanged), ``trained``, ``stale`` (training is not possible and
    the previous model is retained) or ``no_model``. The other columns describe the current saved model.
    """
    digests = compute_snapshot_digests(snapshots, k)
    saved_digests = store.source_digests()
    changed_names = sorted(
        name for name in digests if digests[name] != saved_digests.get(name)
    )
    trained_names = training.saved_names(
        training.train_snapshots(snapshots, store, changed_names, k, digests)
    )
    outcomes = (
        dict.fromkeys([*SNAPSHOT_NAMES, *changed_names], NO_MODEL)
        | dict.fromkeys(saved_digests, STALE)
        | dict.fromkeys(trained_names, training.TRAINED)
        | dict.fromkeys(digests.keys() - changed_names, KEPT)
    )
    records = []
    for name, outcome in outcomes.items():
        records.append({"snapshot_name": name, "outcome": outcome})
        if outcome != NO_MODEL:
            store.set_stale(name, outcome == STALE)
            model, clusters = store.load(name), store.statistics(name).values()
            records[-1].update(
                model_run=model.run,
                training_rows=sum(cluster["row_count"] for cluster in clusters),
            )
            records[-1].update(to_feature_dict("mean", model.scaler.mean))
    return create_local_dataframe(store.spark, records, _REPORT_SCHEMA)
