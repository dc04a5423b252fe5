"""End-to-end pipeline: publish source rows as messages, consume them into snapshots and train models."""

import logging

from pyspark.sql import DataFrame

from shelfwise.operators.snapshot_reports import require_snapshot_names
from shelfwise.plans import training
from shelfwise.plans.publishing import publish_listings
from shelfwise.sources.models import ModelStore
from shelfwise.sources.storage import VersionedFolder
from shelfwise.sources.topics import FolderTopic
from shelfwise.streaming.consumers import SnapshotConsumer

log = logging.getLogger(__name__)


def run_pipeline(source: DataFrame, folder: str) -> DataFrame:
    """Publish, consume and train inside ``folder``, and return the clusters of the saved models.

    Rerunning with the same folder resumes an interrupted run: the source is published only once, and the
    consumer restarts from its checkpoint.
    """
    spark = source.sparkSession
    topic_versions = VersionedFolder(spark, f"{folder}/topic")
    if not any(topic_versions.history()):
        with topic_versions.publish() as version:
            version.notes.update(
                vars(
                    publish_listings(
                        source, FolderTopic(spark, version.path("messages"))
                    )
                )
            )
    latest_version = topic_versions.latest()

    store = ModelStore(spark, f"{folder}/models")
    if not latest_version.notes["records_sent"]:
        log.warning("the source is empty, so there is nothing to train on")
        return training.cluster_table(store, [])

    consumer = SnapshotConsumer(
        spark, FolderTopic(spark, latest_version.path("messages")), f"{folder}/consumer"
    ).run()
    require_snapshot_names(consumer.snapshots.folders())
    outcomes = training.train_stored_snapshots(consumer.snapshots, store)
    return training.cluster_table(store, training.saved_names(outcomes))
