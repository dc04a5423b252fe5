"""Save and load models and their cluster statistics as small JSON documents."""

import logging
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from shelfwise.clustering.model import Model, Scaler
from shelfwise.sources.storage import (
    Location,
    Version,
    VersionedFolder,
    to_safe_folder_name,
)

log = logging.getLogger(__name__)

_MODEL_FILE = "model.json"
_STATISTICS_FILE = "cluster_stats.json"


def _write_statistics(
    version: Version, cluster_stats: Iterable[Mapping[str, Any]]
) -> None:
    sorted_stats = sorted(cluster_stats, key=lambda cluster: cluster["cluster_id"])
    (version.location / _STATISTICS_FILE).write_json(
        {str(cluster["cluster_id"]): cluster for cluster in sorted_stats}
    )


def publish_statistics(
    spark: SparkSession, cluster_stats: Iterable[Mapping[str, Any]], folder: str
) -> None:
    """Replace the statistics in ``folder`` for clusters that have no saved model."""
    with VersionedFolder(spark, folder).publish() as version:
        _write_statistics(version, cluster_stats)


class ModelStore:
    """A folder-backed store of named models. Saving under an existing name atomically replaces the model."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self.folder}/model={to_safe_folder_name(name)}"
        )

    def _latest(self, name: str) -> tuple[Location, dict[str, Any]]:
        """Return a model's file location and latest metadata. Metadata-only versions point to earlier files."""
        versions = self._versions(name)
        latest = versions.latest()
        return (
            versions.folder(latest.notes.get("files_in", latest.number)),
            latest.notes,
        )

    def begin_run(self) -> int:
        """Register a new training run in this store and return its 1-based run number."""
        with VersionedFolder(self.spark, f"{self.folder}/runs").publish() as version:
            return version.number

    def save(
        self,
        name: str,
        model: Model,
        cluster_stats: Iterable[Mapping[str, Any]] | None = None,
        source_digest: str | None = None,
    ) -> None:
        """Save a model, optionally with one statistics record per ``cluster_id`` and a digest of its source rows."""
        with self._versions(name).publish() as version:
            (version.location / _MODEL_FILE).write_json(model.parameters())
            if cluster_stats is not None:
                _write_statistics(version, cluster_stats)
            version.notes.update(name=name, run=model.run, source_digest=source_digest)

    def set_stale(self, name: str, is_stale: bool) -> None:
        """Update the stale flag of the model saved under ``name``, if it exists, without rewriting its files."""
        versions = self._versions(name)
        latest = next(versions.history(), None)
        if latest and latest.notes.get("is_stale", False) != is_stale:
            with versions.publish() as version:
                version.notes.update(
                    {"files_in": latest.number} | latest.notes, is_stale=is_stale
                )

    def source_digests(self) -> dict[str, str | None]:
        """Return the source digest of each saved model, keyed by model name."""
        model_dirs = (
            child
            for child in Location(self.spark, self.folder).children()
            if child.startswith("model=")
        )
        latest = (
            next(VersionedFolder(self.spark, f"{self.folder}/{child}").history(), None)
            for child in model_dirs
        )
        model_metadata = (
            version.notes for version in latest if version and "name" in version.notes
        )
        return {
            metadata["name"]: metadata["source_digest"] for metadata in model_metadata
        }

    def load(self, name: str) -> Model:
        """Load the latest model saved under ``name``. Raise ``FileNotFoundError`` if there is none."""
        folder, metadata = self._latest(name)
        params = (folder / _MODEL_FILE).read_json()
        model = Model(
            Scaler(**params["scaler"]),
            params["centers"],
            metadata.get("run"),
            metadata.get("is_stale", False),
        )
        if model.is_stale:
            log.warning(
                "model %r is stale: no run since run %s could train its snapshot",
                name,
                model.run,
            )
        return model

    def statistics(self, name: str) -> dict[str, dict[str, Any]]:
        """Return the statistics saved with a model, keyed by cluster ID."""
        folder, _ = self._latest(name)
        return (folder / _STATISTICS_FILE).read_json()
