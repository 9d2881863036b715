"""Model registry for saving, releasing and loading model versions."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from offerloom.models.export import to_tree_model
from offerloom.models.nodes import ModelTooLargeError
from offerloom.models.stages import read_stages, save_stages
from offerloom.models.trees import TreeModel
from offerloom.session import run_concurrently
from offerloom.sources.tables import table_path
from offerloom.stores.folder import Folder
from offerloom.stores.tables import SnapshotTable

_log = logging.getLogger(__name__)

# Both types add the eight prediction columns to a DataFrame via ``transform``.
OfferModel = TreeModel | PipelineModel

_MLLIB_FOLDER = "mllib"


class ModelRegistry:
    """A directory of model versions and a release log. The latest release is the serving version.

    Versions are immutable and published atomically, so adding one does not affect running jobs.
    To roll back, release an earlier version again.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, str(path)
        self._versions = SnapshotTable(spark, f"{path}/versions")
        self._releases = SnapshotTable(spark, f"{path}/releases")

    def versions(self) -> list[str]:
        """Return the names of all saved versions, oldest first."""
        return self._versions.versions()

    def serving_version(self) -> str | None:
        """Return the serving version, or None if nothing has been released."""
        release = self._releases.current()
        return release.read_note("version") if release else None

    def add(
        self, model: OfferModel, reports: Mapping[str, DataFrame] | None = None
    ) -> str:
        """Save a model with its ``reports`` as a new version, without releasing it.

        A ``PipelineModel`` is saved in both the MLlib format and the faster serving format.
        """
        version = self._versions.next_version()
        with self._versions.folder.publishing(version) as staging:
            writes = [
                partial(report_df.write.parquet, table_path(staging.path, name))
                for name, report_df in (reports or {}).items()
            ]
            if isinstance(model, PipelineModel):
                writes.append(
                    partial(
                        save_stages, self.spark, model, (staging / _MLLIB_FOLDER).path
                    )
                )
            writes.append(partial(self._save_serving_form, model, staging.path))
            run_concurrently(self.spark, writes)
        return version

    def release(self, version: str) -> None:
        """Make ``version`` the serving version."""
        if version not in self.versions():
            raise ValueError(f"there is no model version {version}")
        with self._releases.replacing() as staging:
            staging.write_note("version", version)

    def load(self, version: str | None = None) -> OfferModel:
        """Load a version in its fastest saved format. Defaults to the serving version."""
        return load_model(self.spark, self._folder(version).path)

    def load_stages(self, version: str | None = None) -> PipelineModel:
        """Load a trained version as an MLlib ``PipelineModel``."""
        return read_stages(self.spark, (self._folder(version) / _MLLIB_FOLDER).path)

    def report(self, name: str, version: str | None = None) -> DataFrame:
        """Read a report that was saved with a version."""
        return self.spark.read.parquet(table_path(self._folder(version).path, name))

    def _save_serving_form(self, model: OfferModel, path: str) -> None:
        serving_model = (
            to_serving_model(model) if isinstance(model, PipelineModel) else model
        )
        if isinstance(serving_model, TreeModel):
            serving_model.save(self.spark, path)

    def _folder(self, version: str | None) -> Folder:
        version = version or self.serving_version()
        if version is None:
            raise FileNotFoundError(
                f"no model was released in {self._releases.folder.path}"
            )
        return self._versions.folder / version


def to_serving_model(model: PipelineModel) -> OfferModel:
    """Convert a trained model to a ``TreeModel``, or return it unchanged if it is too large."""
    try:
        return to_tree_model(model)
    except ModelTooLargeError as exc:
        _log.warning("scoring with MLlib, because %s", exc)
        return model


def has_model_tables(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a model in the serving format."""
    return Folder(spark, table_path(path, "model_nodes")).exists()


def load_model(spark: SparkSession, path: str) -> OfferModel:
    """Load a model from a registry, a directory of model tables, or a saved MLlib model."""
    folder = Folder(spark, path)
    if (folder / "versions").exists():
        return ModelRegistry(spark, path).load()
    if has_model_tables(spark, path):
        return TreeModel.load(spark, path)
    return load_pipeline(spark, path)


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load a ``PipelineModel`` from a registry, one of its versions, or a saved pipeline."""
    folder = Folder(spark, path)
    if (folder / "versions").exists():
        return ModelRegistry(spark, path).load_stages()
    mllib_folder = folder / _MLLIB_FOLDER
    return read_stages(
        spark, mllib_folder.path if mllib_folder.exists() else folder.path
    )
