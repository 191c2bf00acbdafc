"""File-based storage for fitted pipelines, keyed by name and version."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from almoner import storage
from almoner.errors import ModelNotFoundError
from almoner.reporting import report


@dataclass(frozen=True)
class ModelStore:
    """An append-only model store in which a version is visible only once its commit marker exists.

    Readers therefore never load a partially written model, even during retraining.
    """

    spark: SparkSession
    folder: str

    def save(self, name: str, model: PipelineModel) -> int:
        version = max(self._folders(name), default=0) + 1
        model.write().session(self.spark).save(self._path(name, version))
        storage.touch(self.spark, self._mark(name, version))
        report("saved a model", name=name, version=version, folder=self.folder)
        return version

    def versions(self, name: str) -> list[int]:
        """Return the committed versions of a model, oldest first."""
        all_versions = self._folders(name)
        return [
            v for v in all_versions if storage.exists(self.spark, self._mark(name, v))
        ]

    def load(self, name: str, version: int | None = None) -> PipelineModel:
        """Load the given version of a model, defaulting to the latest committed version."""
        matching_versions = [v for v in self.versions(name) if version in (v, None)]
        if not matching_versions:
            raise ModelNotFoundError(
                f"{self.folder} has no such model: {name}, version {version}"
            )
        return (
            PipelineModel.read()
            .session(self.spark)
            .load(self._path(name, matching_versions[-1]))
        )

    def _folders(self, name: str) -> list[int]:
        return storage.list_partition_values(
            self.spark, f"{self.folder}/{name}", "version"
        )

    def _path(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/version={version}"

    def _mark(self, name: str, version: int) -> str:
        return f"{self._path(name, version)}/_COMMITTED"
