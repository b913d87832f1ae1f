"""A file-based registry of versioned models, published by training jobs and loaded by running classifiers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from postlens.models.classifiers import MediaModel
from postlens.sources.files import FileSystemClient

_PUBLISHED_MARKER = "_PUBLISHED"


class ModelRegistry:
    """Stores immutable model versions, which become visible only once they are fully written."""

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self._spark = spark
        self._folder = root_dir
        self._files = FileSystemClient(spark)

    def _highest(self, suffix: str = "") -> int:
        paths = self._files.glob(f"{self._folder}/version=*{suffix}")
        return max(
            (int(path.removesuffix(suffix).rsplit("=", 1)[1]) for path in paths),
            default=0,
        )

    def latest_version(self) -> int | None:
        """Return the latest published version, or None if nothing has been published."""
        return self._highest(f"/{_PUBLISHED_MARKER}") or None

    def publish(self, model: MediaModel) -> int:
        """Save a model as the next version and return its number. Partially written versions are skipped."""
        version = self._highest() + 1
        model.save(f"{self._folder}/version={version}")
        self._files.touch(f"{self._folder}/version={version}/{_PUBLISHED_MARKER}")
        return version

    def load(self, version: int) -> MediaModel:
        """Load the model published as ``version``."""
        return MediaModel.load(self._spark, f"{self._folder}/version={version}")
