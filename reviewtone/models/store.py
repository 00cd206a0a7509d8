"""Versioned model releases in a single directory, with one release marked as live.

Releases and the live pointer are versioned separately::

    <folder>/releases/000002-5f1c0a9e/    a complete, immutable model
    <folder>/live/000003-77b0c2d1/        the fourth version of the pointer to the live release

Each is published atomically, so an interruption leaves either the old or the new release live.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtone.models.dense import DenseModel
from reviewtone.models.sparse import SparseModel
from reviewtone.sources.storage import (
    Release,
    find_release,
    latest_release,
    publish,
    list_releases,
)


def load_model(release: Release) -> SparseModel | DenseModel:
    """Load the model in a release, detecting whether it is sparse or dense."""
    return (SparseModel if release.has("vocabulary") else DenseModel).load(release)


@dataclass(frozen=True)
class ModelStore:
    """Versioned store of sparse and dense models. Every job accepts ``folder`` as ``model_dir``."""

    spark: SparkSession
    folder: str

    def publish(self, model: SparseModel | DenseModel) -> int:
        """Save a model as the first unused version from 1, make it live and return the version."""
        version = next(version for version in count(1) if not self.release(version))
        self.add(version, model)
        self.make_live(version)
        return version

    def add(self, version: int, model: SparseModel | DenseModel) -> None:
        """Save a model as release ``version``, which must not exist, without making it live."""
        if self.release(version):
            raise FileExistsError(f"{self.folder} holds a release {version} already")
        with publish(self.spark, f"{self.folder}/releases", version) as release:
            model.save(release)

    def make_live(self, version: int) -> None:
        """Promote or roll back to an existing release, without copying or retraining it."""
        self._required(version)
        with publish(self.spark, f"{self.folder}/live") as pointer:
            pointer.write_json("live.json", {"release": version})

    def release(self, version: int) -> Release | None:
        """Return release ``version``, or ``None`` if it is missing or incomplete."""
        return find_release(self.spark, f"{self.folder}/releases", version)

    def live(self) -> Release | None:
        """Return the live release, or ``None`` if no release has gone live yet."""
        pointer = latest_release(self.spark, f"{self.folder}/live")
        return pointer and self.release(pointer.read_json("live.json")["release"])

    def history(self) -> list[int]:
        """Return the history of live release versions, oldest first."""
        pointers = list_releases(self.spark, f"{self.folder}/live")
        return [pointer.read_json("live.json")["release"] for pointer in pointers]

    def load(self, version: int | None = None) -> SparseModel | DenseModel:
        """Load a model with its saved cleaner and settings. Defaults to the live release."""
        return load_model(self._required(version))

    def score(self, df: DataFrame, text_col: str = "review") -> DataFrame:
        """Score ``df`` with the live model and add its version as ``release``."""
        version = self._required(None).number
        return (
            self.load(version).score(df, text_col).withColumn("release", F.lit(version))
        )

    def _required(self, version: int | None) -> Release:
        release = self.live() if version is None else self.release(version)
        if release is None:
            description = "live release" if version is None else f"release {version}"
            raise FileNotFoundError(f"{self.folder} has no {description}")
        return release
