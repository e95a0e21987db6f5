"""A file-based registry of response models, with one model published at a time.

Every version stores a pointer to the published model, which may be in an earlier version. The pointer changes
only on commit, so publishing is atomic: readers get the old model until a run has written everything.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from patronage.operators.response_model import ResponseModel
from patronage.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class Release:
    """A model saved as ``name`` in version ``number``. ``trained_on`` is a fingerprint of its training data."""

    number: int
    name: str
    trained_on: str


class ModelRegistry:
    def __init__(self, spark: SparkSession, path: str):
        self.folder = VersionedFolder(spark, path)

    def published(self) -> Release | None:
        return next(self._pointers(), None)

    def model(self, release: Release | None = None) -> ResponseModel:
        """Load the model for ``release``, defaulting to the published release."""
        if not (release := release or self.published()):
            raise FileNotFoundError(
                f"No model has been published in {self.folder.path}"
            )
        return ResponseModel.from_dict(
            self.folder.committed(release.number).read_json(release.name)
        )

    def save(
        self,
        version: Version,
        name: str,
        model: ResponseModel,
        training_fingerprint: str,
    ) -> Release:
        """Save ``model``, including its categories, as part of ``version``."""
        version.write_json(name, model.to_dict())
        return Release(version.number, name, training_fingerprint)

    def point(self, version: Version, release: Release) -> None:
        """Set the release to publish when ``version`` is committed. Required for every version."""
        version.write_json("published", vars(release))

    def roll_back(self) -> Release:
        """Roll back to the most recently published release that predates the current one."""
        with self.folder.new_version("rollback") as version:
            history = self._pointers()
            current = next(history, None)
            if not (
                previous := next(
                    (release for release in history if release.number < current.number),
                    None,
                )
            ):
                raise FileNotFoundError(
                    f"{self.folder.path} has no earlier model to go back to"
                )
            self.point(version, previous)
        return previous

    def _pointers(self) -> Iterator[Release]:
        return (
            Release(**version.read_json("published"))
            for version in self.folder.newest_first()
        )
