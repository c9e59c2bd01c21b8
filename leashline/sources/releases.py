"""Atomic publishing of multi-part outputs: each version has its own directory, and a marker selects the active one."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from leashline.sources import storage


@dataclass(frozen=True)
class ReleaseStore:
    """An append-only store of immutable versions. Markers are empty files, so switching is atomic."""

    spark: SparkSession
    folder: str

    def history(self) -> list[str]:
        """Return the versions in activation order. The last one is active."""
        return [
            marker.partition("-")[2]
            for marker in storage.list_names(self.spark, f"{self.folder}/_releases")
        ]

    def current(self) -> str:
        """Return the directory of the active version."""
        history = self.history()
        if not history:
            raise FileNotFoundError(
                f"{self.folder} holds no finished version; run the job that makes it first"
            )
        return self.path(history[-1])

    def path(self, version: str) -> str:
        return f"{self.folder}/versions/{version}"

    def new_version(self) -> str:
        """Generate a version name. The version is not visible to readers until it is activated."""
        return f"{len(storage.list_names(self.spark, f'{self.folder}/versions')) + 1:05}-{uuid.uuid4().hex[:8]}"

    def switch(self, version: str) -> None:
        storage.write_text(
            self.spark,
            f"{self.folder}/_releases/{len(self.history()) + 1:010}-{version}",
        )

    def roll_back(self) -> None:
        """Reactivate the version that was active before the current one was first released."""
        history = self.history()
        previous_versions = history[: history.index(history[-1])] if history else []
        if not previous_versions:
            raise FileNotFoundError(f"{self.folder} holds no earlier version")
        self.switch(previous_versions[-1])

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield the directory for a new version, and activate it if the block exits without an error."""
        version = self.new_version()
        yield self.path(version)
        self.switch(version)
