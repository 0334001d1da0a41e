"""Versioned output folders with atomic commits.

A writer writes to a new subfolder, then adds a numbered manifest under _commits that points to it.
Readers rely only on the manifests, so a job that fails midway leaves the previous version current,
and a rerun supersedes it without deleting anything.
"""

import json
import uuid
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from duetally.filesystem import FileSystem


@dataclass(frozen=True)
class Version:
    """A version of an output: its number, data folder and commit metadata."""

    number: int
    folder: str
    facts: dict


class VersionedFolder:
    """The committed versions of one output."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._commits = f"{self.root}/_commits"
        self._files = FileSystem(spark, root)

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = self._files.names_in(self._commits)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def get(self, number: int) -> Version:
        """Load a committed version from its manifest."""
        metadata = json.loads(
            self._files.read_text(f"{self._commits}/{number:010d}.json")
        )
        return Version(number, f"{self.root}/{metadata.pop('folder')}", metadata)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there are no commits."""
        numbers = self.numbers()
        return self.get(numbers[-1]) if numbers else None

    def begin(self, number: int | None = None) -> Version:
        """Allocate a unique folder path for a version, defaulting to the next version number."""
        if number is None:
            number = max(self.numbers(), default=0) + 1
        return Version(number, f"{self.root}/v{number}-{uuid.uuid4().hex[:8]}", {})

    def commit(self, version: Version, **metadata) -> None:
        """Commit a fully written version. Fails if another writer already committed its number."""
        manifest = {"folder": version.folder.rpartition("/")[2], **metadata}
        self._files.create_text(
            self._commits, f"{version.number:010d}.json", _to_json(manifest)
        )

    def abandon(self, version: Version, **metadata) -> None:
        """Write a best-effort failure marker recording why a version was not committed."""
        with suppress(Py4JError, PySparkException):
            self._files.create_text(version.folder, "_FAILED.json", _to_json(metadata))


def _to_json(metadata: dict) -> str:
    return json.dumps(metadata, indent=2, default=str, ensure_ascii=False)
