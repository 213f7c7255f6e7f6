"""Versioned storage for outputs that must be published atomically, such as a model or a graph's nodes and edges."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from kerbline.sources.folders import list_marked_folders, touch

COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class VersionStore:
    """Versions stored as numbered subfolders, each committed by writing a completion marker.

    Versions are immutable, so readers of an earlier version are unaffected by writes, and a failed write leaves the
    last committed version active.
    """

    spark: SparkSession
    folder: str

    def newest_first(self) -> Iterator[str]:
        """Return the paths of the committed versions, newest first."""
        return (
            f"{self.folder}/{name}"
            for name in list_marked_folders(self.spark, self.folder, COMPLETE_MARKER)
        )

    def latest(self, tag: str = "") -> str | None:
        """Return the path of the latest committed version, optionally filtered by tag, or ``None`` if there is none."""
        return next((path for path in self.newest_first() if path.endswith(tag)), None)

    @contextmanager
    def publish(self, tag: str = "full") -> Iterator[str]:
        """Yield the path to write the next version to, and commit it if the block exits without an error."""
        latest = self.latest()
        next_version = parse_version_number(latest) + 1 if latest else 1
        path = f"{self.folder}/{next_version:09d}-{uuid.uuid4().hex[:8]}-{tag}"
        yield path
        touch(self.spark, f"{path}/{COMPLETE_MARKER}")


def parse_version_number(path: str) -> int:
    """Parse the 1-based version number from a version path."""
    return int(path.rpartition("/")[2].partition("-")[0])
