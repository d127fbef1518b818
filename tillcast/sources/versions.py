"""Atomic publishing of outputs that require multiple writes."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillcast.sources import files

_REPLACE_MARKER = "_replacing"
_VERSION_NAME_PATTERN = re.compile(r"\d{8}-[0-9a-f]{8}")
# The most deeply nested series is a candidate's updated stores: <model>/candidate/forecaster/<version>/updated_stores.
_MAX_SERIES_DEPTH = 4


@dataclass(frozen=True)
class Versions:
    """A series of numbered version folders under `root`, each committed by a marker file.

    A job writes to a new folder and creates the commit marker last. If it fails at any point, readers see either the
    previous version or the new one, never a mix. Nothing is renamed or deleted, so publishing is also atomic on object
    stores, and earlier versions remain available for rollback until they are withdrawn.

    Each version supersedes the previous ones, unless the series is `cumulative`, in which case versions never expire.
    """

    spark: SparkSession
    root: str
    cumulative: bool = False

    @classmethod
    def replacing_under(cls, spark: SparkSession, folder: str) -> list["Versions"]:
        """Find all non-cumulative version series under `folder`, outermost first."""
        patterns = [
            "*/" * depth + _REPLACE_MARKER for depth in range(_MAX_SERIES_DEPTH + 1)
        ]
        markers = [
            marker
            for pattern in patterns
            for marker in files.glob_paths(spark, folder, pattern)
        ]
        return [cls(spark, posixpath.dirname(marker)) for marker in markers]

    def published(self) -> list[str]:
        """Return the folders of all committed versions that have not been withdrawn, oldest first."""
        return self._folders(self._markers("_published") - self._markers("_withdrawn"))

    def latest(self) -> str | None:
        return max(self._folders(self._markers("_published")), default=None)

    def current(self) -> str:
        """Return the folder of the latest committed version, or raise `FileNotFoundError` if there is none."""
        folder = self.latest()
        if folder is None:
            raise FileNotFoundError(f"nothing has been published at {self.root}")
        return folder

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a fresh folder, which becomes the current version if the block ends without an error."""
        name = f"{self._last_number() + 1:08d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        if not self.cumulative:
            files.touch(self.spark, f"{self.root}/{_REPLACE_MARKER}")
        files.touch(self.spark, f"{self.root}/_published/{name}")

    def withdraw(self, folder: str) -> None:
        """Permanently mark an earlier version as withdrawn, so its files can be deleted."""
        if folder == self.current():
            raise ValueError("the current version cannot be withdrawn")
        files.touch(self.spark, f"{self.root}/_withdrawn/{posixpath.basename(folder)}")

    def withdrawn(self) -> list[str]:
        """Return the folders of withdrawn versions that have not been fully deleted."""
        return self._folders(self._names() & self._markers("_withdrawn"))

    def abandoned(self) -> list[str]:
        """Return uncommitted version folders superseded by a committed version. Newer ones may still be in progress."""
        latest_number = self._last_number()
        return self._folders(
            {
                name
                for name in self._names() - self._markers("_published")
                if _number(name) <= latest_number
            }
        )

    def _last_number(self) -> int:
        return max(map(_number, self._markers("_published")), default=0)

    def _names(self) -> set[str]:
        return set(
            filter(
                _VERSION_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.root)
            )
        )

    def _markers(self, marker_dir: str) -> set[str]:
        return set(files.list_names(self.spark, f"{self.root}/{marker_dir}"))

    def _folders(self, names: set[str]) -> list[str]:
        return [f"{self.root}/{name}" for name in sorted(names)]


def _number(name: str) -> int:
    return int(name.split("-")[0])
