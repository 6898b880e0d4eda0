"""Versioned manifests that record a job's table directories and cursor positions."""

import json
import time
import uuid
from bisect import bisect_right
from typing import Any

from tallybook.files import Folder

_MANIFEST_FILE = "manifest.json"
# After cleanup, this directory holds a marker file named after the oldest retained version.
_OLDEST_MARKER = "oldest"


class ConcurrentWriteError(RuntimeError):
    """Raised when two runs of a job overlap, or a job writes to a table owned by another job."""


class ManifestLog:
    """The manifest log of one job. Versions are consecutive from 1 and written only by that job.

    Attributes:
        version: the latest manifest version, or 0 if none has been published.
        content: the latest manifest: ``tables`` and ``cursors`` by name, and its publish time.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._notes = folder.child(_OLDEST_MARKER)
        self.version = -1
        # Retry if a concurrent cleanup expires the version found by the search.
        while self.version < (oldest_version := self._oldest()):
            self.version = self._last_version(oldest_version)
            self.content = self.read(self.version)

    def read(self, version: int) -> dict[str, Any]:
        """Read a manifest version. Returns an empty manifest if it is missing or has expired."""
        if not self._folder.exists(_name(version)):
            return {"tables": {}, "cursors": {}}
        return json.loads(self._folder.read_text(f"{_name(version)}/{_MANIFEST_FILE}"))

    def in_force_at(self, timestamp: float) -> int:
        """Return the latest version as of ``timestamp`` (epoch seconds), or 0 if not retained."""
        retained_versions = range(max(self._oldest(), 1), self.version + 1)
        index = bisect_right(
            retained_versions,
            timestamp,
            key=lambda v: self.read(v).get("published_at", 0),
        )
        return retained_versions[index - 1] if index else 0

    def forget_before(self, version: int) -> None:
        """Delete the manifests older than ``version`` that were written by this run."""
        own_manifests = filter(str.isdigit, self._folder.made_by_this_run())
        if not (
            expired_manifests := [name for name in own_manifests if int(name) < version]
        ):
            return
        if version > self._oldest():
            stale_markers = self._notes.made_by_this_run()
            self._notes.create_text(_name(version), "", temporary=True)
            for marker in stale_markers:
                self._notes.discard(marker)
        for name in expired_manifests:
            self._folder.discard(name)

    def append(self, tables: dict[str, Any], cursors: dict[str, Any]) -> None:
        """Publish a new manifest version with the given table and cursor updates.

        Raises:
            ConcurrentWriteError: if another run of the job has published since this one last did.
        """
        content = self.content | {
            "tables": self.content["tables"] | tables,
            "cursors": self.content["cursors"] | cursors,
        }
        if content == self.content:
            return
        content["token"], version = uuid.uuid4().hex, self.version + 1
        content["published_at"] = max(time.time(), content.get("published_at", 0))
        # A file rename may overwrite its target; a directory rename never replaces a non-empty one.
        temp_dir = self._folder.draft_name()
        self._folder.create_text(f"{temp_dir}/{_MANIFEST_FILE}", json.dumps(content))
        try:
            self._folder.rename(temp_dir, _name(version), temporary=True)
        except FileExistsError:
            self._folder.discard(temp_dir)
        if (
            self.read(version).get("token") != content["token"]
            or version < self._oldest()
        ):
            raise ConcurrentWriteError(
                f"another run has published to {self._folder.path}"
            )
        self.version, self.content = version, content

    def _last_version(self, oldest_version: int) -> int:
        """Find the latest version by exponential search, as streams publish too many to list."""
        version, step = oldest_version, 1
        while self._folder.exists(_name(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            if self._folder.exists(_name(version + step)):
                version += step
        return version

    def _oldest(self) -> int:
        return max(map(int, filter(str.isdigit, self._notes.names())), default=0)


def _name(version: int) -> str:
    return f"{version:010d}"
