"""Replace output directories using atomic renames, without deleting any files.

Writes go to a staging directory under a hidden sibling of the output. Publishing archives the
previous output and renames the staging directory into place. Readers see the complete old version,
the complete new version or, briefly, no directory, but never partial output. An interrupted swap
is completed the next time the directory is opened.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from musterbook.errors import ConcurrentWriteError, InputError

log = logging.getLogger(__name__)

_MANIFEST_FILE = "_contents.json"


class Folder:
    """A directory on any Hadoop file system that supports atomic renames.

    Previous versions and abandoned staging directories stay in ``history``. Cleanup is left to
    the owner's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.history = self.beside("history")
        self._at = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def beside(self, suffix: str) -> str:
        """Return the path of a hidden sibling directory, unaffected when this one is replaced."""
        parent, name = posixpath.split(self.path)
        return posixpath.join(parent, f".{name}.{suffix}")

    def draft(self) -> str:
        """Return a unique staging path that is not visible to readers."""
        return f"{self.history}/draft-{uuid.uuid4().hex[:12]}"

    def make_folder(self, path: str) -> str:
        """Create a directory, e.g. for a non-Spark writer, and return its fully qualified URI."""
        qualified_path = self._files.makeQualified(self._at(path))
        self._files.mkdirs(qualified_path)
        return qualified_path.toUri().toASCIIString()

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._at(path))

    def _names_in(self, path: str) -> set[str]:
        if not self._exists(path):
            return set()
        # Join the paths in the JVM so the number of Py4J calls does not grow with the listing.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._at(path))
        )
        listing = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return set(map(posixpath.basename, listing.split("\0"))) - {""}

    def _rename(self, source: str, target: str) -> None:
        # If the target already exists, Hadoop would move the source inside it.
        if self._exists(target):
            raise ConcurrentWriteError(f"{target} was made by another run")
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"cannot move {source} to {target}")


class OutputFolder(Folder):
    """A directory with all-or-nothing publishing, based on the version read when it was opened."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._next = f"{self.history}/next"
        if self._exists(self._next):
            self._swap(self._read_contents(self._next))
        self._contents = self._read_contents(self.path)

    @property
    def exists(self) -> bool:
        """Whether anything has been published."""
        return self.version > 0

    @property
    def version(self) -> int:
        """The number of times the directory has been published."""
        return self._contents["version"]

    @property
    def entries(self) -> list[str]:
        """The names of the published files and subdirectories, excluding unmanaged ones."""
        return self._contents["entries"]

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata that writers recorded in the manifest."""
        return self._contents["notes"]

    def holds(self, batch_id: int) -> bool:
        """Return whether micro-batch ``batch_id`` or a later one is recorded in the manifest."""
        return self.notes.get("batch", -1) >= batch_id

    def require(self) -> None:
        """Raise ``InputError`` if nothing has been published."""
        if not self.exists:
            raise InputError(f"nothing is stored at {self.path}")

    def locations(self, entries: Sequence[str]) -> list[str]:
        """Return paths for ``entries``, escaping braces that Spark would treat as glob syntax."""
        return [f"{self.path}/" + name.replace("}", "\\}") for name in entries]

    def publish(self, staging_dir: str, keep: Sequence[str] = (), **notes: Any) -> None:
        """Commit ``staging_dir`` as the output, retaining ``keep`` entries and unmanaged files."""
        if self._read_contents(self.path)["version"] != self.version:
            raise ConcurrentWriteError(f"{self.path} was changed by another run")
        added = {
            name
            for name in self._names_in(staging_dir)
            if not name.startswith(("_", "."))
        }
        replaced = set(self.entries).difference(keep)
        if conflicts := added & (self._names_in(self.path) - replaced):
            raise InputError(
                f"{self.path}/{min(conflicts)} is in the way, and is not to be replaced"
            )
        manifest = {
            "version": self.version + 1,
            "entries": sorted(added.union(keep)),
            "notes": {**self.notes, **notes},
            "replaced": sorted(replaced),
            "earlier": f"{self.version:08d}-{uuid.uuid4().hex[:8]}",
        }
        stream = self._files.create(self._at(f"{staging_dir}/{_MANIFEST_FILE}"))
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        self._rename(staging_dir, self._next)
        self._swap(manifest)
        self._contents = manifest
        log.info("published %s", self.path)

    def _swap(self, manifest: dict[str, Any]) -> None:
        """Swap in the pending version, skipping steps that an earlier run or a reader completed."""

        def move(source: str, target: str) -> None:
            try:
                self._rename(source, target)
            except (ConcurrentWriteError, OSError, Py4JJavaError):
                if self._exists(source) and self._exists(self._next):
                    raise

        archive_dir = f"{self.history}/{manifest['earlier']}"
        if self._exists(self.path) and not self._exists(archive_dir):
            move(self.path, archive_dir)
        for name in self._names_in(archive_dir) - {
            *manifest["replaced"],
            _MANIFEST_FILE,
            "_SUCCESS",
        }:
            if not self._exists(f"{self._next}/{name}"):
                move(f"{archive_dir}/{name}", f"{self._next}/{name}")
        move(self._next, self.path)

    def _read_contents(self, directory: str) -> dict[str, Any]:
        if not self._exists(f"{directory}/{_MANIFEST_FILE}"):
            return {"version": 0, "entries": [], "notes": {}}
        stream = self._files.open(self._at(f"{directory}/{_MANIFEST_FILE}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
