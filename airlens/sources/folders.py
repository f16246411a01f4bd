"""Hadoop file system helpers, including the write-then-rename commit used to publish all output.

Like streaming checkpoints, commits rely on atomic directory renames. They also assume a single writer per dataset.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

VERSION_PREFIX = "version="


@dataclass(frozen=True)
class Folder:
    """A path and the Spark session whose Hadoop configuration is used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, as required by the catalog."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def last_number(self, prefix: str) -> int:
        """Return the highest N among entries named ``<prefix>N``, or 0 if there are none."""
        matches = (
            re.fullmatch(rf"{re.escape(prefix)}(\d+)", name) for name in self.names()
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        file_system, path = (self / name)._locate()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Folder") -> None:
        """Atomically rename this folder to ``target``, which must not exist."""
        file_system, path = self._locate()
        target_path = target._locate()[1]
        if file_system.exists(target_path):
            raise FileExistsError(
                f"{target.path} was published by another writer in the meantime"
            )
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a unique subfolder for uncommitted output, and delete it on exit unless it was renamed.

        The name starts with an underscore, so Spark readers ignore it even if a killed job leaves it behind.
        """
        draft = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield draft
        finally:
            file_system, path = draft._locate()
            file_system.delete(path, True)

    def latest_version(self) -> "Folder | None":
        """Return the latest committed version folder, or None if there is none."""
        version = self.last_number(VERSION_PREFIX)
        return self / f"{VERSION_PREFIX}{version}" if version else None

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator["Folder"]:
        """Yield a draft folder and commit it as the latest version on success. Earlier versions are not modified."""
        target = (
            self / f"{VERSION_PREFIX}{version or self.last_number(VERSION_PREFIX) + 1}"
        )
        with self.draft() as draft:
            yield draft
            draft.rename_to(target)

    def temporary(self, prefix: str) -> "TemporaryFolder":
        """Create a unique subfolder that is deleted on application exit, unless removed earlier."""
        folder = TemporaryFolder(
            self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path
        )
        file_system, path = folder._locate()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return folder


class TemporaryFolder(Folder):
    """A folder created by ``Folder.temporary`` in this run, and therefore the only kind that supports removal."""

    def remove(self) -> None:
        file_system, path = self._locate()
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)
