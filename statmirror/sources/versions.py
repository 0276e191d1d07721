"""Immutable, numbered version directories, used to replace every output atomically.

Each write goes to a new subdirectory such as `v00000007` and is committed once Spark creates its
`_SUCCESS` marker. Writes are therefore atomic for readers, on any file system and without a
rename. Nothing is overwritten. Each root supports one writer at a time.

A writer first claims its version number with an empty file. Checking for the next claim file is
enough to detect a stale cached listing, so commit cost does not grow with the number of versions.
"""

from __future__ import annotations

import bisect
import logging
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from statmirror.sources.files import Files, save_new

log = logging.getLogger(__name__)

_SUCCESS, _POINTER = "_SUCCESS", "_POINTER"


class Version(NamedTuple):
    """A single write. The label identifies the load that produced it and may be empty."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """Manages the versions under a root, stored in directories whose names start with `prefix`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "v"):
        self.root = root.rstrip("/")
        self.files = Files(spark, self.root)
        self._spark = spark
        self._prefix = prefix
        self._name = re.compile(rf"{prefix}(\d{{8,}})(?:-([\w.-]+))?", re.ASCII)
        self._listed: list[Version] | None = None
        self._complete: set[Version] = set()

    def finished(
        self, label: str | None = None, through: float = math.inf
    ) -> Iterator[Version]:
        """Yield committed versions up to `through`, newest first, optionally filtered by label."""
        versions = self._started()
        for index in reversed(
            range(bisect.bisect(versions, through, key=lambda v: v.number))
        ):
            version = versions[index]
            if label in (None, version.label) and self._is_complete(version):
                yield version

    def latest(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.finished(label), None)

    def next_version(self, label: str = "") -> Version:
        """Claim the next version number after all existing ones, committed or not."""
        versions = self._started()
        number = self._last_number() + 1
        while self.files.exists(self._claim(number)):
            number += 1
        name = f"{self._prefix}{number:08d}" + (f"-{label}" if label else "")
        if not self._name.fullmatch(name):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        self.files.create(self._claim(number))
        versions.append(Version(number, label, f"{self.root}/{name}"))
        return versions[-1]

    def retire_before(self, version: Version) -> list[str]:
        """Delete the older versions written by this process, and return the paths of the rest."""
        older_paths = [
            other.path for other in self._started() if other.number < version.number
        ]
        self._listed = None
        return [path for path in older_paths if not self.files.remove_if_own(path)]

    def write_pointer(self, version: Version, target: str) -> None:
        """Commit a version that points to a table at another path instead of storing rows."""
        self.files.create(
            f"{version.path}/{_POINTER}", Files(self._spark, target).absolute(target)
        )
        self.files.create(f"{version.path}/{_SUCCESS}")

    def read_pointer(self, version: Version) -> str:
        """Return the table path that a pointer version refers to."""
        return self.files.read(f"{version.path}/{_POINTER}")

    def _claim(self, number: int) -> str:
        return f"{self.root}/_claim{number:08d}"

    def _last_number(self) -> int:
        return self._listed[-1].number if self._listed else 0

    def _is_complete(self, version: Version) -> bool:
        if version not in self._complete and self.files.exists(
            f"{version.path}/{_SUCCESS}"
        ):
            self._complete.add(version)
        return version in self._complete

    def _started(self) -> list[Version]:
        if self._listed is None or self.files.exists(
            self._claim(self._last_number() + 1)
        ):
            matches = filter(
                None, map(self._name.fullmatch, self.files.names(self.root))
            )
            self._listed = sorted(
                Version(int(m[1]), m[2] or "", f"{self.root}/{m[0]}") for m in matches
            )
        return self._listed


def write_version(writer: DataFrameWriter, version: Version) -> None:
    """Write to the version's directory, failing if another writer has already created it."""
    save_new(
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True),
        version.path,
    )
    log.info("committed %s", version.path)
