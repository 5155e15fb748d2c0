"""Atomic, versioned writes to a Parquet directory.

Plain Parquet has no UPDATE or MERGE, and an in-place overwrite loses data if the job fails.
Each write therefore commits a ``version=<position>-<kind>-<label>`` subdirectory with a single
rename. The label is an idempotency key for the unit of work: writing the same label again is a
no-op, so micro-batches are safe to replay.

Each table is designed for one appending job and one rewriting job. Concurrency control is
optimistic, with no locks: a job that detects a conflict raises ``ConcurrentModificationError``.
"""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from eventmill.folders import Folder
from eventmill.schemas import TEXT

# Version kinds: ADDED appends to earlier versions, PARTIAL replaces some of their files, FULL
# overwrites all their rows, and MERGED compacts them without changing the data.
ADDED = "added"
PARTIAL = "partial"
FULL = "full"
MERGED = "merged"

_VERSION_DIR_PATTERN = re.compile(r"version=(\d+)\.(\d+)-([a-z]+)-(.+)")
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has committed a conflicting write. Retry the job."""


class Version(NamedTuple):
    """A table commit. ``number`` increments per append; ``step`` counts the rewrites after it."""

    number: int
    step: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        """The version name, zero-padded to sort lexicographically in version order."""
        return f"{self.number:010d}.{self.step:06d}-{self.kind}-{self.label}"


class Snapshot(NamedTuple):
    """A point-in-time view of a table's rows and version history."""

    rows: DataFrame
    versions: list[Version]


def get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the versions a reader needs, starting at the latest FULL or MERGED one, if any."""
    base_indexes = [
        index
        for index, version in enumerate(versions)
        if version.kind in (FULL, MERGED)
    ]
    return versions[max(base_indexes, default=0) :]


class VersionLog:
    """Version history of the table stored in a directory."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def all(self) -> list[Version]:
        """Return all versions, oldest first."""
        matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, self.folder.names()))
        return [
            Version(int(match[1]), int(match[2]), match[3], match[4])
            for match in matches
        ]

    def superseded(self) -> list[Version]:
        """Return versions that new readers no longer need. Cleanup is left to the table owner."""
        versions = self.all()
        return versions[: len(versions) - len(get_active_versions(versions))]

    def folder_of(self, version: Version) -> Folder:
        """Return the directory containing a version's files."""
        return self.folder.child(f"version={version.name}")

    def scan(self, versions: list[Version], schema: StructType) -> DataFrame:
        """Read the given versions, with each row's version name in a ``version`` column."""
        reader = self.folder.spark.read.schema(
            StructType([*schema, StructField("version", TEXT)])
        )
        paths = [self.folder_of(version).path for version in versions]
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def holds_other_data(self) -> bool:
        """Return whether the directory contains unversioned data."""
        return any(
            not name.startswith(("version=", "_", ".")) for name in self.folder.names()
        )

    def refuse_other_data(self) -> None:
        """Raise if the directory contains unversioned data, which readers would no longer see."""
        if self.holds_other_data():
            raise FileExistsError(
                f"{self.folder.path} holds other data; migrate it to a new path"
            )

    def add(
        self,
        label: str | None,
        write_fn: Callable[[Folder], None],
        read_versions: list[Version] | None = None,
    ) -> None:
        """Append the data staged by ``write_fn``. No-op if ``label`` is already committed.

        If ``read_versions`` is given, any other commit except a MERGED compaction is a conflict.
        """
        label = _resolve_label(label)
        if any(version.label == label for version in self.all()):
            return
        self.refuse_other_data()
        with self.folder.draft() as staging_dir:
            write_fn(staging_dir)
            versions = self.all()
            new_version = Version(
                versions[-1].number + 1 if versions else 1, 0, ADDED, label
            )
            if read_versions is None:
                staging_dir.rename_to(self.folder_of(new_version))
            else:
                self._commit(
                    staging_dir, new_version, read_versions, lambda v: v.kind != MERGED
                )

    def rewrite(
        self,
        kind: str,
        write_fn: Callable[[Folder], None],
        read_versions: list[Version],
    ) -> Version:
        """Replace rows from ``read_versions`` with the data staged by ``write_fn``.

        The new version is ordered directly after ``read_versions``, so concurrent streaming
        appends are preserved and only another rewrite causes a conflict.
        """
        number, step = (
            (read_versions[-1].number, read_versions[-1].step)
            if read_versions
            else (0, 0)
        )
        new_version = Version(number, step + 1, kind, _resolve_label(None))
        self.refuse_other_data()
        with self.folder.draft() as staging_dir:
            write_fn(staging_dir)
            self._commit(
                staging_dir,
                new_version,
                read_versions,
                lambda v: v.kind != ADDED or v.number <= number,
            )
        return new_version

    def _commit(
        self,
        staging_dir: Folder,
        version: Version,
        read_versions: list[Version],
        is_conflict: Callable[[Version], bool],
    ) -> None:
        """Commit the staging directory, checking for conflicts before and after the rename.

        If two jobs pass the first check, the last to rename detects the conflict and rolls back.
        """

        def has_conflict() -> bool:
            return any(map(is_conflict, set(self.all()) - {*read_versions, version}))

        if not has_conflict():
            staging_dir.rename_to(self.folder_of(version))
            if not has_conflict():
                return
            self.folder_of(version).rename_to(staging_dir)
        raise ConcurrentModificationError(self.folder.path)


def get_batch_folder(log_dir: Folder, label: str | None) -> Folder:
    """Return the directory for the batch with this label. It may not exist yet."""
    return log_dir.child(f"batch-{_resolve_label(label)}")


def append_batch(
    log_dir: Folder, label: str | None, write_fn: Callable[[str], None]
) -> str:
    """Idempotently append a labelled batch to a log and return its path. Batches are unordered."""
    batch_dir = get_batch_folder(log_dir, label)
    if not batch_dir.exists():
        with log_dir.draft() as staging_dir:
            write_fn(staging_dir.path)
            staging_dir.rename_to(batch_dir)
    return batch_dir.path


def _resolve_label(label: str | None) -> str:
    if label and not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label or uuid.uuid4().hex
