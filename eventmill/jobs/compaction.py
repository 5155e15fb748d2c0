"""Compact the small files that streaming appends create in the event table."""

from collections import defaultdict
from typing import NamedTuple

from eventmill.sinks.event_table import EventTable, get_partition_path
from eventmill.sinks.versions import Snapshot
from eventmill.sizes import MIB

TARGET_FILE_BYTES = 128 * MIB


class FileCounts(NamedTuple):
    """Number of files holding the initial snapshot's events, before and after compaction."""

    before: int
    after: int


class Compaction:
    """Compacts the table snapshot taken at construction time. Concurrent appends are safe.

    A file is *small* if it is under half of ``target_bytes``. After compaction, each partition has
    at most one small file. Larger files and a partition's only small file are not rewritten.
    """

    def __init__(self, table: EventTable, target_bytes: int = TARGET_FILE_BYTES):
        self.table = table
        self.target_bytes = target_bytes
        self._start = table.snapshot()

    def run(self) -> FileCounts:
        """Merge small files, repeating if the output is still small. Each pass is atomic."""
        snapshot, empty_files = self._start, set()
        while groups := self._groups(self._small_files(snapshot, empty_files)):
            merge_plans = self.table.outline_merge(snapshot, groups)
            non_empty_files = {file for plan in merge_plans for file in plan.origins}
            if (
                new_empty_files := {file for group in groups for file in group}
                - non_empty_files
            ):
                # Empty files are not merged, so exclude them and regroup the rest.
                empty_files |= new_empty_files
                continue
            merged_version = self.table.merge_files(snapshot, groups, merge_plans)
            snapshot = self.table.snapshot([*snapshot.versions, merged_version])
        return FileCounts(
            len(self.table.files(self._start)), len(self.table.files(snapshot))
        )

    def _small_files(
        self, snapshot: Snapshot, excluded_files: set[str]
    ) -> dict[str, int]:
        """Return small file sizes from the file listing, so a no-op compaction reads no data."""
        return {
            file: size
            for file, size in self.table.file_sizes(snapshot).items()
            if size * 2 < self.target_bytes and file not in excluded_files
        }

    def _groups(self, file_sizes: dict[str, int]) -> list[list[str]]:
        """Bin-pack each partition's small files into groups, one per output file."""
        groups_by_partition = defaultdict(list)
        remaining_bytes = {}
        for file, size in sorted(file_sizes.items()):
            partition = get_partition_path(file)
            if remaining_bytes.get(partition, 0) < size:
                groups_by_partition[partition].append([])
                remaining_bytes[partition] = self.target_bytes
            groups_by_partition[partition][-1].append(file)
            remaining_bytes[partition] -= size
        return [
            group
            for groups in groups_by_partition.values()
            for group in groups
            if len(group) > 1
        ]
