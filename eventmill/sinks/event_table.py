"""The unified event table: Parquet, clustered by user and partitioned by day by default."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from eventmill.folders import Folder
from eventmill.frames import (
    conform_to_schema,
    empty,
    input_file_sizes,
    input_files,
    is_in_values,
)
from eventmill.functions.times import utc_day, utc_month
from eventmill.schemas import BIGINT, EVENTS, TEXT, columns
from eventmill.sinks.sorted_files import (
    FILE_NO,
    FileStats,
    collect_file_stats,
    write_sorted_files,
)
from eventmill.sinks.versions import (
    FULL,
    PARTIAL,
    VersionLog,
    Snapshot,
    Version,
    get_active_versions,
)
from eventmill.sizes import MIB, shuffle_partitions

# Per-row file metadata: the data file's path relative to the table root, and its size.
FILE_COLUMNS = columns(data_file=TEXT, file_bytes=BIGINT)
# A final pre-write transform whose shuffle replaces the table's default clustering. It receives
# the events with their partition columns, plus those columns' names, and must preserve them.
Clustering = Callable[[DataFrame, Sequence[str]], DataFrame]

_DEFINITION_FILE = "_definition.json"
_REPLACED_MANIFEST_FILE = "_replaced.json"
_BYTES_PER_BUCKET = 64 * 1024 * MIB
_MAX_SHARES = 128
# Duplicates compress extremely well, so file size alone does not bound the cost of reading a file.
_MAX_ROWS_PER_FILE = 5_000_000
_PARTITION_COLUMNS = columns(event_date=DateType(), user_bucket=IntegerType())
_SORT_COLUMNS = ("user_id", "event_ts")


class EventTable:
    """Event table hash-bucketed by user (one bucket per 64 GiB), with each file sorted by user.

    A lookup reads one bucket directory and skips most of it using Parquet statistics. Unlike with
    Spark's native bucketing, many tasks can write and read the same bucket, so even a user with a
    third of all events does not cause stragglers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.history = VersionLog(self.folder)
        definition = self.folder.read_note(_DEFINITION_FILE)
        if definition is None:
            raise FileNotFoundError(f"no event table at {path}")
        self.schema = StructType.fromJson(definition["schema"])
        self.by_day: bool = definition["by_day"]
        self.user_buckets: int = definition["user_buckets"]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether an event table exists at ``path``."""
        return Folder(spark, path).child(_DEFINITION_FILE).exists()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        extra_fields: Iterable[StructField] = (),
        by_day: bool = True,
        user_buckets: int | None = None,
        expected_bytes: int = 0,
    ) -> "EventTable":
        """Create the table with its schema and column comments, or open it if it exists.

        The schema is the unified event schema plus ``extra_fields``. By default, the bucket count
        is derived from ``expected_bytes``.
        """
        if not cls.exists(spark, path):
            folder = Folder(spark, path)
            VersionLog(folder).refuse_other_data()
            n_buckets = user_buckets or max(
                1, math.ceil(expected_bytes / _BYTES_PER_BUCKET)
            )
            schema = StructType([*EVENTS, *extra_fields])
            definition = {
                "by_day": by_day,
                "user_buckets": n_buckets,
                "schema": schema.jsonValue(),
            }
            folder.write_note(_DEFINITION_FILE, definition)
        return cls(spark, path)

    def read(self, label: str | None = None) -> DataFrame:
        """Read all events, or only those added by the write with the given ``label``.

        The result includes ``event_date`` and ``user_bucket`` for partition pruning.
        """
        versions = self.history.all()
        selected_versions = (
            [v for v in versions if v.label == label]
            if label
            else get_active_versions(versions)
        )
        return self._rows(selected_versions).drop(*FILE_COLUMNS.names)

    def snapshot(self, versions: list[Version] | None = None) -> Snapshot:
        """Return all events with ``FILE_COLUMNS``, for rewrites concurrent with ingestion."""
        versions = self.history.all() if versions is None else versions
        return Snapshot(self._rows(get_active_versions(versions)), versions)

    def replaced_files(self, versions: list[Version]) -> list[str]:
        """Return the files replaced by the partial rewrites in ``versions``."""
        version_dirs = [
            self.history.folder_of(v) for v in versions if v.kind == PARTIAL
        ]
        return [
            file
            for folder in version_dirs
            for file in folder.read_note(_REPLACED_MANIFEST_FILE)["files"]
        ]

    def files(self, snapshot: Snapshot) -> set[str]:
        """Return the active ``data_file`` paths in a snapshot."""
        all_files = {_relative_data_path(uri) for uri in input_files(snapshot.rows)}
        return all_files - set(
            self.replaced_files(get_active_versions(snapshot.versions))
        )

    def file_sizes(self, snapshot: Snapshot) -> dict[str, int]:
        """Map each ``data_file`` in a snapshot to its ``file_bytes`` without opening the file."""
        sizes = {
            _relative_data_path(path): size
            for path, size in input_file_sizes(snapshot.rows).items()
        }
        return {file: sizes[file] for file in self.files(snapshot)}

    def bucket_of(self, user_id: Column) -> Column:
        """Return the ``user_bucket`` expression for ``user_id``."""
        return F.pmod(F.xxhash64(user_id), F.lit(self.user_buckets)).cast("int")

    def lookup(self, user_id: str) -> DataFrame:
        """Return one user's events, scanning only that user's bucket."""
        bucket_filter = F.col("user_bucket") == self.bucket_of(F.lit(user_id))
        return self.read().filter(bucket_filter & (F.col("user_id") == user_id))

    def append(self, events_df: DataFrame, label: str | None = None) -> None:
        """Append events. No-op if ``label`` is already committed."""
        self.history.add(label, partial(self._write, events_df))

    def replace(
        self,
        events_df: DataFrame,
        based_on: Snapshot | None = None,
        expected_rows: int | None = None,
        through: Clustering | None = None,
    ) -> None:
        """Overwrite the whole table, or only the rows of the ``based_on`` snapshot if given.

        If the written row count differs from ``expected_rows``, raise and keep the existing data.
        The optional ``through`` transform is applied to the events before they are written.
        """

        def write_and_validate(staging_dir: Folder) -> None:
            self._write(events_df, staging_dir, through)
            if expected_rows is not None:
                n_written = (
                    self.spark.read.schema(self.schema)
                    .parquet(staging_dir.path)
                    .count()
                )
                if n_written != expected_rows:
                    raise ValueError(
                        f"wrote {n_written} events instead of {expected_rows}"
                    )

        self.history.rewrite(
            FULL,
            write_and_validate,
            based_on.versions if based_on else self.history.all(),
        )

    def rewrite_files(
        self,
        snapshot: Snapshot,
        files: list[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Version:
        """Atomically rewrite ``files`` by applying ``transform`` to their rows.

        No other data files are read or written.
        """
        transformed_df = transform(
            snapshot.rows.filter(is_in_values("data_file", files))
        )
        return self._swap_files(snapshot, files, partial(self._write, transformed_df))

    def outline_merge(
        self, snapshot: Snapshot, file_groups: list[list[str]]
    ) -> list[FileStats]:
        """Collect per-group stats for ``merge_files``. ``origins`` lists the non-empty files."""
        return collect_file_stats(
            self._rows_by_group(snapshot, file_groups), _SORT_COLUMNS, "data_file"
        )

    def merge_files(
        self,
        snapshot: Snapshot,
        file_groups: list[list[str]],
        file_stats: list[FileStats],
    ) -> Version:
        """Atomically compact each group of files from the same partition into a single file.

        ``file_stats`` comes from ``outline_merge``. No other data files are read or written.
        """
        events_df = self._rows_by_group(snapshot, file_groups).drop("data_file")
        partition_paths = [get_partition_path(group[0]) for group in file_groups]
        write_fn = partial(
            write_sorted_files,
            events_df,
            file_stats,
            _SORT_COLUMNS,
            subfolders=partition_paths,
        )
        return self._swap_files(
            snapshot, [file for group in file_groups for file in group], write_fn
        )

    def _rows_by_group(
        self, snapshot: Snapshot, file_groups: list[list[str]]
    ) -> DataFrame:
        """Read the events in ``file_groups`` with ``data_file`` and a ``FILE_NO`` group index."""
        group_by_file = {
            file: index for index, group in enumerate(file_groups) for file in group
        }
        # One row per file. Spark already holds this list on the driver to plan the scan.
        group_lookup = pa.table(
            {"data_file": list(group_by_file), FILE_NO: list(group_by_file.values())}
        )
        events_df = snapshot.rows.filter(is_in_values("data_file", group_by_file)).join(
            F.broadcast(self.spark.createDataFrame(group_lookup)), "data_file"
        )
        extra_fields = [FILE_COLUMNS["data_file"], StructField(FILE_NO, BIGINT)]
        return conform_to_schema(events_df, StructType([*self.schema, *extra_fields]))

    def _swap_files(
        self, snapshot: Snapshot, files: list[str], write_fn: Callable[[Folder], None]
    ) -> Version:
        def write_with_manifest(staging_dir: Folder) -> None:
            write_fn(staging_dir)
            staging_dir.write_note(_REPLACED_MANIFEST_FILE, {"files": files})

        kind = PARTIAL if self.files(snapshot) - set(files) else FULL
        return self.history.rewrite(kind, write_with_manifest, snapshot.versions)

    def _rows(self, versions: list[Version]) -> DataFrame:
        if not versions:
            empty_df = empty(self.spark, StructType([*self.schema, *FILE_COLUMNS]))
            return empty_df.withColumns(self._placement())
        partition_cols = self._partition_columns()
        schema = self._schema_with_folders()
        derived_cols = {
            name: expr
            for name, expr in self._placement().items()
            if name not in partition_cols
        }
        path_suffix = F.substring_index("_metadata.file_path", "/version=", -1)
        derived_cols["data_file"] = F.concat(F.lit("version="), path_suffix)
        derived_cols["file_bytes"] = F.col("_metadata.file_size")
        events_df = (
            self.history.scan(versions, schema)
            .withColumns(derived_cols)
            .drop("version")
        )
        # Spark pushes path filters down to the file listing, so replaced files are never opened.
        return events_df.filter(
            ~is_in_values("data_file", self.replaced_files(versions))
        )

    def _placement(self) -> dict[str, Column]:
        return {
            "event_date": utc_day("event_ts"),
            "user_bucket": self.bucket_of(F.col("user_id")),
        }

    def _partition_columns(self) -> list[str]:
        enabled_by_col = {
            "event_date": self.by_day,
            "user_bucket": self.user_buckets > 1,
        }
        return [name for name, enabled in enabled_by_col.items() if enabled]

    def _schema_with_folders(self) -> StructType:
        partition_fields = [
            _PARTITION_COLUMNS[name] for name in self._partition_columns()
        ]
        return StructType([*self.schema, *partition_fields])

    def _share_of_folder(self) -> Column:
        """Return a salt that spreads hot users over tasks but colocates a user's day or month."""
        n_tasks = max(shuffle_partitions(self.spark), _MAX_SHARES)
        n_salts = (
            1
            if self.by_day
            else min(math.ceil(n_tasks / self.user_buckets), _MAX_SHARES)
        )
        return F.pmod(F.xxhash64("user_id", utc_month("event_ts")), F.lit(n_salts))

    def _rebalance(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        # Rebalancing splits oversized partitions and coalesces small ones. Tables not partitioned
        # by day are also clustered by source, so revenue reports can skip app events.
        cluster_cols = ["_share"] if self.by_day else ["_share", "source"]
        return (
            df.withColumn("_share", self._share_of_folder())
            .hint("rebalance", *partition_cols, *cluster_cols)
            .drop("_share")
        )

    def _write(
        self,
        events_df: DataFrame,
        staging_dir: Folder,
        through: Clustering | None = None,
    ) -> None:
        partition_cols = self._partition_columns()
        all_partition_exprs = self._placement()
        partition_exprs = {name: all_partition_exprs[name] for name in partition_cols}
        if through:
            clustered_df = through(
                events_df.withColumns(partition_exprs), partition_cols
            )
            df = conform_to_schema(clustered_df, self._schema_with_folders())
        else:
            df = self._rebalance(
                conform_to_schema(events_df, self.schema).withColumns(partition_exprs),
                partition_cols,
            )
        (
            df.sortWithinPartitions(*partition_cols, *_SORT_COLUMNS)
            .write.partitionBy(*partition_cols)
            .options(compression="zstd", maxRecordsPerFile=_MAX_ROWS_PER_FILE)
            .parquet(staging_dir.path, mode="append")
        )


def get_partition_path(data_file: str) -> str:
    """Return a file's date and bucket partition path, or an empty string if unpartitioned."""
    return "/".join(data_file.split("/")[1:-1])


def _relative_data_path(path: str) -> str:
    return "version=" + path.rpartition("/version=")[2]
