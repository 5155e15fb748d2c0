"""Tables with one row per key that are maintained by upserts, such as the profile table."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from eventmill.folders import Folder
from eventmill.frames import conform_to_schema, empty, is_in_values
from eventmill.schemas import PROFILE_LINEAGE, PROFILES, columns
from eventmill.sinks.versions import (
    FULL,
    MERGED,
    VersionLog,
    Snapshot,
    Version,
    get_active_versions,
)
from eventmill.sizes import MIB, input_bytes, shuffle_partitions

BUCKET_BYTES = 64 * MIB

_LAYOUT_FILE = "_layout.json"
_N_SLOTS = 4096


class KeyedTable:
    """Merge-on-read table: upserts write deltas, and reads apply them to the latest base version.

    Keys are hashed into *slots*, and every file is sorted by slot. The base version groups slots
    into bucket directories of about ``bucket_bytes``. A batch therefore scans only its keys'
    buckets and the deltas since the last ``compact``, using Parquet statistics to skip other slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self.history = VersionLog(Folder(spark, path))
        self.schema = schema
        self.keys = list(keys)
        self.bucket_bytes = bucket_bytes

    def read(
        self, among: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current rows, or the table state just before the write labelled ``before``.

        If ``among`` is given, return only rows matching its non-null keys. Rows are filtered during
        the bucket scan, so a small batch avoids a full scan or shuffle of a large table.
        """
        versions = takewhile(
            lambda version: version.label != before, self.history.all()
        )
        return self._rows(list(versions), among)

    def snapshot(self, among: DataFrame | None = None) -> Snapshot:
        """Like ``read``, but return a snapshot on which an upsert can be based."""
        versions = self.history.all()
        return Snapshot(self._rows(versions, among), versions)

    def upsert(
        self, df: DataFrame, label: str | None = None, based_on: Snapshot | None = None
    ) -> None:
        """Upsert ``df``, which must be unique by key. No-op if ``label`` is already committed.

        If ``based_on`` is given, fail if another job has modified the table since that snapshot.
        """
        read_versions = based_on.versions if based_on else None
        self.history.add(label, partial(self._write, df), read_versions)

    def compact(self) -> None:
        """Merge the deltas into the base buckets. Safe to run during streaming upserts."""
        snapshot = self.snapshot()
        self.history.rewrite(
            MERGED, partial(self._write_buckets, snapshot.rows), snapshot.versions
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. On a key constraint violation, raise and keep the existing data."""

        def write_and_validate(staging_dir: Folder) -> None:
            self._write_buckets(df, staging_dir)
            written_df = self.spark.read.schema(self.schema).parquet(staging_dir.path)
            violations = self._key_faults(written_df.groupBy(*self.keys).count()).take(
                1
            )
            if violations:
                raise ValueError(
                    f"the key of {self.history.folder.path} is broken by {violations[0]}"
                )

        self.history.rewrite(FULL, write_and_validate, self.history.all())

    def _key_faults(self, key_counts_df: DataFrame) -> DataFrame:
        return key_counts_df.filter("count > 1")

    def _rows(
        self, versions: list[Version], among: DataFrame | None = None
    ) -> DataFrame:
        if not versions:
            return empty(self.spark, self.schema)
        base_version, *delta_versions = get_active_versions(versions)
        slots = (
            None if among is None else among.agg(F.collect_set(self._slot())).first()[0]
        )

        def scan_versions(selected_versions: list[Version]) -> DataFrame:
            if slots is None:
                return self.history.scan(selected_versions, self.schema)
            return self._scan_slots(selected_versions, slots).join(
                among, self.keys, "left_semi"
            )

        base_df = scan_versions([base_version]).select(*self.schema.names)
        if not delta_versions:
            return base_df
        # Compare keys as structs for null-safe equality.
        key = F.struct(*self.keys).alias("_key")
        upserts_df = scan_versions(delta_versions)
        latest_row = F.max_by(F.struct(*self.schema.names), "version").alias("_row")
        unchanged_df = base_df.select("*", key).join(
            upserts_df.select(key), "_key", "left_anti"
        )
        return unchanged_df.drop("_key").unionByName(
            upserts_df.groupBy(key).agg(latest_row).select("_row.*")
        )

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(_N_SLOTS)).cast("int")

    def _scan_slots(self, versions: list[Version], slots: list[int]) -> DataFrame:
        bucketing_fields = columns(key_slot=IntegerType(), key_bucket=IntegerType())
        df = self.history.scan(versions, StructType([*self.schema, *bucketing_fields]))
        if layout := self.history.folder_of(versions[0]).read_note(_LAYOUT_FILE):
            df = df.filter(
                is_in_values("key_bucket", {slot % layout["buckets"] for slot in slots})
            )
        return df.filter(is_in_values("key_slot", slots))

    def _write(self, df: DataFrame, folder: Folder) -> None:
        slotted_df = conform_to_schema(df, self.schema).withColumn(
            "key_slot", self._slot()
        )
        slotted_df.sortWithinPartitions("key_slot").write.parquet(folder.path)

    def _write_buckets(self, df: DataFrame, folder: Folder) -> None:
        n_buckets_by_size = max(math.ceil(input_bytes(df) / self.bucket_bytes), 1)
        n_buckets = min(n_buckets_by_size, shuffle_partitions(self.spark), _N_SLOTS)
        (
            conform_to_schema(df, self.schema)
            .withColumns(
                {"key_slot": self._slot(), "key_bucket": self._slot() % n_buckets}
            )
            .hint("rebalance", "key_bucket")
            .sortWithinPartitions("key_bucket", "key_slot")
            .write.parquet(folder.path, partitionBy="key_bucket")
        )
        folder.write_note(_LAYOUT_FILE, {"buckets": n_buckets})


class ProfileTable(KeyedTable):
    """User profile table keyed by a unique, non-null ``user_id``."""

    def __init__(
        self, spark: SparkSession, path: str, bucket_bytes: int = BUCKET_BYTES
    ):
        schema = StructType([*PROFILES, *PROFILE_LINEAGE])
        super().__init__(spark, path, schema, ["user_id"], bucket_bytes)

    def _key_faults(self, key_counts_df: DataFrame) -> DataFrame:
        return key_counts_df.filter("count > 1 OR user_id IS NULL")
