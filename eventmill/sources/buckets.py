"""Storage backends for uploaded files: a table, a folder, or several named buckets.

Every backend represents its files as *objects*, rows with columns from ``OBJECTS``. Table-backed
objects carry their bytes in ``content``. Other objects only have a ``root`` and a relative
``blob_name``; tasks read the byte ranges they need from storage, so these files can be any size.

Files referenced by notifications are resolved in two steps. ``locate`` adds the physical file
(``stored_in``) and its size (``stored_bytes``) without reading content, so work can be split by
size. ``fetch`` then returns the objects for any subset of those rows; ``n_bytes`` is null if the
file does not exist.
"""

import hashlib
from collections.abc import Iterator, Mapping
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from eventmill.folders import Folder
from eventmill.frames import SizedRow, flat_map_rows, input_files, is_in_values
from eventmill.schemas import BIGINT, BUCKET_OBJECTS, TEXT, TIME, columns
from eventmill.sizes import is_small, ensure_parallelism, task_count
from eventmill.sources.tables import build_stream_reader, is_parquet_path, read_table
from eventmill.task_files import file_info, open_range
from eventmill.vocabulary import CSV_TYPE, ZIP_TYPE

# Values of ``cause``, the reason a file cannot be fetched.
BAD_ID = "bad_id"
UNKNOWN_BUCKET = "unknown_bucket"
MISSING_OBJECT = "missing_object"

OBJECTS = columns(
    content_type=TEXT,
    file_id=TEXT,
    created_at=TIME,
    n_bytes=BIGINT,
    content=BinaryType(),
    root=TEXT,
    blob_name=TEXT,
    cause=TEXT,
)

_BINARY_FILES = columns(
    path=TEXT, modificationTime=TIME, length=BIGINT, content=BinaryType()
)
# Length limits in bytes for a file system name and a full object store key.
_MAX_NAME_LENGTH = 255
_MAX_PATH_LENGTH = 1024


class TableBucket:
    """Files stored in a Parquet table of ``file_id, content_type, created_at, content``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def objects(self) -> DataFrame:
        """Return all files, with the content types recorded in the table."""
        return to_inline_objects(ensure_parallelism(self._table()))

    def locate(self, uploads: DataFrame) -> DataFrame:
        """Add the Parquet file that contains each ``file_id``, scanning only the id column."""
        locations = self._table().selectExpr(
            "file_id",
            "_metadata.file_path AS stored_in",
            "_metadata.file_size AS stored_bytes",
        )
        return uploads.join(locations, "file_id", "left")

    def fetch(self, located: DataFrame) -> DataFrame:
        """Return the objects, pruning the scan to the relevant Parquet files and id range."""
        table = self._table()
        if not is_small(table):
            # Look up the locations again, since the table may have been rewritten in the meantime.
            locations = self.locate(located.select("file_id")).filter(
                "stored_in IS NOT NULL"
            )
            scan_bounds = locations.agg(
                F.collect_set("stored_in"), F.min("file_id"), F.max("file_id")
            )
            files, min_id, max_id = scan_bounds.first()
            in_files = is_in_values("_metadata.file_path", files)
            table = table.filter(in_files & F.col("file_id").between(min_id, max_id))
        objects = to_inline_objects(ensure_parallelism(table)).drop("content_type")
        # An outer join could not broadcast ``located``, and would shuffle all content.
        missing = located.join(table, "file_id", "left_anti")
        return objects.join(located, "file_id").unionByName(
            missing, allowMissingColumns=True
        )

    def _table(self) -> DataFrame:
        return read_table(self.spark, self.path, BUCKET_OBJECTS)


class FolderBucket:
    """The files under a folder, or a single file. File ids are paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Folder(spark, path)
        folder = self.location.parent() if self.location.is_file() else self.location
        self.root = folder.uri.rstrip("/")

    def objects(self) -> DataFrame:
        """Return all non-hidden files, typed by extension. Empty files have no ``created_at``."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load(self.location.uri)
        # Spark lists empty files but returns no rows for them, and an empty archive is an error.
        paths = pa.array(map(_normalize_uri, input_files(files)), pa.string())
        listed_files = self.spark.createDataFrame(pa.table({"path": paths}))
        return self._describe(
            listed_files.join(files, "path", "left").fillna({"length": 0})
        )

    def arrivals(self) -> DataFrame:
        """Return a stream of new non-empty files, for use in place of notifications."""
        reader = build_stream_reader(self.spark, _BINARY_FILES).format("binaryFile")
        files = reader.option("recursiveFileLookup", True).load(self.location.uri)
        return self._describe(files).select("content_type", "file_id")

    def locate(self, uploads: DataFrame) -> DataFrame:
        """Add the storage metadata for each ``file_id``."""
        location_cols = {
            "root": F.lit(self.root),
            "blob_name": F.col("file_id"),
            "cause": F.lit(MISSING_OBJECT),
        }
        return _fetch_object_metadata(uploads.withColumns(location_cols))

    def fetch(self, located: DataFrame) -> DataFrame:
        """Return ``located`` unchanged, since its rows are already objects."""
        return located

    def _describe(self, files: DataFrame) -> DataFrame:
        lower_path = F.lower("path")
        content_type = F.when(lower_path.endswith(".csv"), CSV_TYPE).when(
            lower_path.endswith(".zip"), ZIP_TYPE
        )
        return files.select(
            content_type.alias("content_type"),
            F.substr("path", F.lit(len(self.root) + 2)).alias("file_id"),
            F.col("modificationTime").alias("created_at"),
            F.col("length").alias("n_bytes"),
            F.lit(self.root).alias("root"),
        ).withColumn("blob_name", F.col("file_id"))


class NamedBuckets:
    """Several buckets, each with its own storage root. File ids have the form ``bucket/blob``."""

    def __init__(self, spark: SparkSession, roots: Mapping[str, str]):
        self.spark = spark
        self.roots = {
            name: Folder(spark, path).uri.rstrip("/") for name, path in roots.items()
        }

    def locate(self, uploads: DataFrame) -> DataFrame:
        """Add the ``bucket_name`` and blob metadata for each ``file_id``."""
        bucket_name, blob_name = split_file_id(F.col("file_id"))
        names, roots = (
            F.lit(list(values)).cast("array<string>")
            for values in (self.roots, self.roots.values())
        )
        root = F.try_element_at(F.map_from_arrays(names, roots), bucket_name)
        cause = F.when(bucket_name.isNull(), BAD_ID).when(root.isNull(), UNKNOWN_BUCKET)
        location_cols = {
            "bucket_name": bucket_name,
            "blob_name": blob_name,
            "root": root,
        }
        return _fetch_object_metadata(
            uploads.withColumns(
                location_cols | {"cause": cause.otherwise(MISSING_OBJECT)}
            )
        )

    def fetch(self, located: DataFrame) -> DataFrame:
        """Return ``located`` unchanged, since its rows are already objects."""
        return located


ListedBucket = TableBucket | FolderBucket
Bucket = ListedBucket | NamedBuckets


def open_bucket(spark: SparkSession, path: str) -> ListedBucket:
    """Return a ``TableBucket`` if the path ends in ``.parquet``, otherwise a ``FolderBucket``."""
    return (
        TableBucket(spark, path) if is_parquet_path(path) else FolderBucket(spark, path)
    )


def split_file_id(file_id: Column) -> tuple[Column, Column]:
    """Split an id into bucket and blob names at the first slash.

    Both are null if the id has no slash or contains an empty, ``.`` or ``..`` segment.
    """
    has_invalid_segment = F.arrays_overlap(
        F.split(file_id, "/"), F.lit(["", ".", ".."])
    )
    parts = F.when(
        file_id.contains("/") & ~has_invalid_segment, F.split(file_id, "/", 2)
    )
    return parts[0].alias("bucket_name"), parts[1].alias("blob_name")


def to_inline_objects(files: DataFrame) -> DataFrame:
    """Convert rows with a ``file_id`` and string or binary ``content`` to objects."""
    n_bytes = F.octet_length("content").cast("bigint")
    return files.withColumns(
        {"n_bytes": n_bytes, "content": F.col("content").cast("binary")}
    )


def with_digests(located: DataFrame, total_bytes: int) -> DataFrame:
    """Add each file's ``sha256`` by streaming it from its storage root; null for missing files."""

    def compute_digest(**row) -> Iterator[SizedRow]:
        digest = None
        if row["n_bytes"] is not None:
            with open_range(
                None, row["root"], row["blob_name"], 0, row["n_bytes"]
            ) as stream:
                digest = hashlib.file_digest(stream, "sha256").hexdigest()
        yield (*row.values(), digest), 0

    repartitioned = located.repartition(task_count(located, total_bytes))
    return flat_map_rows(
        repartitioned,
        compute_digest,
        StructType([*located.schema, *columns(sha256=TEXT)]),
    )


def build_byte_ranges(size: Column | int) -> Column:
    """Split an object into one or more ``size``-byte ranges, as ``array<struct<start, end>>``."""
    last_byte = F.greatest(F.col("n_bytes") - 1, F.lit(0))
    starts = F.sequence(F.lit(0).cast("bigint"), last_byte, F.lit(size).cast("bigint"))
    return F.transform(
        starts,
        lambda offset: F.struct(
            offset.alias("start"), F.least(offset + size, "n_bytes").alias("end")
        ),
    )


def explode_byte_ranges(objects: DataFrame, ranges: Column) -> DataFrame:
    """Return one row per byte range, with its ``start``, ``end`` and slice of ``content``."""
    content_slice = F.expr("substring(content, int(start + 1), int(end - start))")
    return objects.select("*", F.inline(ranges)).withColumn("content", content_slice)


def _normalize_uri(uri: str) -> str:
    """Normalize a listed file's URI to match the format of Spark's ``path`` column."""
    scheme, authority, path, *_ = urlsplit(uri)
    return f"{scheme}:{authority and '//'}{authority}{unquote(path)}"


def _fetch_object_metadata(files: DataFrame) -> DataFrame:
    """Look up metadata by ``root`` and ``blob_name``, clearing ``cause`` for files that exist."""

    def stat_object(**row) -> Iterator[SizedRow]:
        root, name = row["root"], row["blob_name"]
        info = file_info(root, name) if root and name and is_safe_path(name) else None
        stats = (info.mtime, info.size) if info and info.is_file else (None, None)
        yield (*row.values(), *stats), 0

    schema = StructType([*files.schema, *columns(created_at=TIME, n_bytes=BIGINT)])
    return flat_map_rows(
        files.repartition(task_count(files)), stat_object, schema
    ).selectExpr(
        "* EXCEPT (cause)",
        "if(n_bytes IS NULL, cause, NULL) AS cause",
        "file_id AS stored_in",
        "n_bytes AS stored_bytes",
    )


def is_safe_path(name: str) -> bool:
    """Check that an untrusted name has no path traversal or null bytes and fits storage limits."""
    path = name.encode()
    segments_are_valid = all(
        part != b".." and len(part) <= _MAX_NAME_LENGTH for part in path.split(b"/")
    )
    return segments_are_valid and len(path) <= _MAX_PATH_LENGTH and b"\0" not in path
