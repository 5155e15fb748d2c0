"""Folder operations on any Spark-supported file system, and shared scratch storage."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from eventmill.session import is_local, run_concurrently

_SCRATCH_SCOPE = "eventmill.scratch"


class Folder:
    """A folder accessed through the Hadoop FileSystem API, which Spark's own readers use."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the form that Spark reports file paths."""
        return self._files.makeQualified(self._location).toString()

    def child(self, name: str) -> "Folder":
        """Return the path ``name`` under this folder."""
        return Folder(self.spark, f"{self.path}/{name}")

    def parent(self) -> "Folder":
        """Return the parent folder."""
        return Folder(self.spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._location)

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Join in the JVM, since one Py4J call per entry would take seconds for a large folder.
        statuses = self._files.listStatus(self._location)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def read_note(self, name: str) -> dict | None:
        """Read a small JSON metadata file from this folder, or return None if it is missing."""
        file = self.child(name)
        if not file.exists():
            return None
        stream = self._files.open(file._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict) -> None:
        """Atomically create a small JSON metadata file in this folder."""
        temp_file = self.child(f"_{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(json.dumps(metadata, indent=1).encode())
        finally:
            stream.close()
        temp_file.rename_to(self.child(name))

    def draft(self) -> AbstractContextManager["Folder"]:
        """Provide a new hidden staging folder to write to and rename within the ``with`` block.

        Output written this way is committed atomically and never overwrites existing data.
        """
        return _temp_folder(self.child("_drafts"))

    def rename_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} exists already")
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")


@contextmanager
def _temp_folder(parent: Folder) -> Iterator[Folder]:
    """Yield a randomly named subfolder and delete it on exit if it still exists."""
    folder = parent.child(uuid.uuid4().hex)
    try:
        yield folder
    finally:
        folder._files.delete(folder._location, True)


def _get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventmill-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root).child("eventmill")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which the whole cluster shares."""
    return _get_scratch_root(spark).child(f"{prefix}-{uuid.uuid4().hex}").path


def _write_and_read_back(
    rows: DataFrame, folder: Folder, rows_per_file: int
) -> DataFrame:
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Compute a DataFrame once into a Parquet table in shared scratch storage and read it back.

    Unlike a cache, the table survives executor loss, has a known size and is read back in
    even splits regardless of skew in the tasks that wrote it.
    """
    spark = rows.sparkSession
    scope = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE)
    parent = Folder(spark, scope) if scope else _get_scratch_root(spark)
    return _write_and_read_back(
        rows, parent.child(f"rows-{uuid.uuid4().hex}"), rows_per_file
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, rows) for rows in dfs]
    )


@contextmanager
def staged(rows: DataFrame, rows_per_file: int = 0) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the ``with`` block exits."""
    with _temp_folder(_get_scratch_root(rows.sparkSession)) as folder:
        yield _write_and_read_back(rows, folder, rows_per_file)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this thread materialized within the ``with`` block."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE)
    with _temp_folder(_get_scratch_root(spark)) as folder:
        sc.setLocalProperty(_SCRATCH_SCOPE, folder.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_SCOPE, outer_scope)
