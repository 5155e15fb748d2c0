"""Write each JSON array to its own file.

Spark's text writer would need one partition directory per array and would move them sequentially
at job commit, which takes hours for millions of arrays. Instead, each task writes its own files.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.folders import Folder
from eventmill.frames import SizedRow, flat_map_rows
from eventmill.schemas import BIGINT, TEXT, columns
from eventmill.task_files import write_once

_MANIFEST_SCHEMA = columns(file_id=TEXT, path=TEXT, n_elements=BIGINT, n_bytes=BIGINT)
_MAX_NAME_LENGTH = 80


def write_array_files(arrays: DataFrame, path: str, file_name: Column) -> None:
    """Write each row's ``array_json`` to ``path/<export>/<file_name>``, along with a manifest.

    Each export directory is named from the sanitized suffix of its ``file_id``, with a hash for
    uniqueness. The JSON Lines manifest in ``path/_manifest`` maps each file to its ``file_id``.
    ``path`` must not exist; it is created only after all files have been written.
    """
    target = Folder(arrays.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{path} exists already")
    sanitized_name = F.regexp_replace(
        F.substring_index("file_id", "/", -1), r"[^\w.-]", "_"
    )
    export_dir = F.concat_ws(
        "-", F.md5("file_id"), F.right(sanitized_name, F.lit(_MAX_NAME_LENGTH))
    )
    files_df = arrays.select(
        "file_id",
        F.concat_ws("/", export_dir, file_name).alias("name"),
        "n_elements",
        F.col("array_json").cast("binary").alias("content"),
    )
    with target.parent().draft() as staging_dir:
        manifest_df = flat_map_rows(
            files_df, partial(_write_file, staging_dir.uri), _MANIFEST_SCHEMA
        )
        manifest_df.write.json(staging_dir.child("_manifest").path)
        staging_dir.rename_to(target)


def _write_file(
    root: str, file_id: str, name: str, n_elements: int, content: bytes
) -> Iterator[SizedRow]:
    write_once(root, name, content)
    yield (file_id, name, n_elements, len(content)), 0
