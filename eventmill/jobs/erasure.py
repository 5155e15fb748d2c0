"""Erase users from the event table, the profile table and the error log.

Jobs never delete their inputs, and tables retain older versions. Erasure therefore rewrites all
three stores, without the erased users, to a folder that has never contained their rows. The owner
deletes the old stores after pointing the other jobs at the new location.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.folders import Folder, staged
from eventmill.functions.encoding import from_base64
from eventmill.functions.json_fields import FieldType, with_parsed_json
from eventmill.operators.skew import lookup_join
from eventmill.schemas import HAS_PROFILE, LINEAGE, N_COPIES
from eventmill.session import run_concurrently
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.event_table import EventTable
from eventmill.sinks.keyed_table import ProfileTable
from eventmill.sizes import input_bytes, ensure_parallelism

_REQUEST_FILE = "_request.json"
_WRITE_LABEL = "kept"


class ErasureOutputs(NamedTuple):
    """The three rewritten stores, plus a copy of the log lines whose user could not be checked."""

    events: EventTable
    profiles: ProfileTable
    errors: ErrorLog
    unchecked: ErrorLog


def with_user_ids(log_lines_df: DataFrame) -> DataFrame:
    """Add the ``user_id`` of each log line's row, record or message, and an ``is_checked`` flag.

    ``is_checked`` is false if the line, or its embedded record or message, cannot be parsed.
    """
    id_fields = {"user_id": FieldType.TEXT, "profile_id": FieldType.TEXT}
    shape = {"row": id_fields, "body": FieldType.STRING, "data": FieldType.STRING}
    parsed_df = with_parsed_json(
        ensure_parallelism(log_lines_df), "line", "line_text", shape
    )
    payload_df = parsed_df.withColumn(
        "quote", F.coalesce("line.body", from_base64(F.col("line.data")))
    )
    return with_parsed_json(
        payload_df, "quoted", "quote", {"user_id": FieldType.TEXT}
    ).selectExpr(
        *log_lines_df.columns,
        """coalesce(nullif(line.row.user_id, ''), nullif(line.row.profile_id, ''), quoted.user_id)
            AS user_id""",
        """line IS NOT NULL AND (quoted IS NOT NULL OR coalesce(line.body, line.data) IS NULL)
            AS is_checked""",
    )


def erase_users(
    users_df: DataFrame,
    events_df: DataFrame,
    profiles: DataFrame,
    log_lines_df: DataFrame,
    path: str,
) -> ErasureOutputs:
    """Write new stores under ``path``, excluding rows whose ``user_id`` is in ``users_df``.

    The sources are not modified, so a failure loses no data and a retry writes what is missing.
    """
    spark = users_df.sparkSession
    with (
        staged(users_df.select("user_id").dropna().distinct()) as erased_users_df,
        staged(with_user_ids(log_lines_df.select("line_text"))) as parsed_lines_df,
    ):
        _reserve_output_folder(Folder(spark, path), erased_users_df)
        extra_fields = [
            field
            for field in (*LINEAGE, *HAS_PROFILE, *N_COPIES)
            if field.name in events_df.columns
        ]
        size_bytes = input_bytes(events_df)
        outputs = ErasureOutputs(
            EventTable.create(
                spark, f"{path}/stored_events", extra_fields, expected_bytes=size_bytes
            ),
            ProfileTable(spark, f"{path}/stored_profiles"),
            ErrorLog(spark, f"{path}/error_lines"),
            ErrorLog(spark, f"{path}/unchecked_lines"),
        )
        exclude_users = partial(
            lookup_join, dimension=erased_users_df, keys=["user_id"], how="left_anti"
        )
        run_concurrently(
            spark,
            partial(outputs.events.append, exclude_users(events_df), _WRITE_LABEL),
            partial(outputs.profiles.replace, exclude_users(profiles)),
            partial(
                outputs.errors.append_lines,
                exclude_users(parsed_lines_df),
                _WRITE_LABEL,
            ),
            partial(
                outputs.unchecked.append_lines,
                parsed_lines_df.filter("NOT is_checked"),
                _WRITE_LABEL,
            ),
        )
    return outputs


def count_rows_per_user(
    events_df: DataFrame, profiles: DataFrame, log_lines_df: DataFrame
) -> DataFrame:
    """Return the row ``count`` for each ``store_name`` and ``user_id``."""
    stores = {
        "events": events_df,
        "profiles": profiles,
        "errors": with_user_ids(log_lines_df),
    }
    user_id_dfs = [
        df.select(F.lit(name).alias("store_name"), "user_id")
        for name, df in stores.items()
    ]
    return reduce(DataFrame.union, user_id_dfs).groupBy("store_name", "user_id").count()


def _reserve_output_folder(folder: Folder, users_df: DataFrame) -> None:
    """Reserve a folder for one set of users, since another run's files could contain their rows."""
    digest_df = users_df.selectExpr(
        "count(*) AS n_users", "bit_xor(xxhash64(user_id)) AS digest"
    )
    request = digest_df.first().asDict()
    if not folder.names():
        folder.write_note(_REQUEST_FILE, request)
    if folder.read_note(_REQUEST_FILE) != request:
        raise FileExistsError(
            f"{folder.path} holds other data; erase into a new folder"
        )
