"""Parse and validate records from the billing and app feeds into unified events.

A *record* has a ``source`` and either the ``fields`` of a CSV row or the JSON ``body`` of an app
event. Uploads and landed tables are both normalized to this form, so they share validation rules.
A *validated* record also has its typed values and, if it is invalid, a rejection ``reason``.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.frames import prevent_filter_pushdown
from eventmill.functions.amounts import is_not_blank, parse_amount
from eventmill.functions.encoding import to_json_object
from eventmill.functions.flatten import flat_json
from eventmill.functions.json_fields import FieldType, JsonShape, with_parsed_json
from eventmill.functions.times import csv_seconds, event_time
from eventmill.schemas import CSV_HEADERS, MONEY, TEXT, columns
from eventmill.sizes import ensure_parallelism
from eventmill.sources.buckets import MISSING_OBJECT
from eventmill.sources.json_arrays import BROKEN
from eventmill.sources.uploads import HEADER, UNREADABLE
from eventmill.vocabulary import APP, BILLING

# Rejection reasons for records and archive members. For whole files, see ``sources.uploads``.
NOT_OBJECT = "not_object"
BAD_TIME = "bad_time"
BAD_AMOUNT = "bad_amount"
BROKEN_MEMBER = "broken_member"

AMOUNTS = ("proceeds_usd", "profile_total_revenue_usd")
UPLOAD_POSITION = ("content_type", "file_id", "member_no", "pos")
LANDED_POSITION = ("source", "origin_id", "file_id")

_APP_KEYS = {
    "user_id": FieldType.TEXT,
    "event_name": FieldType.TEXT,
    "event_timestamp": FieldType.INTEGER,
}
_APP_VALUES = {
    "user_id": "app.user_id",
    "event_name": "app.event_name",
    "event_datetime": "app.event_timestamp",
}
_BILLING_ONLY_SCHEMA = columns(
    **dict.fromkeys(AMOUNTS, MONEY),
    cancellation_reason=TEXT,
    vendor_product_id=TEXT,
    total_revenue_usd=TEXT,
)


def to_billing_records(
    rows: DataFrame, event_names: Sequence[str] | None = None
) -> DataFrame:
    """Convert landed subscription rows to records, optionally filtered by ``event_names``."""
    if event_names:
        rows = rows.filter(F.col("event_name").isin(*event_names))
    fields = ", ".join(
        f"nullif({header.lower()}, '') AS {header}" for header in CSV_HEADERS
    )
    return ensure_parallelism(rows).selectExpr(
        f"'{BILLING}' AS source",
        "row_id AS origin_id",
        "file_id",
        "landed_at",
        f"struct({fields}) AS fields",
    )


def app_records(
    records: DataFrame, event_names: Sequence[str] | None = None
) -> DataFrame:
    """Normalize landed app records, optionally keeping only those that may match ``event_names``.

    A substring search is much cheaper than parsing. Only an escape sequence could hide a name, so
    bodies that contain a backslash are kept too.
    """
    if event_names:
        records = records.filter(
            reduce(or_, map(F.col("body").contains, [*event_names, "\\"]))
        )
    return ensure_parallelism(records).selectExpr(
        f"'{APP}' AS source", "record_id AS origin_id", "file_id", "landed_at", "body"
    )


def union_landed_records(
    subscription_rows: DataFrame,
    records: DataFrame,
    event_names: Sequence[str] | None = None,
) -> DataFrame:
    """Union the records of the landed billing and app feeds."""
    billing = to_billing_records(subscription_rows, event_names)
    return billing.unionByName(
        app_records(records, event_names), allowMissingColumns=True
    )


def validate_records(
    records: DataFrame,
    time_zone: str = "UTC",
    more_keys: dict[str, JsonShape] | None = None,
    read_time: Callable[[Column, str], Column] = csv_seconds,
) -> DataFrame:
    """Add each record's typed values, ``event_ts`` and rejection ``reason``.

    The reason is null for a valid record; a rejected one retains the values that did parse.
    CSV timestamps are interpreted in ``time_zone``. Any ``more_keys`` are parsed from the body into
    the ``app`` struct.
    """
    is_billing = F.col("source") == BILLING
    reason = F.when(F.isnull("event_ts"), BAD_TIME)
    if "fields" in records.columns:
        fields = F.col("fields")
        values = _parse_billing_values(
            fields, read_time(fields["event_datetime"], time_zone)
        )
        reason = reason.when(_has_invalid_amount(fields), BAD_AMOUNT)
    else:
        values = {
            field.name: F.lit(None).cast(field.dataType)
            for field in _BILLING_ONLY_SCHEMA
        }
    if "body" in records.columns:
        records = with_parsed_json(
            records, "app", "body", _APP_KEYS | (more_keys or {})
        )
        for name, path in _APP_VALUES.items():
            values[name] = (
                F.coalesce(values[name], path) if name in values else F.col(path)
            )
        reason = F.when(~is_billing & F.isnull("app"), NOT_OBJECT).otherwise(reason)
    validated = (
        records.withColumns(values)
        .withColumn(
            "event_ts", event_time(F.col("event_datetime"), in_seconds=is_billing)
        )
        .withColumn("reason", reason)
    )
    return prevent_filter_pushdown(
        validated, "user_id", "event_name", "event_ts", "reason"
    )


def validate_uploads(records: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Run ``validate_records`` on unpacked uploads, also flagging file and archive member errors.

    The status rows of valid members are kept, with null ``reason`` and ``event_ts``.
    """
    status = F.col("status")
    reason = (
        F.when(status.isNull(), F.col("reason"))
        .when(status.isin(MISSING_OBJECT, UNREADABLE), status)
        .when(status == BROKEN, BROKEN_MEMBER)
    )
    validated = validate_records(records.filter(~status.eqNullSafe(HEADER)), time_zone)
    pruned = drop_valid_raw_fields(validated.withColumn("reason", reason))
    return pruned.drop("status", "created_at", "member_bytes", "n_elements")


def drop_valid_raw_fields(validated: DataFrame) -> DataFrame:
    """Clear unneeded raw text from valid records before storage; rejected records retain it."""
    if "fields" in validated.columns:
        validated = validated.withColumn(
            "fields", F.when(F.isnotnull("reason"), F.col("fields"))
        )
    if "flat" in validated.columns:
        needs_body = F.isnotnull("reason") | F.isnull("flat")
        validated = validated.withColumn("body", F.when(needs_body, F.col("body")))
    return validated.drop("app")


def filter_valid(
    validated: DataFrame, event_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the valid records, optionally filtered by ``event_names``."""
    valid = validated.filter("reason IS NULL AND event_ts IS NOT NULL")
    return (
        valid.filter(F.col("event_name").isin(*event_names)) if event_names else valid
    )


def filter_rejected(validated: DataFrame, context_columns: Sequence[str]) -> DataFrame:
    """Return rejected records for the error log, with CSV fields as ``row`` or the app ``body``.

    ``faults`` lists the ``cause``, ``field`` and ``value`` of each validation error in a record.
    For uploads, the top-level ``cause`` describes any file or archive member error.
    """
    rejected = validated.filter(F.isnotnull("reason"))
    detail_columns = [name for name in ("cause", "body") if name in validated.columns]
    errors = []
    if "fields" in validated.columns:
        fields = F.col("fields")
        detail_columns.append(to_json_object(fields).alias("row"))
        errors.append(
            F.when(fields.isNotNull(), _timestamp_error(fields, "event_datetime"))
        )
        for name in AMOUNTS:
            is_invalid = is_not_blank(fields[name]) & F.isnull(name)
            errors.append(
                F.when(is_invalid, _error_struct(BAD_AMOUNT, name, fields[name]))
            )
    if "body" in validated.columns:
        rejected = with_parsed_json(
            rejected, "written", "body", {"event_timestamp": FieldType.TEXT}
        )
        raw_values = F.col("written")
        errors.append(F.when(F.col("reason") == NOT_OBJECT, _error_struct(NOT_OBJECT)))
        errors.append(
            F.when(
                raw_values.isNotNull(), _timestamp_error(raw_values, "event_timestamp")
            )
        )
    error_array = F.array_compact(F.array(*errors)).alias("faults")
    return rejected.select("reason", *context_columns, error_array, *detail_columns)


def _error_struct(
    cause: Column | str, field: str | None = None, value: Column | None = None
) -> Column:
    parts = {"cause": cause, "field": field, "value": value}
    return F.struct(
        *[F.lit(part).cast("string").alias(name) for name, part in parts.items()]
    )


def _timestamp_error(record: Column, field: str) -> Column:
    cause = F.when(record[field].isNull(), "missing_time").otherwise(BAD_TIME)
    return F.when(F.isnull("event_ts"), _error_struct(cause, field, record[field]))


def parse_billing_events(
    rows: DataFrame, event_names: Sequence[str] | None = None
) -> DataFrame:
    """Parse landed subscription rows into typed events, dropping invalid ones."""
    return filter_valid(validate_records(to_billing_records(rows, event_names)))


def parse_app_events(
    records: DataFrame,
    event_names: Sequence[str] | None = None,
    more_keys: dict[str, JsonShape] | None = None,
) -> DataFrame:
    """Parse landed app records into typed events, dropping invalid ones."""
    return filter_valid(
        validate_records(app_records(records, event_names), more_keys=more_keys),
        event_names,
    )


def with_parameters(events: DataFrame) -> DataFrame:
    """Replace ``body`` by ``event_parameters``, the flattened record, and ``n_parameters``.

    This is the costliest step, so callers take it last, for the events that they keep. It is
    spared where the reader of an upload has supplied the result already, as ``flat``.
    """
    if "body" not in events.columns:
        return events.selectExpr(
            "*", "string(NULL) event_parameters", "int(NULL) n_parameters"
        )
    precomputed = ["flat"] if "flat" in events.columns else []
    return events.withColumn(
        "flat", F.coalesce(*precomputed, flat_json("body"))
    ).selectExpr(
        "* EXCEPT (body, flat)",
        "flat.json AS event_parameters",
        "flat.n_keys AS n_parameters",
    )


def to_event_rows(validated_uploads: DataFrame) -> DataFrame:
    """Convert valid upload records to event table rows, using ``member_no`` 0 for CSV files."""
    return with_parameters(filter_valid(validated_uploads)).fillna({"member_no": 0})


def _parse_billing_values(fields: Column, epoch_seconds: Column) -> dict[str, Column]:
    """Return the typed values of a CSV row, given its parsed timestamp."""
    return {
        "user_id": F.coalesce(fields["user_id"], fields["profile_id"]),
        "event_name": fields["Event_Name"],
        "event_datetime": epoch_seconds,
        **{name: parse_amount(fields[name]) for name in AMOUNTS},
        "cancellation_reason": fields["cancellation_reason"],
        "vendor_product_id": fields["vendor_product_id"],
        "total_revenue_usd": fields["total_revenue_usd"],
    }


def _has_invalid_amount(fields: Column) -> Column:
    """Check whether a non-blank amount failed to parse. Apply after ``_parse_billing_values``."""
    return reduce(
        or_, [is_not_blank(fields[name]) & F.isnull(name) for name in AMOUNTS]
    )
