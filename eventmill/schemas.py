"""Schemas for the stored tables and input feeds."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BIGINT = LongType()
TIME = TimestampType()
MONEY = DecimalType(38, 9)


def columns(**types: DataType) -> StructType:
    """Build a schema from ``name=type`` pairs."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def _schema_with_comments(*fields: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in fields
        ]
    )


EVENTS = _schema_with_comments(
    (
        "user_id",
        TEXT,
        "The user; for billing rows without one, the billing profile id.",
    ),
    ("event_name", TEXT, "What happened, as the feed spells it."),
    (
        "event_datetime",
        BIGINT,
        "Epoch seconds for billing events, microseconds for app events.",
    ),
    ("city", TEXT, "The user's city, copied from the profile by enrichment."),
    ("region", TEXT, "The user's region, copied from the profile by enrichment."),
    ("country", TEXT, "The user's country, copied from the profile by enrichment."),
    ("os", TEXT, "The user's operating system, copied from the profile by enrichment."),
    (
        "app_version",
        TEXT,
        "The version first installed, copied from the profile by enrichment.",
    ),
    ("state", TEXT, "The subscription state, copied from the profile by enrichment."),
    ("event_parameters", TEXT, "App events: the whole record as one flat JSON object."),
    ("proceeds_usd", MONEY, "Billing events: the net amount, negative for refunds."),
    (
        "profile_total_revenue_usd",
        MONEY,
        "Billing events: the user's running net total.",
    ),
    (
        "cancellation_reason",
        TEXT,
        "Billing events: why the subscription was cancelled.",
    ),
    ("source", TEXT, "csv for billing events, json for app events."),
    ("event_ts", TIME, "The event time; unlike event_datetime it orders both sources."),
)

# Optional lineage columns for an event table.
LINEAGE = _schema_with_comments(
    ("file_id", TEXT, "The file that held the event."),
    (
        "member_no",
        IntegerType(),
        "The archive entry, counted from 0; 0 for a CSV file.",
    ),
    ("member_name", TEXT, "The full name of the archive entry."),
    (
        "pos",
        BIGINT,
        "The data row or array element, counted from 0, rejected ones included.",
    ),
    ("origin_id", BIGINT, "The row_id or record_id of a landed event."),
    ("n_parameters", IntegerType(), "The number of keys in event_parameters."),
)

# Audit columns that the enrichment and deduplication jobs add to their output tables.
HAS_PROFILE = _schema_with_comments(
    ("has_profile", BooleanType(), "Whether the user had a profile.")
)
N_COPIES = _schema_with_comments(
    ("n_copies", BIGINT, "How many equal rows were merged into this one.")
)

# A record's position in its uploaded file. Messages from other publishers have no origin.
ORIGIN = columns(file_id=TEXT, member_no=IntegerType(), pos=BIGINT, source=TEXT)
# Sort key that determines the order in which a user's trigger messages are applied.
MESSAGE_ORDER = columns(event_ts=TIME, origin=ORIGIN, message_id=BIGINT)

PROFILES = _schema_with_comments(
    ("user_id", TEXT, "The key: unique and never null."),
    ("city", TEXT, "City in which the app was first opened."),
    ("region", TEXT, "Region in which the app was first opened."),
    ("country", TEXT, "Country in which the app was first opened."),
    ("os", TEXT, "Platform on which the app was first opened."),
    ("app_version", TEXT, "Version of the app when it was first opened."),
    (
        "install_date",
        BIGINT,
        "When the user first touched the app, in epoch microseconds.",
    ),
    (
        "device",
        TEXT,
        "Marketing name of an Android device, model name of an iOS device.",
    ),
    (
        "os_version",
        TEXT,
        "Version of the operating system when the app was first opened.",
    ),
    (
        "profile_total_revenue_usd",
        MONEY,
        "Revenue as of the latest purchase or renewal.",
    ),
    ("cancellation_reason", TEXT, "The latest reason given for cancelling."),
    ("state", TEXT, "The product last bought, or Cancelled, or Expired."),
    (
        "updated_at",
        TIME,
        "When this row last changed; tells which events need a refresh.",
    ),
)
PROFILE_LINEAGE = _schema_with_comments(
    (
        "created_by",
        MESSAGE_ORDER,
        "The message that inserted the profile; null if none did.",
    ),
)

# Profile columns populated from the user's first event, and those denormalized onto events.
FIRST_EVENT_COLUMNS = (
    "city",
    "region",
    "country",
    "os",
    "app_version",
    "install_date",
    "device",
    "os_version",
)
ENRICHED_COLUMNS = ("city", "region", "country", "os", "app_version", "state")

# Header names of a subscription CSV file. Landed rows use the same names in lowercase.
CSV_HEADERS = (
    "user_id",
    "profile_id",
    "Event_Name",
    "event_datetime",
    "proceeds_usd",
    "profile_total_revenue_usd",
    "cancellation_reason",
    "vendor_product_id",
    "total_revenue_usd",
)

FILE_NOTIFICATIONS = columns(
    message_id=BIGINT, publish_time=TIME, content_type=TEXT, file_id=TEXT
)
BUCKET_OBJECTS = columns(
    file_id=TEXT, content_type=TEXT, created_at=TIME, content=BinaryType()
)
JSON_EXPORTS = columns(file_id=TEXT, content=TEXT)
SUBSCRIPTION_ROWS = columns(
    row_id=BIGINT,
    file_id=TEXT,
    landed_at=TIME,
    **{name.lower(): TEXT for name in CSV_HEADERS}
)
APP_RECORDS = columns(record_id=BIGINT, file_id=TEXT, landed_at=TIME, body=TEXT)
STORED_PROFILES = StructType([StructField("insert_id", BIGINT), *PROFILES])
ERROR_LINES = columns(log_file=TEXT, line_text=TEXT)
TRIGGER_MESSAGES = columns(
    message_id=BIGINT, publish_time=TIME, data=TEXT, origin=ORIGIN
)
