"""Error log parsing: summarize errors and revalidate rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.frames import prevent_filter_pushdown
from eventmill.functions.json_fields import FieldType, with_parsed_json
from eventmill.functions.times import parse_iso_seconds, lenient_seconds, utc_day
from eventmill.operators.records import validate_records, drop_valid_raw_fields
from eventmill.schemas import CSV_HEADERS
from eventmill.sizes import ensure_parallelism
from eventmill.vocabulary import BILLING


def summarize_errors(lines: DataFrame) -> DataFrame:
    """Count lines by date and error prefix (up to the first colon); malformed lines under nulls."""
    # A schema cannot be empty, so request one field to detect whether ``row`` is an object.
    schema = {
        "error": FieldType.STRING,
        "timestamp": FieldType.TEXT,
        "row": {"user_id": FieldType.TEXT},
    }
    log_date = utc_day(
        F.timestamp_seconds(
            parse_iso_seconds(F.col("line.timestamp"), allow_fraction=True)
        )
    )
    is_parsed = F.isnotnull("log_date")
    return (
        with_parsed_json(ensure_parallelism(lines), "line", "line_text", schema)
        .withColumn("log_date", F.when(F.isnotnull("line.error"), log_date))
        .withColumn(
            "error_kind", F.when(is_parsed, F.substring_index("line.error", ":", 1))
        )
        .groupBy("log_date", "error_kind")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct(F.unhex(F.sha2("line_text", 256))).alias("n_distinct"),
            F.count_distinct("log_file").alias("n_files"),
            F.count_if(is_parsed & F.isnotnull("line.row")).alias("n_with_row"),
        )
    )


def retry_rejected_rows(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Extract the CSV row from each distinct log line and revalidate with lenient date parsing."""
    schema = {"row": dict.fromkeys(CSV_HEADERS, FieldType.TEXT)}
    parsed = with_parsed_json(
        lines.select("line_text").distinct(), "line", "line_text", schema
    )
    fields = ", ".join(
        f"nullif(line.row.{header}, '') AS {header}" for header in CSV_HEADERS
    )
    records = (
        prevent_filter_pushdown(parsed, "line")
        .filter(F.isnotnull("line.row"))
        .selectExpr(
            "line_text", f"'{BILLING}' AS source", f"struct({fields}) AS fields"
        )
    )
    return drop_valid_raw_fields(
        validate_records(records, zone, read_time=lenient_seconds)
    )
