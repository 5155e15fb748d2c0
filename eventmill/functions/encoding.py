"""Base64 and JSON serialization for payloads in the topic and the error log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def to_base64(text: Column) -> Column:
    """Encode a string's UTF-8 bytes as standard base64, without the line breaks Spark adds."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"), F.lit(""))


def from_base64(data: Column) -> Column:
    """Decode padded standard base64 to a string, returning null for invalid base64 or UTF-8."""
    decoded = F.try_to_binary(data, F.lit("base64"))
    # Spark's decoder accepts whitespace and missing padding; the length check catches both.
    padding = F.when(data.endswith("=="), 2).when(data.endswith("="), 1).otherwise(0)
    is_standard = (F.octet_length(decoded) + padding) / 3 == F.octet_length(data) / 4
    return F.when(is_standard, F.try_validate_utf8(decoded.cast("string")))


def to_json_object(members: Column, **raw_members: Column) -> Column:
    """Serialize a struct or map as a JSON object, preserving nulls.

    ``raw_members`` adds members whose values are already JSON and must not be quoted again.
    """
    base_json = F.to_json(members, _JSON_OPTIONS)
    if not raw_members:
        return base_json
    fragments = [
        F.concat(F.lit(f'"{name}":'), F.coalesce(value, F.lit("null")), F.lit(","))
        for name, value in raw_members.items()
    ]
    return F.concat(F.lit("{"), *fragments, F.substr(base_json, F.lit(2)))
