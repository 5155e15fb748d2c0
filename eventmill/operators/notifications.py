"""Filtering and routing of file upload notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.vocabulary import CSV_TYPE, ZIP_TYPE


def filter_supported_uploads(
    notifications: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select ``content_type``, ``file_id`` and ``extra_columns`` for CSV and ZIP uploads."""
    is_supported = F.col("content_type").isin(CSV_TYPE, ZIP_TYPE)
    return notifications.filter(is_supported).select(
        "content_type", "file_id", *extra_columns
    )


def route_notifications(notifications: DataFrame) -> DataFrame:
    """Return the parser route, bucket, object name and delivery count for each message."""
    content_type = F.col("content_type")
    route = F.when(content_type == CSV_TYPE, "csv").when(
        content_type == ZIP_TYPE, "zip"
    )
    path_parts = F.when(F.col("file_id").contains("/"), F.split("file_id", "/", 2))
    return (
        notifications.groupBy("message_id", "content_type", "file_id")
        .count()
        .select(
            "message_id",
            route.otherwise("dropped").alias("route"),
            path_parts[0].alias("bucket_name"),
            path_parts[1].alias("blob_name"),
            F.col("count").alias("n_deliveries"),
        )
    )
