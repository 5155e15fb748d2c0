"""Last-touch attribution of purchases in the billing feed to in-app paywall views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.functions.amounts import total
from eventmill.functions.json_fields import FieldType
from eventmill.functions.times import DAY, MINUTE, period_index
from eventmill.operators.as_of import as_of_join
from eventmill.operators.records import parse_app_events, parse_billing_events
from eventmill.vocabulary import PAYWALL_VIEW, PURCHASES


def extract_paywall_views(records: DataFrame) -> DataFrame:
    """Extract valid paywall views from raw records, each with its last ``placement`` parameter."""
    json_schema = {
        "event_params": [
            {"key": FieldType.TEXT, "value": {"string_value": FieldType.TEXT}}
        ]
    }
    placement_params = F.filter(
        "app.event_params", lambda param: param["key"] == "placement"
    )
    placement = F.try_element_at(placement_params, F.lit(-1))["value"]["string_value"]
    views = parse_app_events(records, [PAYWALL_VIEW], json_schema)
    return views.select(
        "origin_id", "user_id", "event_ts", placement.alias("placement")
    )


def attribute_purchases(subscription_rows: DataFrame, views: DataFrame) -> DataFrame:
    """Attribute each purchase to the user's latest paywall view in the preceding 24 hours.

    Billing timestamps have minute precision, so views in the same minute as the purchase also match.
    """
    purchases = parse_billing_events(subscription_rows, PURCHASES)
    event_minute = period_index("event_ts", MINUTE) * MINUTE
    return as_of_join(
        purchases.select("origin_id", "user_id", "event_ts", "proceeds_usd"),
        views,
        "user_id",
        probe_time=event_minute,
        change_time=event_minute,
        payload=F.struct("event_ts", "origin_id", "placement"),
        within=DAY,
    ).selectExpr(
        "origin_id AS row_id",
        "user_id",
        "event_ts AS purchase_ts",
        "proceeds_usd",
        "match.origin_id AS record_id",
        "match.event_ts AS view_ts",
        "match.placement AS placement",
    )


def compute_placement_metrics(
    subscription_rows: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute views, unique viewers, and attributed purchases and proceeds per placement."""
    views = materialize(extract_paywall_views(records))
    attributed = attribute_purchases(subscription_rows, views).filter(
        F.isnotnull("record_id")
    )
    purchases = attributed.select("placement", "row_id", "proceeds_usd")
    return (
        views.unionByName(purchases, allowMissingColumns=True)
        .groupBy("placement")
        .agg(
            F.count("origin_id").alias("n_views"),
            F.count_distinct("user_id").alias("n_viewers"),
            F.count("row_id").alias("n_purchases"),
            total("proceeds_usd").alias("proceeds_usd"),
        )
        .selectExpr("*", "n_purchases / n_views AS purchases_per_view")
    )
