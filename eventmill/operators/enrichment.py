"""Enrichment of events with user profile columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.operators.skew import lookup_join
from eventmill.schemas import ENRICHED_COLUMNS


def enrich(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the user's profile columns (null if unmatched) and ``has_profile`` to each event."""
    profile_cols = {name: F.col(f"profile.{name}") for name in ENRICHED_COLUMNS}
    updates = profile_cols | {"has_profile": F.isnotnull("profile")}
    return _join_profiles(events, profiles).withColumns(updates).drop("profile")


def refresh(events: DataFrame, changed_profiles: DataFrame) -> DataFrame:
    """Re-enrich events whose profile changed and flag them ``refreshed``; pass others through."""
    is_refreshed = F.isnotnull("profile")
    profile_cols = {
        name: F.when(is_refreshed, F.col(f"profile.{name}")).otherwise(F.col(name))
        for name in ENRICHED_COLUMNS
    }
    updates = profile_cols | {"refreshed": is_refreshed}
    if "has_profile" in events.columns:
        updates["has_profile"] = is_refreshed | F.col("has_profile")
    return _join_profiles(events, changed_profiles).withColumns(updates).drop("profile")


def _join_profiles(events: DataFrame, profiles: DataFrame) -> DataFrame:
    profile_lookup = profiles.select(
        "user_id", F.struct(*ENRICHED_COLUMNS).alias("profile")
    )
    return lookup_join(events, profile_lookup, ["user_id"])
