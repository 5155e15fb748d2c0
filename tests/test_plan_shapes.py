"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from eventmill.catalog import PLANS
from eventmill.operators.profiles import decode_for_profiles, aggregate_profile_changes
from eventmill.operators.records import parse_app_events
from eventmill.plans.dataset import Dataset


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_profile_changes_use_partial_agg_and_one_shuffle_without_udfs(
    spark, odd_data, explain
):
    messages_df = Dataset(spark, odd_data).read("trigger_messages")
    plan = explain(aggregate_profile_changes(decode_for_profiles(messages_df)))
    assert plan.count("hashpartitioning") == 1
    assert "partial_max" in plan
    assert "Python" not in plan


def test_filters_do_not_duplicate_json_parsing(spark, odd_data, explain):
    events_df = parse_app_events(
        Dataset(spark, odd_data).read("app_records"), ["search"]
    )
    plan = explain(events_df.filter("user_id = '7'").select("event_ts"))
    # Expect the regular parse plus the marker-based fallback, which only runs on ambiguous rows.
    assert plan.count("from_json") == 2


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("active_users", "EqualTo(source,json)"),
        ("install_cohort_retention", "EqualTo(source,json)"),
        ("profile_drift_audit", "EqualTo(source,csv)"),
        ("monthly_subscriber_churn", "In(event_name"),
        ("approx_heavy_users", "IsNotNull(user_id)"),
    ],
)
def test_reports_push_down_filters_and_prune_parameters(
    spark, odd_data, explain, name, pushed
):
    plan = explain(PLANS[name](spark, odd_data))
    assert any(pushed in filters for filters in re.findall(r"PushedFilters: .*", plan))
    assert "event_parameters" not in plan


def test_top_payers_applies_partial_limit_before_shuffle(spark, odd_data, explain):
    assert "row_number(), 10, Partial" in explain(
        PLANS["top_payers_by_country"](spark, odd_data)
    )
