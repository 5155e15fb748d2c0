"""String constants used by the feeds. Matching is exact, including case and whitespace."""

from dataclasses import dataclass

# Supported upload content types.
CSV_TYPE = "text/csv"
ZIP_TYPE = "application/zip"

# The ``source`` of an event: the billing system's CSV files or the app's JSON records.
BILLING = "csv"
APP = "json"

# Event names.
FIRST_EVENTS = ("first_event", "first_open")
STARTED = "subscription_started"
ONE_TIME_PURCHASE = "non_subscription_purchase"
EXPIRED = "subscription_expired"
CANCELLED = "subscription_cancelled"
RENEWED = "subscription_renewed"
BILLING_ISSUE = "billing_issue_detected"
PURCHASES = (STARTED, ONE_TIME_PURCHASE)
PAYWALL_VIEW = "paywall_view"
CHECKOUT = "begin_checkout"
CRASH = "app_exception"

# Profile states other than a product ID.
STATE_EXPIRED = "Expired"
STATE_CANCELLED = "Cancelled"


@dataclass(frozen=True)
class TriggerNames:
    """Event names that trigger a profile change, grouped by type of change."""

    inserts: tuple[str, ...] = FIRST_EVENTS
    purchases: tuple[str, ...] = PURCHASES
    expiries: tuple[str, ...] = (EXPIRED,)
    cancellations: tuple[str, ...] = (CANCELLED,)
    renewals: tuple[str, ...] = (RENEWED,)

    @property
    def setting_state(self) -> tuple[str, ...]:
        """Event names that set a profile's state."""
        return self.purchases + self.expiries + self.cancellations

    @property
    def setting_revenue(self) -> tuple[str, ...]:
        """Event names that set a profile's revenue."""
        return self.purchases + self.renewals

    @property
    def updates(self) -> tuple[str, ...]:
        """Event names that update an existing profile."""
        return self.setting_state + self.renewals

    @property
    def handled(self) -> tuple[str, ...]:
        """All event names that are published as triggers."""
        return self.inserts + self.updates


TRIGGERS = TriggerNames()
