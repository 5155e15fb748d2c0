"""Reference implementations keyed by plan name."""

from eventmill.catalog import PLANS
from tests.brute_force import events, feeds, profiles, stores, uploads

EXPECTED = {
    name: getattr(module, name)
    for name in PLANS
    for module in (uploads, feeds, profiles, events, stores)
    if hasattr(module, name)
}
