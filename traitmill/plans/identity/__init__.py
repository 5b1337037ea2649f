"""Identity jobs: resolve accounts and events to individuals and flag suspicious activity."""

from traitmill.plans.identity.automation import automated_account_flags
from traitmill.plans.identity.fuzzy_duplicates import fuzzy_duplicate_accounts
from traitmill.plans.identity.masters import golden_records
from traitmill.plans.identity.persons import identity_resolution
from traitmill.plans.identity.stitching import anonymous_event_stitching
from traitmill.plans.identity.takeovers import takeover_signals

__all__ = [
    "anonymous_event_stitching",
    "automated_account_flags",
    "fuzzy_duplicate_accounts",
    "golden_records",
    "identity_resolution",
    "takeover_signals",
]
