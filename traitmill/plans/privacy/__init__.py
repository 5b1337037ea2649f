"""Privacy jobs: consent, access requests, erasure, retention and anonymized reporting."""

from traitmill.plans.privacy.access import access_request_export
from traitmill.plans.privacy.consent import consent_state
from traitmill.plans.privacy.erasure import erasure_apply
from traitmill.plans.privacy.expiry import event_expiry
from traitmill.plans.privacy.sharing import anonymous_audience_report

__all__ = [
    "access_request_export",
    "anonymous_audience_report",
    "consent_state",
    "erasure_apply",
    "event_expiry",
]
