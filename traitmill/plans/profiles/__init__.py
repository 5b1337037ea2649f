"""Account profile jobs: full build, daily refresh, export and point-in-time snapshots."""

from traitmill.plans.profiles.at_purchase import profile_at_purchase
from traitmill.plans.profiles.completeness import profile_completeness
from traitmill.plans.profiles.daily_refresh import profile_daily_refresh
from traitmill.plans.profiles.document_export import profile_document_export
from traitmill.plans.profiles.full_build import profile_full_build
from traitmill.plans.profiles.per_person import person_profiles

__all__ = [
    "person_profiles",
    "profile_at_purchase",
    "profile_completeness",
    "profile_daily_refresh",
    "profile_document_export",
    "profile_full_build",
]
