"""Aggregate reports across the whole audience."""

from traitmill.plans.reports.active_accounts import approx_active_accounts
from traitmill.plans.reports.cube import audience_cube
from traitmill.plans.reports.drift import trait_drift
from traitmill.plans.reports.journeys import journey_paths
from traitmill.plans.reports.repurchase import repurchase_curve
from traitmill.plans.reports.retention import cohort_retention
from traitmill.plans.reports.spend_bands import approx_spend_percentiles

__all__ = [
    "approx_active_accounts",
    "approx_spend_percentiles",
    "audience_cube",
    "cohort_retention",
    "journey_paths",
    "repurchase_curve",
    "trait_drift",
]
