"""Behavioural models for prediction, segmentation and recommendation."""

from traitmill.plans.models.churn import churn_scores
from traitmill.plans.models.cross_sell import cross_sell_rules
from traitmill.plans.models.household import household_tag_inference
from traitmill.plans.models.lookalikes import lookalike_audience
from traitmill.plans.models.neighbours import similar_accounts
from traitmill.plans.models.personas import behaviour_clusters
from traitmill.plans.models.persuasion import persuasion_scores
from traitmill.plans.models.recommendations import product_affinity
from traitmill.plans.models.spend import spend_forecast
from traitmill.plans.models.topics import search_topics

__all__ = [
    "behaviour_clusters",
    "churn_scores",
    "cross_sell_rules",
    "household_tag_inference",
    "lookalike_audience",
    "persuasion_scores",
    "product_affinity",
    "search_topics",
    "similar_accounts",
    "spend_forecast",
]
