"""Account traits derived from activity and purchase history."""

from traitmill.plans.traits.buying import purchase_traits
from traitmill.plans.traits.funnel import shopping_funnel
from traitmill.plans.traits.habits import activity_habits
from traitmill.plans.traits.interests import category_interests
from traitmill.plans.traits.keywords import search_keywords
from traitmill.plans.traits.lifecycle import lifecycle_stages
from traitmill.plans.traits.location import home_city
from traitmill.plans.traits.rfm import rfm_scores
from traitmill.plans.traits.sessions import account_sessions
from traitmill.plans.traits.summary import activity_summary

__all__ = [
    "account_sessions",
    "activity_habits",
    "activity_summary",
    "category_interests",
    "home_city",
    "lifecycle_stages",
    "purchase_traits",
    "rfm_scores",
    "search_keywords",
    "shopping_funnel",
]
