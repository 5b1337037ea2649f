"""Account jobs: standardization, change log merging and attribute history."""

from traitmill.plans.accounts.change_merge import account_change_merge
from traitmill.plans.accounts.history import account_history
from traitmill.plans.accounts.standardize import account_standardize

__all__ = ["account_change_merge", "account_history", "account_standardize"]
