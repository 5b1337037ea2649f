"""Account tags: rule-based assignment, consolidation, indexing and monitoring."""

from traitmill.plans.tags.coverage import tag_daily_coverage
from traitmill.plans.tags.member_index import tag_member_index
from traitmill.plans.tags.periods import tag_periods_merge
from traitmill.plans.tags.reach import approx_tag_reach
from traitmill.plans.tags.rules import rule_tags_assign
from traitmill.plans.tags.spelling import tag_spelling_fixes
from traitmill.plans.tags.wide_table import tag_wide_table

__all__ = [
    "approx_tag_reach",
    "rule_tags_assign",
    "tag_daily_coverage",
    "tag_member_index",
    "tag_periods_merge",
    "tag_spelling_fixes",
    "tag_wide_table",
]
