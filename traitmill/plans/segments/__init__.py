"""Tag-based audience segments: membership, changes over time and comparisons."""

from traitmill.plans.segments.contact_export import segment_contact_export
from traitmill.plans.segments.holdouts import segment_holdouts
from traitmill.plans.segments.membership import segment_membership
from traitmill.plans.segments.movements import segment_entries_exits
from traitmill.plans.segments.overlap import segment_overlap
from traitmill.plans.segments.tag_affinity import segment_tag_affinity

__all__ = [
    "segment_contact_export",
    "segment_entries_exits",
    "segment_holdouts",
    "segment_membership",
    "segment_overlap",
    "segment_tag_affinity",
]
