"""Raw data ingestion and data quality checks."""

from traitmill.plans.ingest.quality import source_quality_audit
from traitmill.plans.ingest.tracker import tracker_ingest

__all__ = ["source_quality_audit", "tracker_ingest"]
