"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from traitmill import streaming
from traitmill.plans import (
    accounts,
    campaigns,
    identity,
    ingest,
    models,
    privacy,
    profiles,
    reports,
    segments,
    tags,
    traits,
)

JOB_MODULES = (
    ingest,
    accounts,
    privacy,
    identity,
    traits,
    tags,
    segments,
    campaigns,
    profiles,
    reports,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
