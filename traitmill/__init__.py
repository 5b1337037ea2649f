"""Spark jobs that derive per-account traits, tags and audiences from raw e-commerce data."""

from datetime import date

__version__ = "0.1.0"

# Default cutoff date (exclusive) for point-in-time jobs.
DEFAULT_AS_OF = date(2024, 7, 1)

# Default prediction month for models: the latest month with known outcomes.
DEFAULT_MONTH = date(2024, 6, 1)

# Default start date for time-series reports.
DEFAULT_FIRST_DAY = date(2024, 1, 1)
