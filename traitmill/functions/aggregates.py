"""Aggregates with map-side partial aggregation and defined handling of ties and empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from traitmill.functions import as_column


def total(value: str | Column, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`. Return 0 instead of null if no rows match."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def top_value_by(value: str, metric: str) -> Column:
    """Return the non-null value with the highest `metric`, breaking ties by lowest value."""
    return min_by(value, when(col(value).isNotNull(), struct(-col(metric), value)))


def latest_value(value: str | Column, *order_by: str) -> Column:
    """Return the last non-null value when sorted by `order_by` (ascending, nulls first)."""
    value = as_column(value)
    return max_by(value, when(value.isNotNull(), struct(*order_by)))


def sorted_set(value: str | Column) -> Column:
    """Collect distinct non-null values in ascending order. Use only on low-cardinality columns."""
    return sort_array(collect_set(value))


def collect_by_rank(value: str, where: Column | None = None) -> Column:
    """Collect values into an array ordered by the rank column `place`. Meant for small groups."""
    entry = struct("place", value)
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        value
    ]
