"""Column expressions for timestamps, text, IP addresses and aggregates. All run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(column: str | Column) -> Column:
    return col(column) if isinstance(column, str) else column
