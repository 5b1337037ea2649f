"""Audit the source tables for duplicates, foreign key violations and implausible values."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    try_divide,
)

from traitmill.functions.aggregates import total
from traitmill.functions.times import shift_time
from traitmill.sources.facts import is_future_dated, has_positive_duration
from traitmill.sources.schemas import get_id_column
from traitmill.sources.store import publish
from traitmill.sources.tables import read_table

AUDITED_TABLES = (
    "account_changes",
    "activity_log",
    "identity_links",
    "purchases",
    "tag_grants",
    "consent_log",
)

# Maps each check name to its foreign key column and referenced table.
FOREIGN_KEY_CHECKS = {
    "unknown_account": ("account_id", "accounts"),
    "unknown_product": ("product_id", "products"),
}

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def source_quality_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows of each source table that fail each quality check, and store the report.

    All rows are counted, including duplicates, and one row may fail several checks.
    """
    table_names = (*AUDITED_TABLES, "accounts", "products")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return publish(run_quality_checks(tables), out_dir, "source_quality")


def run_quality_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per audited table and check, even if no rows fail or the table is empty."""
    table_results = reduce(
        DataFrame.union,
        [_run_table_checks(name, tables[name]) for name in AUDITED_TABLES],
    )
    failure_count = coalesce("unknown", "failed")
    return table_results.join(
        _count_foreign_key_violations(tables), ["table_name", "check_name"], "left"
    ).select(
        "table_name",
        "check_name",
        "checked",
        failure_count.alias("failed"),
        try_divide(failure_count, "checked").alias("failed_share"),
    )


def _build_row_checks(table_name: str) -> dict[str, Column]:
    """Return the table's row-level failure conditions, keyed by check name."""
    checks = {"no_account": col("account_id").isNull()}
    if table_name == "activity_log":
        checks["late"] = col("received_at") > shift_time(
            "occurred_at", LATE_ARRIVAL_THRESHOLD
        )
        checks["future"] = is_future_dated()
    elif table_name == "purchases":
        checks["negative_amount"] = col("amount_cents") < 0
    elif table_name == "tag_grants":
        checks["empty_period"] = ~has_positive_duration()
    return checks


def _get_foreign_key_checks(df: DataFrame) -> dict[str, str]:
    return {
        check: column
        for check, (column, _) in FOREIGN_KEY_CHECKS.items()
        if column in df.columns
    }


def _run_table_checks(table_name: str, df: DataFrame) -> DataFrame:
    """Build the report rows for one table, with foreign key failure counts initialized to 0."""
    failure_counts = {
        "repeated": F.count("*") - count_distinct(get_id_column(table_name)),
        **{
            check: count_if(condition)
            for check, condition in _build_row_checks(table_name).items()
        },
        **{check: lit(0).cast("bigint") for check in _get_foreign_key_checks(df)},
    }
    counts = df.agg(
        lit(table_name).alias("table_name"),
        F.count("*").alias("checked"),
        *[count.alias(check) for check, count in failure_counts.items()],
    )
    return counts.unpivot(
        ["table_name", "checked"], list(failure_counts), "check_name", "failed"
    )


def _count_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphaned rows, pre-aggregating by foreign key so hot keys do not skew the join."""
    foreign_key_dfs = [
        tables[name].select(lit(name), lit(check), column)
        for name in AUDITED_TABLES
        for check, column in _get_foreign_key_checks(tables[name]).items()
    ]
    referenced_key_dfs = [
        tables[name].select(lit(check), column)
        for check, (column, name) in FOREIGN_KEY_CHECKS.items()
    ]
    known_ids = reduce(DataFrame.union, referenced_key_dfs).toDF("check_name", "id")
    return (
        reduce(DataFrame.union, foreign_key_dfs)
        .toDF("table_name", "check_name", "id")
        .filter(col("id").isNotNull())
        .groupBy("table_name", "check_name", "id")
        .count()
        .join(known_ids, ["check_name", "id"], "left")
        .groupBy("table_name", "check_name")
        .agg(total("count", where=known_ids["id"].isNull()).alias("unknown"))
    )
