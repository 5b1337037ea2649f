"""Track account attribute history as validity periods (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from traitmill.operators.periods import build_value_periods
from traitmill.sources.store import publish
from traitmill.sources.tables import read_tables

TRACKED_ATTRS = ("city", "tier")


def account_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each account's city and tier validity periods for point-in-time lookups."""
    accounts, changes = read_tables(spark, data_dir, "accounts", "account_changes")
    return publish(
        build_attribute_history(accounts, changes), out_dir, "account_history"
    )


def build_attribute_history(
    accounts: DataFrame, changes: DataFrame, attrs: Sequence[str] = TRACKED_ATTRS
) -> DataFrame:
    """Return one row per account, attribute and contiguous period with the same non-null value.

    Registration initializes every attribute, a set updates one, and a delete clears all. Timestamp
    ties are resolved by highest change ID, with registration taking the lowest precedence.
    """
    initial_values = accounts.unpivot(
        ["account_id", col("created_at").alias("changed_at")],
        list(attrs),
        "attr",
        "attr_value",
    )
    is_set = col("op") == "set"
    affected_attrs = when(is_set, array("attr")).otherwise(lit(list(attrs)))
    updates = changes.filter(
        (col("op") == "delete") | is_set & col("attr").isin(*attrs)
    ).select(
        "account_id",
        "changed_at",
        "change_id",
        when(is_set, col("new_value")).alias("attr_value"),
        explode(affected_attrs).alias("attr"),
    )
    versions = (
        updates.unionByName(initial_values, allowMissingColumns=True)
        .groupBy("account_id", "attr", "changed_at")
        .agg(F.max(struct("change_id", "attr_value"))["attr_value"].alias("attr_value"))
    )
    return build_value_periods(
        versions, ["account_id", "attr"], "changed_at", "attr_value"
    )
