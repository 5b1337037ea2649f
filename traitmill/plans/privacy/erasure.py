"""Apply erasure requests across the tables that reference accounts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, every, isnull, lit, when

from traitmill.functions.aggregates import total
from traitmill.operators.joins import lookup_join
from traitmill.session import run_concurrently
from traitmill.sources import files
from traitmill.sources.facts import get_erased_accounts
from traitmill.sources.schemas import ARRIVAL_DATE_COLUMN
from traitmill.sources.scratch import materialize, resolve_output_dir, releasing
from traitmill.sources.store import publish
from traitmill.sources.tables import (
    read_table,
    create_small_dataframe,
    union_by_name,
    table_path,
)

TABLES = (
    "accounts",
    "account_changes",
    "activity_log",
    "identity_links",
    "tag_grants",
    "purchases",
)

# Purchases are retained for accounting, so their `account_id` is nulled instead of deleting rows.
ANONYMIZED_TABLE = "purchases"

AUDIT_SCHEMA = (
    "table_name string, rows_before bigint, rows_removed bigint, rows_anonymized bigint, "
    "rows_after bigint"
)


class IncompleteErasureError(RuntimeError):
    """Raised when a cleaned copy still contains data to erase or has an unexpected row count."""


@releasing()
def erasure_apply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    consent_dir: str | None = None,
) -> DataFrame:
    """Write and verify copies of the account tables without erased accounts, and publish an audit.

    The copies keep the source layout, and the sources are not modified. A rerun into the same
    directory skips completed copies and verifies all of them again, so new requests need a new
    directory. The audit record is written last and returned. Requests are read from `consent_dir`,
    which defaults to `data_dir`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    sources = {name: read_table(spark, data_dir, name) for name in TABLES}
    erased_accounts = get_erased_accounts(
        read_table(spark, consent_dir or data_dir, "consent_log")
    )
    erased_owners = materialize(
        _find_erased_owners(erased_accounts, sources["identity_links"]), "erased-owners"
    )

    def write_copy(table_name: str) -> None:
        # Read with the on-disk schema so the copy also preserves columns that no job declares.
        cleaned_df = _apply_erasure(
            table_name,
            spark.read.parquet(table_path(data_dir, table_name)),
            erased_owners,
        )
        writer = cleaned_df.write.partitionBy(
            [ARRIVAL_DATE_COLUMN] if ARRIVAL_DATE_COLUMN in cleaned_df.columns else []
        )
        files.write_parquet_if_absent(spark, writer, table_path(out_dir, table_name))

    run_concurrently(spark, *[partial(write_copy, name) for name in TABLES])
    copies = {name: read_table(spark, out_dir, name) for name in TABLES}
    audit = create_small_dataframe(
        spark, _verify_row_counts(sources, copies, erased_owners), AUDIT_SCHEMA
    )
    return publish(audit.coalesce(1), out_dir, "erasure_audit")


def _format_owner_key(owner_type: str, id_column: str) -> Column:
    return concat(lit(f"{owner_type} "), id_column).alias("_owner")


def _get_anonymous_device(table_name: str) -> Column:
    device_id = (
        col("device_id") if table_name == "activity_log" else lit(None).cast("string")
    )
    return when(isnull("account_id"), device_id).alias("_device")


def _get_owner_key() -> Column:
    """Build the `_owner` join key from the account, or from the device for signed-out events."""
    return coalesce(
        _format_owner_key("account", "account_id"),
        _format_owner_key("device", "_device"),
    ).alias("_owner")


def _find_erased_owners(erased_accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Return owner keys for the erased accounts and for devices linked only to erased accounts."""
    erased_accounts = erased_accounts.withColumn("_erased", lit(True))
    device_links = links.filter((col("id_type") == "device") & (col("id_value") != ""))
    device_links = device_links.select(
        _format_owner_key("device", "id_value"), "account_id"
    ).distinct()
    erased_devices = (
        lookup_join(device_links, erased_accounts, ["account_id"], "left")
        .groupBy("_owner")
        .agg(every(col("_erased").isNotNull()).alias("_erased"))
        .filter("_erased")
    )
    return erased_devices.union(
        erased_accounts.select(_format_owner_key("account", "account_id"), "_erased")
    )


def _apply_erasure(
    table_name: str, df: DataFrame, erased_owners: DataFrame
) -> DataFrame:
    keyed_df = df.select("*", _get_anonymous_device(table_name)).select(
        "*", _get_owner_key()
    )
    flagged_df = lookup_join(keyed_df, erased_owners, ["_owner"], "left")
    if table_name == ANONYMIZED_TABLE:
        cleaned_df = flagged_df.withColumn(
            "account_id", when(isnull("_erased"), col("account_id"))
        )
    else:
        cleaned_df = flagged_df.filter(isnull("_erased"))
    return cleaned_df.select(*df.columns)


def _verify_row_counts(
    sources: Mapping[str, DataFrame],
    copies: Mapping[str, DataFrame],
    erased_owners: DataFrame,
) -> list[tuple]:
    """Reconcile total and erased row counts between sources and copies, and return audit rows."""
    group_keys = ["table_name", "is_copy", "account_id", "_device"]
    owner_dfs = [
        df.select(
            lit(name), lit(is_copy), "account_id", _get_anonymous_device(name)
        ).toDF(*group_keys)
        for is_copy, tables in ((False, sources), (True, copies))
        for name, df in tables.items()
    ]
    is_copy = col("is_copy")
    is_erased = col("_erased")
    counts_df = (
        union_by_name(*owner_dfs)
        .groupBy(*group_keys)
        .count()
        .select("*", _get_owner_key())
        .join(erased_owners, "_owner", "left")
        .groupBy("table_name")
        .agg(
            total("count", where=~is_copy),
            total("count", where=~is_copy & is_erased),
            total("count", where=is_copy),
            total("count", where=is_copy & is_erased),
        )
    )
    counts_by_table = {name: counts for name, *counts in counts_df.collect()}
    audit_rows = []
    for name in TABLES:
        rows_before, rows_affected, rows_after, rows_unerased = counts_by_table.get(
            name, (0, 0, 0, 0)
        )
        rows_removed = 0 if name == ANONYMIZED_TABLE else rows_affected
        if rows_unerased or rows_after != rows_before - rows_removed:
            raise IncompleteErasureError(
                f"the copy of {name} has {rows_after} rows, {rows_unerased} of them to be erased; "
                f"expected {rows_before - rows_removed} and none"
            )
        audit_rows.append(
            (name, rows_before, rows_removed, rows_affected - rows_removed, rows_after)
        )
    return audit_rows
