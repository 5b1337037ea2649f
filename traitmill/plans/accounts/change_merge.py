"""Incrementally merge a change log of updates and deletes into the account table.

Each value is stored with a version: the timestamp and ID of the change that set it. A deleted
account remains as a tombstone row with null values and the version of the delete. Merging keeps
the highest version, so late-arriving and duplicate changes are safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from traitmill.sources.logs import read_incremental_batches, merge_log
from traitmill.sources.scratch import releasing
from traitmill.sources.store import Store, open_store

ATTRS = ("email", "phone", "city", "tier")
TABLE = "account_state"

_VERSION_COLUMNS = [f"{attr}_stamp" for attr in ATTRS]
_VERSION_TYPE = "struct<changed_at: timestamp_ntz, change_id: bigint>"


@releasing()
def account_change_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge new registrations, updates and deletes into the stored account table.

    Unprocessed changes are committed in `batches` steps, and an interrupted run resumes from its
    last commit. Returns the accounts that exist after the merge.
    """
    store = open_store(spark, out_dir)
    for accounts in read_incremental_batches(store, data_dir, "accounts"):
        load_registrations(store, accounts)
    merge_log(store, data_dir, "account_changes", merge_changes, batches)
    return get_current_accounts(store)


def load_registrations(store: Store, accounts: DataFrame) -> None:
    """Add initial values for accounts not yet loaded. Any change takes precedence over them."""
    initial_state = accounts.select(
        "account_id",
        *ATTRS,
        *[
            lit(None).cast(_VERSION_TYPE).alias(name)
            for name in [*_VERSION_COLUMNS, "deleted_stamp"]
        ],
        lit(True).alias("registered"),
    )
    if store.has(TABLE):
        existing = store.read(TABLE, matching=accounts.select("account_id")).filter(
            "registered"
        )
        new_accounts = initial_state.join(existing, "account_id", "left_anti")
        store.merge(TABLE, new_accounts, ["account_id"], _merge_latest_values)
    else:
        store.replace(TABLE, initial_state)


def merge_changes(store: Store, changes: DataFrame) -> None:
    """Upsert the accounts that a batch of changes updates, creates or deletes."""
    version = struct("changed_at", "change_id")
    is_delete = col("op") == "delete"
    sets_attr = {attr: (col("op") == "set") & (col("attr") == attr) for attr in ATTRS}
    is_supported = is_delete | (col("op") == "set") & col("attr").isin(*ATTRS)
    updates = changes.filter(is_supported).select(
        "account_id",
        *[when(sets_attr[attr], col("new_value")).alias(attr) for attr in ATTRS],
        *[when(sets_attr[attr], version).alias(f"{attr}_stamp") for attr in ATTRS],
        when(is_delete, version).alias("deleted_stamp"),
        lit(False).alias("registered"),
    )
    store.merge(TABLE, updates, ["account_id"], _merge_latest_values)


def get_current_accounts(store: Store) -> DataFrame:
    """Return accounts that were never deleted or were recreated by a later change."""
    latest_version = greatest(*_VERSION_COLUMNS)
    exists = col("deleted_stamp").isNull() | latest_version.isNotNull()
    last_changed_at = latest_version["changed_at"].alias("last_changed_at")
    return (
        store.read(TABLE).filter(exists).select("account_id", *ATTRS, last_changed_at)
    )


def _merge_latest_values(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("account_id").agg(
        *[F.max(struct(f"{attr}_stamp", attr)).alias(attr) for attr in ATTRS],
        F.max("deleted_stamp").alias("deleted_stamp"),
        F.max("registered").alias("registered"),
    )
    delete_version = col("deleted_stamp")
    current_values = {
        attr: when(
            delete_version.isNull() | (col(attr)[f"{attr}_stamp"] > delete_version),
            col(attr),
        )
        for attr in ATTRS
    }
    return merged.select(
        "account_id",
        *[current_values[attr][attr].alias(attr) for attr in ATTRS],
        *[
            current_values[attr][f"{attr}_stamp"].alias(f"{attr}_stamp")
            for attr in ATTRS
        ],
        "deleted_stamp",
        "registered",
    )
