"""One JSON document per account, for bulk loading into a serving store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, struct

from traitmill.functions.aggregates import collect_by_rank, total
from traitmill.operators.groups import top_per_group
from traitmill.session import run_concurrently
from traitmill.sources.facts import get_erased_accounts
from traitmill.sources.store import open_store
from traitmill.sources.tables import read_tables

# Preserve null fields and microsecond timestamp precision.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
NUM_RECENT_PRODUCTS = 10


class IncompleteExportError(RuntimeError):
    """Raised when the exported document count does not match the account count."""


def profile_document_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shard_size: int = 1_000_000,
) -> DataFrame:
    """Export one JSON line per account, in shards of at most `shard_size`, with a manifest.

    The manifest records the document count read back from each shard. The export is committed
    only if the total matches the account count. Returns the documents read from the files.
    """
    accounts, events, purchases, consent = read_tables(
        spark, data_dir, "accounts", "activity_log", "purchases", "consent_log"
    )
    accounts = accounts.join(get_erased_accounts(consent), "account_id", "left_anti")
    documents = build_documents(accounts, events, purchases)
    store = open_store(spark, out_dir)
    options = {**JSON_OPTIONS, "maxRecordsPerFile": str(shard_size)}
    expected_count, _ = run_concurrently(
        spark,
        accounts.count,
        lambda: store.replace("documents", documents, file_format="json", **options),
    )

    exported = store.read("documents")
    shards = exported.groupBy(col("_metadata.file_name").alias("shard"))
    manifest = shards.agg(count("account_id").alias("documents"))
    store.replace("manifest", manifest, file_format="json")
    (actual_count,) = store.read("manifest").agg(total("documents")).first()
    if actual_count != expected_count:
        raise IncompleteExportError(
            f"the shards hold {actual_count} documents for {expected_count} accounts"
        )
    store.commit(documents=actual_count)
    return exported


def build_documents(
    accounts: DataFrame, events: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each account's name, bio, recently viewed products and latest paid purchase."""
    views = (
        events.filter(col("event_type") == "view")
        .dropna(subset=["account_id", "product_id"])
        .groupBy("account_id", "product_id")
        .agg(F.max("occurred_at").alias("viewed_at"))
    )
    recent_products = (
        top_per_group(
            views,
            ["account_id"],
            [desc("viewed_at"), "product_id"],
            NUM_RECENT_PRODUCTS,
        )
        .groupBy("account_id")
        .agg(collect_by_rank("product_id").alias("recent_products"))
    )
    latest_purchases = (
        purchases.filter(col("status") == "paid")
        .groupBy("account_id")
        .agg(F.max(struct("ordered_at", "purchase_id")).alias("latest"))
    )
    return (
        accounts.join(recent_products, "account_id", "left")
        .join(latest_purchases, "account_id", "left")
        .select(
            "account_id",
            "full_name",
            "bio",
            coalesce("recent_products", array()).alias("recent_products"),
            col("latest.purchase_id").alias("last_purchase_id"),
            col("latest.ordered_at").alias("last_purchase_at"),
        )
    )
