"""Maintain the current consent state per account and purpose.

In the stored table, a row with a null purpose is a tombstone for an account that requested
erasure. It prevents later grants from taking effect.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from traitmill.sources.logs import merge_log
from traitmill.sources.scratch import releasing
from traitmill.sources.store import Store, open_store

TABLE = "consent"


@releasing()
def consent_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Upsert new consent decisions into the consent state table.

    The latest decision applies, withdrawals take precedence on ties, and an erasure revokes all
    purposes. Records merged by an earlier run are skipped; the rest merge in `batches` commits.
    """
    store = open_store(spark, out_dir)
    merge_log(store, data_dir, "consent_log", merge_records, batches)
    return store.read(TABLE).filter(col("purpose").isNotNull())


def merge_records(store: Store, records: DataFrame) -> None:
    """Upsert a batch of consent records. The batch must not contain previously merged records."""
    store.merge(
        TABLE,
        _to_state_rows(records),
        ["account_id", "purpose"],
        _resolve_consent_state,
    )


def get_consenting_accounts(records: DataFrame, purpose: str) -> DataFrame:
    """Return each `account_id` that consents to `purpose`, based on the full consent log."""
    relevant_records = records.filter(
        (col("purpose") == purpose) | (col("decision") == "erase")
    )
    return (
        _resolve_consent_state(_to_state_rows(relevant_records))
        .filter("allowed")
        .select("account_id")
    )


def _to_state_rows(records: DataFrame) -> DataFrame:
    """Deduplicate valid consent records and map each to the state table schema."""
    decision = col("decision")
    is_purpose_decision = (
        decision.isin("grant", "withdraw") & col("purpose").isNotNull()
    )
    return (
        records.filter(is_purpose_decision | (decision == "erase"))
        .distinct()
        .select(
            "account_id",
            when(is_purpose_decision, col("purpose")).alias("purpose"),
            (decision == "grant").alias("allowed"),
            "decided_at",
            (decision == "withdraw").cast("bigint").alias("withdrawals"),
        )
    )


def _resolve_consent_state(rows: DataFrame) -> DataFrame:
    purpose_states = rows.groupBy("account_id", "purpose").agg(
        F.max(when(~col("allowed"), col("decided_at"))).alias("refused_at"),
        F.max("decided_at").alias("decided_at"),
        F.sum("withdrawals").alias("withdrawals"),
    )
    is_erased = F.max(col("purpose").isNull()).over(Window.partitionBy("account_id"))
    is_allowed = ~col("refused_at").eqNullSafe(col("decided_at")) & ~is_erased
    return purpose_states.select(
        "account_id",
        "purpose",
        is_allowed.alias("allowed"),
        "decided_at",
        "withdrawals",
    )
