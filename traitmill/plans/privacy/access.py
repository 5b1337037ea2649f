"""Export account data in response to data subject access requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    inline,
    lit,
    parse_json,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from traitmill.operators.joins import lookup_join
from traitmill.operators.running import compute_running_by_range, running_sum
from traitmill.plans.ingest.tracker import extract_account_id
from traitmill.sources.schemas import get_id_column
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import open_store
from traitmill.sources.tables import read_table, union_by_name

TABLES = (
    "access_requests",
    "accounts",
    "account_changes",
    "activity_log",
    "tracker_lines",
    "identity_links",
    "purchases",
    "tag_grants",
    "consent_log",
    "campaign_sends",
)
RECORD_KEY = ["table_name", "record_id"]
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class IncompleteExportError(RuntimeError):
    """Raised when the exported record count does not match the expected count."""


@releasing()
def access_request_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    document_size: int = 1000,
) -> DataFrame:
    """Export all stored data for each requesting account as JSON documents.

    Each document holds at most `document_size` records. `documents` and a `manifest` of counts are
    committed only after the output is read back and its record count verified. Returns the
    exported records.
    """
    sources = {name: read_table(spark, data_dir, name) for name in TABLES}
    requests = (
        sources["access_requests"].dropna(subset="account_id").groupBy("account_id")
    )
    requests = materialize(
        requests.agg(F.max("requested_at").alias("requested_at")), "requests"
    )
    records = materialize(
        extract_requested_records(sources, requests), "requested-records"
    )
    expected_count = records.count()

    store = open_store(spark, out_dir)
    documents = bind_documents(records, document_size, expected_count)
    store.replace("documents", documents, file_format="json", **JSON_OPTIONS)
    manifest_aggs = [
        count("*").alias("documents"),
        F.sum(size("records")).alias("records"),
    ]
    store.replace(
        "manifest", store.read("documents").groupBy("account_id").agg(*manifest_aggs)
    )
    written_count = store.read("manifest").agg(F.sum("records")).first()[0] or 0
    if written_count != expected_count:
        raise IncompleteExportError(
            f"the documents hold {written_count} of {expected_count} records"
        )
    store.commit()

    exported_records = (
        store.read("documents").select("*", inline("records")).drop("records")
    )
    return exported_records.withColumn("record", to_json("record"))


def extract_requested_records(
    sources: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame:
    """Return the requesting accounts' distinct rows, each serialized in full as a JSON `record`."""

    def extract_from_table(table_name: str, df: DataFrame) -> DataFrame:
        is_raw = table_name == "tracker_lines"
        account_id = extract_account_id(col("payload")) if is_raw else col("account_id")
        keyed_df = df.select(account_id.alias("account_id"), struct("*").alias("row"))
        return lookup_join(keyed_df, requests, ["account_id"]).select(
            *requests.columns,
            lit(table_name).alias("table_name"),
            col("row")[get_id_column(table_name)].alias("record_id"),
            to_json("row", JSON_OPTIONS).alias("record"),
        )

    return union_by_name(
        *[extract_from_table(name, df) for name, df in sources.items()]
    ).distinct()


def bind_documents(
    records: DataFrame, document_size: int, record_count: int | None = None
) -> DataFrame:
    """Chunk each account's materialized records, in key order, into documents numbered from 1."""

    def parse_record(entry: Column) -> Column:
        return entry.withField("record", parse_json(entry["record"]))

    row_number_spec = {"place": running_sum(lit(1))}
    numbered_records = compute_running_by_range(
        records, ["account_id"], RECORD_KEY, row_number_spec, record_count
    )
    document_no = ceil(col("place") / document_size).alias("document_no")
    entries = sort_array(collect_list(struct(*RECORD_KEY, "record")))
    return numbered_records.groupBy("account_id", "requested_at", document_no).agg(
        transform(entries, parse_record).alias("records")
    )
