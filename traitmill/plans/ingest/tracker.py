"""Load the tracker's raw JSON lines into a typed event table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    left,
    length,
    lit,
    make_dt_interval,
    schema_of_variant,
    substring,
    when,
    xxhash64,
)

from traitmill.operators.groups import top_per_group
from traitmill.session import run_concurrently
from traitmill.sources.logs import read_incremental_batches
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import Store, open_store, repartition_for_write
from traitmill.sources.tables import union_by_name

# Fields are read as variants to preserve their JSON type: "7" and 7.0 are not the integer 7.
PAYLOAD_SCHEMA = "event_id: variant, ts: variant, type: variant, account_id: variant"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_HOUR_MINUTE = "([01][0-9]|2[0-3]):[0-5][0-9]"
TIME_FORMAT = (
    rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE}:[0-5][0-9](\.[0-9]{{1,6}})?"
    rf"(Z|[+-]{_HOUR_MINUTE})\z"
)

EVENT_COLUMNS = ["event_id", "occurred_at", "event_type", "account_id"]


@releasing()
def tracker_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate raw tracker lines into a date-partitioned event table.

    Updates three tables in one commit: `events`, `quarantine` (rejected payloads) and `lines`
    (the status of every line), which is returned. Previously loaded files and lines are
    skipped, so reruns are idempotent.
    """
    store = open_store(spark, out_dir)
    for lines in read_incremental_batches(store, data_dir, "tracker_lines"):
        load_lines(store, lines)
    return store.read("lines")


def load_lines(store: Store, lines: DataFrame) -> None:
    """Write new lines, accepting the earliest-received valid line for each event.

    If that line is in a later batch, it supersedes the accepted one in `events` and `lines`.
    """
    is_incremental = store.has("lines")
    parsed = materialize(
        parse_lines(store.unseen("lines", lines, "line_id")), "parsed-lines"
    )
    if is_incremental and parsed.isEmpty():
        return

    is_valid = col("status") == "valid"
    incoming = parsed.filter(is_valid).select(*EVENT_COLUMNS, "received_at", "line_id")
    existing = incoming.limit(0)
    if is_incremental:
        existing = store.read("events", matching=incoming.select("event_id").distinct())
        existing = materialize(existing.drop("day"), "accepted-before")
    candidates = union_by_name(incoming.withColumn("is_new", lit(True)), existing)
    accepted = top_per_group(
        candidates, ["event_id"], ["received_at", "line_id"], 1
    ).filter("is_new")

    dedup_status = when(col("is_new"), "accepted").when(is_valid, "duplicate")
    line_statuses = parsed.join(
        accepted.select("line_id", "is_new"), "line_id", "left"
    ).select(
        "line_id", dedup_status.otherwise(col("status")).alias("status"), *EVENT_COLUMNS
    )
    superseded = existing.join(accepted, "event_id", "left_semi")
    line_statuses = line_statuses.union(
        superseded.select("line_id", lit("duplicate"), *EVENT_COLUMNS)
    )
    events = accepted.select(
        *incoming.columns, col("occurred_at").cast("date").alias("day")
    )
    events = repartition_for_write(events, "day", "event_id")

    # Omit upsert keys until a row is superseded, so readers can skip deduplicating by key.
    event_key, line_key = (
        ([], []) if superseded.isEmpty() else (["event_id"], ["line_id"])
    )
    run_concurrently(
        store.spark,
        lambda: store.upsert("events", events, event_key, ["day"]),
        lambda: store.append(
            "quarantine", parsed.filter(~is_valid).drop(*EVENT_COLUMNS)
        ),
        lambda: store.upsert("lines", line_statuses, line_key),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a `status` and either the event columns or the rejected `payload`.

    The status is 'malformed' if the line is not exactly one JSON object, 'invalid' if a required
    field is missing or any field has the wrong type or format, and 'valid' otherwise.
    """
    wrapped = lines.withColumn(
        "framed", _parse_wrapped_json(col("payload"), PAYLOAD_SCHEMA)
    )
    unwrapped = wrapped.withColumn(
        "members", _extract_single_object(col("framed"), col("payload"))
    )
    typed = unwrapped.withColumns(
        {
            "event_id": _extract_field("event_id", "bigint"),
            "ts": _extract_field("ts", "string"),
            "event_type": _extract_field("type", "string"),
            "account_id": _extract_field("account_id", "bigint"),
        }
    ).withColumn("occurred_at", _parse_utc_timestamp(col("ts")))

    raw_account_id = col("members.account_id")
    is_valid = (
        raw_account_id.isNull()
        | is_variant_null(raw_account_id)
        | col("account_id").isNotNull()
    )
    for name in ("event_id", "occurred_at", "event_type"):
        is_valid &= col(name).isNotNull()
    # A field can be valid JSON but fail to parse as a variant, e.g. if it contains duplicate keys.
    syntax_only_parse = _extract_single_object(
        _parse_wrapped_json(col("payload")), col("payload")
    )
    is_malformed = col("members").isNull() & syntax_only_parse.isNull()
    status = when(is_malformed, "malformed").when(~is_valid, "invalid")
    return typed.select(
        "line_id",
        "received_at",
        status.otherwise("valid").alias("status"),
        *[when(is_valid, col(name)).alias(name) for name in EVENT_COLUMNS],
        when(~is_valid, col("payload")).alias("payload"),
    )


def extract_account_id(payload: Column) -> Column:
    """Extract the integer `account_id` from a single-object JSON payload, ignoring other fields."""
    fields = _extract_single_object(
        _parse_wrapped_json(payload, "account_id: variant"), payload
    )
    return _cast_if_type_matches(fields["account_id"], "bigint")


def _parse_wrapped_json(payload: Column, *field_schemas: str) -> Column:
    # Spark ignores trailing content after a complete JSON value. To detect it, wrap the payload
    # between two sentinels. They contain the payload's own hash, so it cannot spoof them.
    sentinel = concat(lit('{"_mark":'), xxhash64(payload).cast("string"), lit("}"))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), payload, lit(","), sentinel, lit("]}")
    )
    schema = f"items array<struct<{', '.join([*field_schemas, '_mark: string'])}>>, broken string"
    return from_json(wrapped, schema, STRICT_JSON_OPTIONS)


def _extract_single_object(wrapped: Column, payload: Column) -> Column:
    items = wrapped["items"]
    payload_hash = xxhash64(payload).cast("string")
    has_sentinels = (get(items, 0)["_mark"] == payload_hash) & (
        get(items, 2)["_mark"] == payload_hash
    )
    return when(wrapped["broken"].isNull() & has_sentinels, get(items, 1))


def _extract_field(name: str, data_type: str) -> Column:
    return _cast_if_type_matches(col("members")[name], data_type)


def _cast_if_type_matches(variant: Column, data_type: str) -> Column:
    return when(
        schema_of_variant(variant) == data_type.upper(), variant.try_cast(data_type)
    )


def _parse_utc_timestamp(text: Column) -> Column:
    is_utc = text.endswith("Z")
    local_time = left(text, length(text) - when(is_utc, 1).otherwise(6)).try_cast(
        "timestamp_ntz"
    )
    hours = substring(text, -5, 2).try_cast("int")
    minutes = hours * 60 + substring(text, -2, 2).try_cast("int")
    offset_minutes = (
        when(is_utc, 0).when(substring(text, -6, 1) == "+", minutes).otherwise(-minutes)
    )
    return when(
        text.rlike(TIME_FORMAT), local_time - make_dt_interval(mins=offset_minutes)
    )
