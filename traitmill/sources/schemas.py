"""The columns of every source table. Times are UTC; a table's first column identifies its rows."""

TABLE_SCHEMAS = {
    "accounts": {
        "account_id": "bigint",
        "created_at": "timestamp_ntz",
        "full_name": "string",
        "email": "string",
        "phone": "string",
        "gender": "string",
        "birth_date": "string",
        "city": "string",
        "tier": "string",
        "channel": "string",
        "bio": "string",
    },
    "account_changes": {
        "change_id": "bigint",
        "account_id": "bigint",
        "changed_at": "timestamp_ntz",
        "op": "string",
        "attr": "string",
        "new_value": "string",
    },
    "activity_log": {
        "event_id": "bigint",
        "occurred_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "account_id": "bigint",
        "device_id": "string",
        "event_type": "string",
        "product_id": "bigint",
        "search_text": "string",
        "dwell_ms": "int",
        "context": "struct<platform:string,ip:string>",
    },
    "tracker_lines": {
        "line_id": "bigint",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
    "identity_links": {
        "link_id": "bigint",
        "account_id": "bigint",
        "id_type": "string",
        "id_value": "string",
        "seen_at": "timestamp_ntz",
    },
    "purchases": {
        "purchase_id": "bigint",
        "account_id": "bigint",
        "ordered_at": "timestamp_ntz",
        "product_id": "bigint",
        "quantity": "int",
        "amount_cents": "bigint",
        "discount_cents": "bigint",
        "payment": "string",
        "status": "string",
    },
    "tag_grants": {
        "grant_id": "bigint",
        "account_id": "bigint",
        "tag": "string",
        "origin": "string",
        "confidence": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    "consent_log": {
        "record_id": "bigint",
        "account_id": "bigint",
        "purpose": "string",
        "decision": "string",
        "decided_at": "timestamp_ntz",
    },
    "access_requests": {
        "request_id": "bigint",
        "account_id": "bigint",
        "requested_at": "timestamp_ntz",
    },
    "campaign_sends": {
        "send_id": "bigint",
        "campaign": "string",
        "segment_id": "bigint",
        "account_id": "bigint",
        "sent_at": "timestamp_ntz",
        "arm": "string",
    },
    "products": {
        "product_id": "bigint",
        "title": "string",
        "brand": "string",
        "category": "string",
        "price_cents": "bigint",
    },
    "ip_blocks": {
        "block_id": "bigint",
        "first_ip": "bigint",
        "last_ip": "bigint",
        "city": "string",
    },
    "tag_rules": {
        "rule_id": "bigint",
        "tag": "string",
        "metric": "string",
        "window_days": "int",
        "min_value": "bigint",
        "max_value": "bigint",
    },
    "segment_rules": {
        "segment_id": "bigint",
        "segment_name": "string",
        "all_tags": "array<string>",
        "any_tags": "array<string>",
        "no_tags": "array<string>",
    },
}

# Columns that are never null. Jobs expect nulls everywhere else.
REQUIRED_COLUMNS = {
    "accounts": ("account_id", "created_at"),
    "account_changes": ("change_id", "account_id", "changed_at", "op"),
    "activity_log": ("event_id", "occurred_at", "received_at", "event_type"),
    "tracker_lines": ("line_id", "received_at"),
    "identity_links": ("link_id", "account_id", "id_type", "seen_at"),
    "purchases": ("purchase_id", "ordered_at", "quantity", "amount_cents", "status"),
    "tag_grants": ("grant_id", "account_id", "tag", "valid_from"),
    "consent_log": ("record_id", "account_id", "decision", "decided_at"),
    "access_requests": ("request_id", "requested_at"),
    "campaign_sends": (
        "send_id",
        "campaign",
        "segment_id",
        "account_id",
        "sent_at",
        "arm",
    ),
    "products": ("product_id", "title"),
    "ip_blocks": ("block_id", "first_ip", "last_ip"),
    "tag_rules": ("rule_id", "tag", "metric", "window_days"),
    "segment_rules": ("segment_id", "segment_name"),
}

# `activity_log` may be divided into folders `received_on=<date>`, which adds this column.
ARRIVAL_DATE_COLUMN = "received_on"


def get_schema_ddl(table: str) -> str:
    """The table's schema in the form that readers take."""
    return ", ".join(f"{name} {kind}" for name, kind in TABLE_SCHEMAS[table].items())


def get_id_column(table: str) -> str:
    """The column in which only redelivered copies of a row are equal."""
    return next(iter(TABLE_SCHEMAS[table]))
