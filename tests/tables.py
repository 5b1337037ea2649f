"""Helpers for writing small source tables from rows that set only the columns under test."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from traitmill.sources.schemas import TABLE_SCHEMAS, REQUIRED_COLUMNS, get_id_column
from traitmill.sources.tables import table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "struct<platform:string,ip:string>": pa.struct(
        {"platform": pa.string(), "ip": pa.string()}
    ),
}

# Default values for required columns, looked up by column name and then by data type.
DEFAULTS = {
    "event_type": "view",
    "status": "paid",
    "op": "set",
    "arm": "contacted",
    "id_type": "device",
    "string": "x",
    "bigint": 1,
    "int": 1,
    "timestamp_ntz": datetime(2024, 1, 1),
}

at = datetime.fromisoformat


def write_tables(source_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every source table, empty unless rows are given for it."""
    for table in TABLE_SCHEMAS:
        write_file(
            table_path(str(source_dir), table), table, rows_by_table.get(table, [])
        )
    return str(source_dir)


def write_file(path: str | Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file, filling in defaults for required columns.

    IDs default to the 1-based row number and received_at defaults to occurred_at.
    Timestamps may be given as ISO 8601 strings.
    """
    columns = TABLE_SCHEMAS[table]
    defaults = {
        name: DEFAULTS.get(name, DEFAULTS[columns[name]])
        for name in REQUIRED_COLUMNS[table]
    }
    records = []
    for row_id, row in enumerate(rows, start=1):
        arrival_default = (
            {"received_at": row["occurred_at"]} if "occurred_at" in row else {}
        )
        record = defaults | {get_id_column(table): row_id} | arrival_default | row
        for name, value in record.items():
            if columns[name] == "timestamp_ntz" and isinstance(value, str):
                record[name] = at(value)
        records.append(record)
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def corrupt_file(path: Path) -> None:
    """Corrupt a file so that any job that rereads it fails.

    Size and modification time are preserved, so file listings do not change.
    """
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def rows_of(result, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = result.select(*columns or "*").collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
