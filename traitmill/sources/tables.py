"""Readers and validation for the source tables, stored in one directory as `<name>.parquet`."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from traitmill.sources.schemas import TABLE_SCHEMAS, REQUIRED_COLUMNS, get_schema_ddl


class SourceError(ValueError):
    """Raised when a source table fails validation."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding the cost of schema inference."""
    return spark.read.schema(get_schema_ddl(table)).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def validate_sources(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> None:
    """Raise `SourceError` listing missing columns, type mismatches or nulls in required columns.

    Reading with a declared schema silently fills missing columns with nulls, so jobs call this
    before publishing a snapshot.
    """
    tables = list(tables)
    errors = [
        error
        for table in tables
        for error in _find_schema_mismatches(spark, data_dir, table)
    ]
    if not errors:
        violation_dfs = [
            _find_null_violations(read_table(spark, data_dir, table), table)
            for table in tables
        ]
        null_violations = union_by_name(*violation_dfs).distinct().collect()
        errors = sorted(f"{row.column} holds nulls" for row in null_violations)
    if errors:
        raise SourceError("; ".join(errors))


def _find_schema_mismatches(
    spark: SparkSession, data_dir: str, table: str
) -> list[str]:
    actual_types = dict(spark.read.parquet(table_path(data_dir, table)).dtypes)
    return [
        f"{table}.{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in TABLE_SCHEMAS[table].items()
        if actual_types.get(name) != expected_type
    ]


def _find_null_violations(df: DataFrame, table: str) -> DataFrame:
    has_null = reduce(
        lambda a, b: a | b, (col(name).isNull() for name in REQUIRED_COLUMNS[table])
    )
    null_column_names = [
        when(col(name).isNull(), f"{table}.{name}") for name in REQUIRED_COLUMNS[table]
    ]
    return df.where(has_null).select(
        explode(array_compact(array(*null_column_names))).alias("column")
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
