"""Build per-account feature vectors from values keyed by name, such as a category or term."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from traitmill.operators.joins import lookup_join
from traitmill.operators.running import add_row_numbers
from traitmill.sources.scratch import materialize


def build_feature_index(df: DataFrame, feature_col: str) -> tuple[DataFrame, int]:
    """Return a table mapping each distinct value to a vector index (`slot`), and the vector size."""
    vocabulary = df.select(feature_col).dropna().distinct().withColumn("_all", lit(0))
    feature_index = add_row_numbers(vocabulary, ["_all"], [feature_col]).select(
        feature_col, expr("int(place - 1) AS slot")
    )
    feature_index = materialize(feature_index, "slots")
    return feature_index, max(feature_index.count(), 1)


def build_account_vectors(
    df: DataFrame, value: Column, feature_index: DataFrame, num_features: int
) -> DataFrame:
    """Return one sparse `features` vector per account, with positions taken from `feature_index`.

    The input must have at most one row per account and feature.
    """
    entry = struct("slot", value.cast("double").alias("amount"))
    entries = sort_array(collect_list(entry))
    return (
        lookup_join(df, feature_index, feature_index.columns[:1])
        .groupBy("account_id")
        .agg(
            _sparse_vector(entries["slot"], entries["amount"], num_features).alias(
                "features"
            )
        )
    )


def zero_vector(size: int) -> Column:
    return _sparse_vector(array(), array(), size)


def _sparse_vector(indices: Column, values: Column, size: int) -> Column:
    # Spark has no built-in function to construct a sparse vector, but it can parse one from JSON.
    vector = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(vector.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
