"""Predict whether a household has children, using self-reported answers as labels."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log1p, pmod, xxhash64

from traitmill.functions.aggregates import latest_value
from traitmill.operators.vectors import (
    build_account_vectors,
    build_feature_index,
    zero_vector,
)
from traitmill.session import run_concurrently
from traitmill.sources.facts import count_by_category
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_tables, union_by_name

KIDS = "household:kids"
NO_KIDS = "household:no_kids"
NUM_FOLDS = 3
L2_REG_PARAM = 0.002


@settled
def household_tag_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's probability of having children from its browsing and purchases."""
    table_names = ("accounts", "tag_grants", "activity_log", "purchases", "products")
    return predict_has_kids(*read_tables(spark, data_dir, *table_names))


def predict_has_kids(
    accounts: DataFrame,
    grants: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return one row per account with its `stated` answer, if any, and its `kids_probability`.

    Accounts are hashed into folds by ID, and each fold is scored by a model trained on the rest.
    Out-of-fold predictions avoid label leakage, so they can be fairly compared with the answers.
    """
    spark = accounts.sparkSession
    feature_index, num_features = build_feature_index(products, "category")
    interactions = union_by_name(
        events.select("event_id", "account_id", "product_id"),
        purchases.select("purchase_id", "account_id", "product_id"),
    )
    counts = count_by_category(interactions, products)
    vectors = build_account_vectors(counts, log1p("count"), feature_index, num_features)
    default_features = zero_vector(num_features)
    examples = (
        accounts.join(_get_latest_answers(grants), "account_id", "left")
        .join(vectors, "account_id", "left")
        .select(
            "account_id",
            "label",
            coalesce("features", default_features).alias("features"),
        )
    )
    examples = materialize(examples, "household-examples")

    def score_fold(fold: int) -> DataFrame:
        # One dummy example per class keeps the fit defined if labels are single-class or missing.
        # Build them per thread because the underlying vector expression is not thread-safe.
        dummy_examples = spark.range(0, 2, numPartitions=1).select(
            zero_vector(num_features), "id"
        )
        in_fold = pmod(xxhash64("account_id"), lit(NUM_FOLDS)) == fold
        training_examples = examples.filter(~in_fold).select(
            "features", col("label").cast("bigint")
        )
        # Disable standardization so rare categories are regularized as strongly as common ones.
        estimator = LogisticRegression(
            regParam=L2_REG_PARAM, standardization=False, maxIter=30, tol=1e-3
        )
        return estimator.fit(
            training_examples.dropna().union(dummy_examples)
        ).transform(examples.filter(in_fold))

    fold_predictions = run_concurrently(
        spark, *[partial(score_fold, fold) for fold in range(NUM_FOLDS)]
    )
    kids_probability = vector_to_array(col("probability"))[1]
    return reduce(DataFrame.union, fold_predictions).select(
        "account_id",
        col("label").alias("stated"),
        kids_probability.alias("kids_probability"),
    )


def _get_latest_answers(grants: DataFrame) -> DataFrame:
    """Return each account's latest answer, even if the grant has expired."""
    latest_answer = latest_value(col("tag") == KIDS, "valid_from", "grant_id").alias(
        "label"
    )
    return (
        grants.filter(col("tag").isin(KIDS, NO_KIDS))
        .groupBy("account_id")
        .agg(latest_answer)
    )
