"""Predict monthly churn for recently active accounts."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    when,
)

from traitmill import DEFAULT_MONTH
from traitmill.functions.aggregates import total
from traitmill.functions.times import day_of, in_date_range, month_start
from traitmill.plans.models.regression import (
    fit,
    build_log_scaled_features,
    expand_to_monthly_snapshots,
)
from traitmill.sources.facts import account_events, filter_events_as_of
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import open_store
from traitmill.sources.tables import read_tables, create_small_dataframe

ACTIVE_DAYS = 60
WINDOW_DAYS = (7, 30, 60, 90)
TRAINING_MONTHS = 2

# Event count and active days per window, plus idle days and tenure.
NUM_FEATURES = 2 * len(WINDOW_DAYS) + 2

EVALUATION_SCHEMA = (
    "accounts bigint, churned_share double, mean_probability double, brier_score double, "
    "area_under_roc double"
)


@releasing()
def churn_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = DEFAULT_MONTH,
) -> DataFrame:
    """Predict the probability of no events in `month` for accounts active in the prior 60 days.

    The model is trained on the previous two months, using only data available at the start of
    `month`, then saved and reloaded for scoring. The returned `churn_scores` table includes the
    outcome observed so far, and `evaluation` holds metrics comparing it with the predictions.
    """
    month = month_start(month)
    accounts, events = read_tables(spark, data_dir, "accounts", "activity_log")
    examples = materialize(
        build_churn_examples(accounts, events, month), "churn-examples"
    )
    store = open_store(spark, out_dir, f"month={month}")
    store.attach(
        "model",
        fit(examples.filter(col("month") < month), NUM_FEATURES, "binomial").save,
    )

    model = GeneralizedLinearRegressionModel.load(store.attached("model"))
    month_events = events.filter(
        in_date_range("occurred_at", month, month_start(month, 1))
    )
    scores = (
        model.transform(examples.filter(col("month") == month))
        .join(month_events.groupBy("account_id").count(), "account_id", "left")
        .select(
            "account_id",
            col("prediction").alias("churn_probability"),
            col("count").isNull().alias("churned"),
        )
    )
    store.replace("churn_scores", scores)
    store.replace("evaluation", evaluate(store.read("churn_scores")))
    store.commit()
    return store.read("churn_scores")


def build_churn_examples(
    accounts: DataFrame, events: DataFrame, month: date
) -> DataFrame:
    """Build one example per month and recently active account, labelled true if it churned."""
    known_events = account_events(
        filter_events_as_of(events, month), day_of("occurred_at").alias("day")
    )
    age = col("age")
    windows = [age.between(1, days) for days in WINDOW_DAYS]
    activity_stats = (
        expand_to_monthly_snapshots(
            known_events.groupBy("account_id", "day").count(), month, TRAINING_MONTHS
        )
        .groupBy("account_id", "month")
        .agg(
            array(*[total("count", where=window) for window in windows]).alias(
                "events"
            ),
            array(*map(count_if, windows)).alias("active_days"),
            F.min(when(age >= 1, age)).alias("idle_days"),
            (~F.max("in_month")).alias("label"),
        )
    )
    features = build_log_scaled_features(
        *[col("events")[index] for index in range(len(windows))],
        *[col("active_days")[index] for index in range(len(windows))],
        col("idle_days"),
        greatest(datediff("month", day_of("created_at")), lit(0)),
    )
    active_accounts = activity_stats.filter(col("idle_days") <= ACTIVE_DAYS).join(
        accounts, "account_id"
    )
    return active_accounts.select("account_id", "month", features, "label")


def evaluate(scores: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics. ROC AUC is null unless both classes are present."""
    labelled_scores = scores.withColumn("label", col("churned").cast("double"))
    num_accounts, churned_share, *other_metrics = labelled_scores.agg(
        count("*"),
        avg("label"),
        avg("churn_probability"),
        avg((col("label") - col("churn_probability")) ** 2),
    ).first()
    auc = None
    if num_accounts and 0 < churned_share < 1:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability")
        auc = evaluator.evaluate(labelled_scores)
    metrics = (num_accounts, churned_share, *other_metrics, auc)
    return create_small_dataframe(scores.sparkSession, [metrics], EVALUATION_SCHEMA)
