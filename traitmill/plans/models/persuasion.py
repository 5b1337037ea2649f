"""Model the purchase uplift from messaging each account, using past campaign control groups."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    log1p,
    transform,
    trunc,
)

from traitmill.functions.aggregates import total
from traitmill.functions.times import day_of, midnight, month_start, shift_time
from traitmill.operators.joins import lookup_join
from traitmill.plans.campaigns.uplift import (
    CONTACTED,
    RESPONSE_WINDOW,
    compute_responses,
)
from traitmill.plans.models.regression import fit, expand_to_monthly_snapshots
from traitmill.sources.facts import (
    account_events,
    filter_events_as_of,
    get_paid_purchases,
)
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_tables, union_by_name

DEFAULT_SCORED_MONTH = date(2024, 5, 1)
TRAINING_MONTHS = 4

# Account features as (daily metric, lookback days), summed over the window before each month.
METRIC_WINDOWS = (
    ("purchases", 30),
    ("purchases", 365),
    ("discounted", 365),
    ("events", 7),
    ("events", 60),
    ("carts", 60),
)
TIERS = ("silver", "gold")
NUM_FEATURES = 2 * (len(METRIC_WINDOWS) + len(TIERS)) + 1


@settled
def persuasion_scores(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_SCORED_MONTH
) -> DataFrame:
    """Score the uplift a message would give each account's 14-day purchase probability."""
    table_names = ("accounts", "campaign_sends", "purchases", "activity_log")
    return score_persuadability(
        *read_tables(spark, data_dir, *table_names), month_start(month)
    )


def score_persuadability(
    accounts: DataFrame,
    sends: DataFrame,
    purchases: DataFrame,
    events: DataFrame,
    month: date,
) -> DataFrame:
    """Return an uplift `score` from -1 to 1 per account, using only data from before `month`.

    Fits a logistic regression on the first sends of campaigns whose response window has closed,
    with a treatment interaction term for every feature. The score is the predicted purchase
    probability with contact minus the probability without it.
    """
    traits = materialize(
        _compute_monthly_traits(accounts, purchases, events, month), "persuasion-traits"
    )
    matured_sends = sends.filter(
        shift_time("sent_at", RESPONSE_WINDOW) <= midnight(month)
    )
    responses = compute_responses(matured_sends, purchases, ["campaign"])
    responses = responses.withColumn("month", trunc(day_of("sent_at"), "month"))
    examples = lookup_join(responses, traits, ["account_id", "month"]).select(
        _build_feature_vector(col("arm") == CONTACTED), col("buying").alias("label")
    )
    model = fit(examples, NUM_FEATURES, "binomial")

    scored = traits.filter(col("month") == month)
    for is_contacted, probability_col in ((True, "with_contact"), (False, "without")):
        scored = model.transform(
            scored.withColumn("features", _build_feature_vector(lit(is_contacted)))
        )
        scored = scored.withColumnRenamed("prediction", probability_col)
    return scored.select(
        "account_id", (col("with_contact") - col("without")).alias("score")
    )


def _compute_monthly_traits(
    accounts: DataFrame, purchases: DataFrame, events: DataFrame, month: date
) -> DataFrame:
    """Compute each account's `traits` as of the start of `month` and of each training month."""
    purchase_metrics = get_paid_purchases(
        purchases,
        day_of("ordered_at").alias("day"),
        lit(1).alias("purchases"),
        (col("discount_cents") > 0).cast("int").alias("discounted"),
        before=month,
    )
    event_metrics = account_events(
        filter_events_as_of(events, month),
        day_of(greatest("occurred_at", "received_at")).alias("day"),
        lit(1).alias("events"),
        (col("event_type") == "cart").cast("int").alias("carts"),
    )
    metric_sums = [total(metric).alias(metric) for metric in dict(METRIC_WINDOWS)]
    daily_metrics = (
        union_by_name(purchase_metrics, event_metrics)
        .groupBy("account_id", "day")
        .agg(*metric_sums)
    )
    window_features = [
        log1p(total(metric, where=col("age") <= days))
        for metric, days in METRIC_WINDOWS
    ]
    history = (
        expand_to_monthly_snapshots(daily_metrics, month, TRAINING_MONTHS)
        .filter(~col("in_month"))
        .groupBy("account_id", "month")
        .agg(array(*window_features).alias("history"))
    )
    months = [month_start(month, -offset) for offset in range(TRAINING_MONTHS + 1)]
    tier_flags = array(*[col("tier").eqNullSafe(tier).cast("double") for tier in TIERS])
    traits = concat(
        coalesce("history", array_repeat(lit(0.0), len(METRIC_WINDOWS))), tier_flags
    )
    return (
        accounts.withColumn("month", explode(lit(months)))
        .join(history, ["account_id", "month"], "left")
        .select("account_id", "month", traits.alias("traits"))
    )


def _build_feature_vector(is_contacted: Column) -> Column:
    treatment = is_contacted.cast("double")
    interactions = transform("traits", lambda trait: trait * treatment)
    return array_to_vector(concat("traits", interactions, array(treatment))).alias(
        "features"
    )
