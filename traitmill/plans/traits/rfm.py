"""Exact recency, frequency and monetary (RFM) scores, computed without a single-partition sort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, lit, when

from traitmill import DEFAULT_AS_OF
from traitmill.functions.times import days_before
from traitmill.operators.running import compute_cumulative_counts
from traitmill.sources.facts import get_paid_purchases
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_table

MAX_SCORE = 5


@settled
def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, relative to other buyers."""
    return score_buyers(read_table(spark, data_dir, "purchases"), as_of)


def score_buyers(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute quintile scores: 1, plus 1 for each full 20% of buyers who rank strictly lower."""
    paid_purchases = get_paid_purchases(
        purchases, "ordered_at", "amount_cents", before=as_of
    )
    buyers = paid_purchases.groupBy("account_id").agg(
        days_before(as_of, F.max("ordered_at")).alias("recency_days"),
        count("*").alias("frequency"),
        F.sum("amount_cents").alias("spend_cents"),
    )
    buyers = materialize(buyers, "buyers")
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("spend_cents"),
    }
    thresholds = _compute_score_thresholds(
        buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    )
    return buyers.withColumns(
        {
            score: sum(
                (
                    (metric >= threshold).cast("int")
                    for threshold in thresholds.get(score, [])
                ),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def _compute_score_thresholds(metrics: DataFrame) -> dict[str, list[int]]:
    """Return the minimum metric value for each score above 1. Collects at most 12 values."""
    threshold_exprs = [
        F.min(
            when(col("below") * MAX_SCORE >= col("group_size") * quintile, col("merit"))
        )
        for quintile in range(1, MAX_SCORE)
    ]
    by_score = compute_cumulative_counts(metrics, ["score"], "merit").groupBy("score")
    return dict(by_score.agg(array_compact(array(*threshold_exprs))).collect())
