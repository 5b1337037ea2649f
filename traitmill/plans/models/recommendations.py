"""Recommend the unseen products that each account is most likely to engage with.

An account's category preferences are smoothed towards the global distribution when its history
is sparse. A product's score is P(category | account) * P(product | category), where the second
factor is its popularity within the category. The best products therefore rank highest either in
one of the account's categories or globally, so only those candidates need to be scored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from traitmill import DEFAULT_MONTH
from traitmill.operators.groups import top_per_group
from traitmill.operators.joins import lookup_join
from traitmill.operators.running import add_row_numbers
from traitmill.sources.facts import filter_events_as_of
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import publish
from traitmill.sources.tables import read_tables

NUM_RECOMMENDATIONS = 10

# Weight of the global prior, as a pseudo-count of products seen by the account.
GLOBAL_POPULARITY_WEIGHT = 15

GLOBAL_RANKING_KEY = "all"


@releasing()
def product_affinity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_MONTH,
) -> DataFrame:
    """Publish the ten unseen products that best match each account's preferences.

    Preferences are learned from the events known before the `as_of` cutoff.
    """
    events, products = read_tables(spark, data_dir, "activity_log", "products")
    return publish(
        recommend(filter_events_as_of(events, as_of), products),
        out_dir,
        "recommendations",
    )


def recommend(
    events: DataFrame, products: DataFrame, limit: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top unseen catalogue products per account with an event on a catalogue product."""
    ranking_key = concat_ws(" ", lit("category"), "category").alias("chart")
    catalogue = products.select("product_id", ranking_key)
    interactions = events.filter(col("account_id").isNotNull()).select(
        "account_id", "product_id"
    )
    seen_products = materialize(
        lookup_join(interactions.distinct(), catalogue, ["product_id"]), "seen-products"
    )
    rankings = materialize(
        _rank_products_by_popularity(seen_products, catalogue), "charts"
    )

    category_affinity = when(
        col("chart") != GLOBAL_RANKING_KEY, col("seen") * col("chart_share")
    )
    raw_score = coalesce(category_affinity, lit(0)) + GLOBAL_POPULARITY_WEIGHT * col(
        "overall_share"
    )
    scores = (
        lookup_join(
            _find_unseen_ranks(seen_products, rankings, limit),
            rankings,
            ["chart", "place"],
        )
        .groupBy("account_id", "product_id")
        .agg(
            F.max(raw_score / (col("seen_in_all") + GLOBAL_POPULARITY_WEIGHT)).alias(
                "score"
            )
        )
    )
    top_products = top_per_group(
        scores, ["account_id"], [desc("score"), "product_id"], limit
    )
    return top_products.select("account_id", "place", "product_id", "score")


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("chart", explode(array("chart", lit(GLOBAL_RANKING_KEY))))


def _rank_products_by_popularity(
    seen_products: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute each product's category and global rank (`place`) by number of engaged accounts."""
    # Add-one smoothing gives products with no interactions a non-zero probability.
    smoothed_counts = (
        catalogue.union(seen_products.select(*catalogue.columns))
        .groupBy(*catalogue.columns)
        .count()
    )
    scoped_counts = materialize(
        _explode_ranking_scopes(smoothed_counts), "chart-entries"
    )
    scope_totals = scoped_counts.groupBy("chart").agg(
        F.sum("count").alias("chart_votes")
    )
    global_total = scope_totals.agg(F.max("chart_votes")).scalar()
    ranked = add_row_numbers(scoped_counts, ["chart"], [-col("count"), "product_id"])
    return lookup_join(ranked, scope_totals, ["chart"]).select(
        "chart",
        "place",
        "product_id",
        (col("count") / col("chart_votes")).alias("chart_share"),
        (col("count") / global_total).alias("overall_share"),
    )


def _find_unseen_ranks(
    seen_products: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Return the first `limit` ranks not held by a seen product, per account and ranking."""
    product_ranks = rankings.select("chart", "product_id", "place")
    seen_ranks = lookup_join(
        _explode_ranking_scopes(seen_products), product_ranks, ["chart", "product_id"]
    )
    scope_window = Window.partitionBy("account_id", "chart")
    ordered_window = scope_window.orderBy("place")
    rank = col("place")
    row_number = col("number")
    seen_ranks = seen_ranks.repartition("account_id").withColumns(
        {
            "number": F.row_number().over(ordered_window),
            "next": lead("place").over(ordered_window),
            "seen": count("*").over(scope_window),
            "seen_in_all": count("*").over(Window.partitionBy("account_id")) / 2,
        }
    )

    def build_range(start: Column, end: Column) -> Column:
        return when(start <= end, sequence(start, end)).otherwise(array())

    gap_before = build_range(lit(1), when(row_number == 1, least(rank - 1, lit(limit))))
    gap_after = build_range(rank + 1, least(col("next") - 1, row_number + limit))
    unseen_rank = explode(concat(gap_before, gap_after)).alias("place")
    return seen_ranks.select("account_id", "chart", "seen", "seen_in_all", unseen_rank)
