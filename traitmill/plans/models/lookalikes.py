"""Build lookalike audiences: accounts that lack a tag but behave like its holders (the seeds).

Each tag is modelled by the few product categories in which its seeds are significantly more
active than average, weighted by log lift. An account is only scored for tags with a weight in
one of its categories, and implicitly scores 0 for all others.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

from traitmill.functions.times import midnight
from traitmill.operators.joins import lookup_join
from traitmill.operators.running import add_row_numbers
from traitmill.session import run_concurrently
from traitmill.sources.facts import count_by_category, filter_events_as_of
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_tables

MIN_SEEDS = 20
AUDIENCE_PERCENT = 5

# Added to an account's total event count so that a single click does not imply strong interest.
SMOOTHING_EVENTS = 3

# A category is used only if the seed mean exceeds the overall mean by this many standard errors.
MIN_EVIDENCE = 2

# Bucket width of the score histogram used to prune candidates before ranking.
SCORE_STEP = 0.001

FALLBACK_BLOCK_SIZE = 1024


@settled
def lookalike_audience(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 4, 1),
    group: str = "hobby",
) -> DataFrame:
    """For each tag in a group, rank the 5% of non-seed accounts most similar to its seeds.

    Only data available before `as_of` is used. Tags with fewer than 20 seeds are excluded.
    """
    tables = read_tables(
        spark, data_dir, "accounts", "tag_grants", "activity_log", "products"
    )
    accounts, grants, events, products = tables
    is_seed_grant = col("tag").startswith(f"{group}:") & (
        col("valid_from") < midnight(as_of)
    )
    return build_lookalike_audiences(
        accounts.filter(col("created_at") < midnight(as_of)),
        grants.filter(is_seed_grant),
        filter_events_as_of(events, as_of),
        products,
    )


def build_lookalike_audiences(
    accounts: DataFrame, tag_holders: DataFrame, events: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a ranked audience for each `tag` in `tag_holders`, breaking ties by account ID."""
    accounts = accounts.select("account_id")
    tag_holders = (
        tag_holders.select("tag", "account_id").distinct().join(accounts, "account_id")
    )
    num_accounts, seeds, interests = run_concurrently(
        accounts.sparkSession,
        accounts.count,
        lambda: materialize(tag_holders, "seeds"),
        lambda: materialize(
            _compute_category_interests(accounts, events, products), "interests"
        ),
    )
    quota = ceil((num_accounts - col("seeds")) * AUDIENCE_PERCENT / 100)
    tags = seeds.groupBy("tag").agg(count("*").alias("seeds"))
    tags = tags.filter(col("seeds") >= MIN_SEEDS).withColumn("quota", quota)

    weights = materialize(
        _compute_category_weights(interests, seeds).join(tags, "tag", "left_semi"),
        "weights",
    )
    scores = (
        lookup_join(interests, weights, ["category"])
        .groupBy("tag", "account_id")
        .agg(F.round(F.sum(col("interest") * col("weight")), 9).alias("score"))
        .join(seeds, ["tag", "account_id"], "left_anti")
    )
    shortlist = _shortlist_candidates(
        materialize(scores, "scores"), tags, seeds, accounts
    )
    ranked = add_row_numbers(shortlist, ["tag"], [-col("score"), "account_id"])
    audience = ranked.filter(col("place") <= col("quota"))
    return audience.select("tag", "place", "account_id", "score")


def _compute_category_interests(
    accounts: DataFrame, events: DataFrame, products: DataFrame
) -> DataFrame:
    counts = count_by_category(
        events.select("event_id", "account_id", "product_id"), products
    )
    total_events = F.sum("count").over(Window.partitionBy("account_id"))
    return counts.join(accounts, "account_id").select(
        "account_id",
        "category",
        (col("count") / total_events).alias("share"),
        sqrt(col("count") / (total_events + SMOOTHING_EVENTS)).alias("interest"),
    )


def _compute_category_weights(interests: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute the log ratio of mean category interest for active seeds vs. all active accounts."""
    # Each account's shares sum to 1, so summing shares gives the number of accounts.
    num_active_accounts = interests.agg(F.sum("share")).scalar()
    overall_stats = interests.groupBy("category").agg(
        (F.sum("interest") / num_active_accounts).alias("mean"),
        (F.sum(col("interest") ** 2) / num_active_accounts).alias("mean_square"),
    )
    seed_stats = (
        seeds.join(interests, "account_id")
        .groupBy("tag", "category")
        .agg(F.sum("interest").alias("interest"), F.sum("share").alias("share"))
        .withColumn("active_seeds", F.sum("share").over(Window.partitionBy("tag")))
    )
    mean = col("mean")
    seed_mean = col("interest") / col("active_seeds")
    standard_error = sqrt(
        greatest(col("mean_square") - mean**2, lit(1e-9)) / col("active_seeds")
    )
    return (
        seed_stats.join(overall_stats, "category")
        .filter(seed_mean > mean + MIN_EVIDENCE * standard_error)
        .select("tag", "category", log(seed_mean / mean).alias("weight"))
    )


def _shortlist_candidates(
    scores: DataFrame, tags: DataFrame, seeds: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Prune candidates to a small superset of each tag's top `quota` accounts."""
    score_bucket = floor(col("score") / SCORE_STEP)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("tag").orderBy(desc("step"))
    )
    histogram = (
        scores.groupBy("tag", score_bucket.alias("step"))
        .count()
        .withColumn("so_far", cumulative_count)
    )
    bucket_meeting_quota = when(col("so_far") >= col("quota"), col("step"))
    tags = (
        tags.join(histogram, "tag", "left")
        .groupBy(*tags.columns)
        .agg(F.max(bucket_meeting_quota).alias("lowest"))
    )
    tags = materialize(tags, "tag-cuts")

    candidates = lookup_join(scores, tags, ["tag"]).filter(
        score_bucket >= coalesce("lowest", lit(0))
    )
    underfilled_tags = tags.filter(col("lowest").isNull())
    if underfilled_tags.isEmpty():
        return candidates

    # If a tag has too few scored accounts, pad its audience with the lowest unscored account IDs.
    numbered_accounts = add_row_numbers(accounts, [], ["account_id"])
    blocks = sequence(
        lit(0), floor((col("quota") + col("seeds")) / FALLBACK_BLOCK_SIZE)
    )
    fallback_candidates = (
        numbered_accounts.select(
            "account_id", floor(col("place") / FALLBACK_BLOCK_SIZE).alias("block")
        )
        .join(underfilled_tags.withColumn("block", explode(blocks)), "block")
        .join(
            seeds.unionByName(scores.drop("score")), ["tag", "account_id"], "left_anti"
        )
    )
    return candidates.unionByName(
        fallback_candidates.withColumn("score", lit(0.0)).drop("block")
    )
