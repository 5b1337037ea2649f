"""Cluster accounts by the distribution of their activity across product categories."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from traitmill.operators.joins import lookup_join
from traitmill.operators.vectors import build_account_vectors, build_feature_index
from traitmill.sources.facts import count_by_category
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import open_store
from traitmill.sources.tables import read_tables

MIN_EVENTS = 10


@releasing()
def behaviour_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 8
) -> DataFrame:
    """Cluster accounts with at least ten product events into personas and summarize each cluster.

    Writes `personas` (cluster size and mean share per category) and `account_personas` (each
    account's cluster and squared distance to its centroid). Returns `account_personas`.
    """
    events, products = read_tables(spark, data_dir, "activity_log", "products")
    shares = materialize(compute_category_shares(events, products), "category-shares")
    assignments = cluster_accounts(shares, clusters)
    clustered_shares = shares.join(assignments, "account_id")
    store = open_store(spark, out_dir)
    store.replace("personas", describe_clusters(clustered_shares))
    store.replace(
        "account_personas",
        _compute_centroid_distances(clustered_shares, store.read("personas")),
    )
    store.commit()
    return store.read("account_personas")


def compute_category_shares(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's `share` of `events` per account with at least `MIN_EVENTS` events."""
    return (
        count_by_category(
            events.select("event_id", "account_id", "product_id"), products
        )
        .withColumn("events", F.sum("count").over(Window.partitionBy("account_id")))
        .filter(col("events") >= MIN_EVENTS)
        .withColumn("share", col("count") / col("events"))
        .drop("count")
    )


def cluster_accounts(shares: DataFrame, clusters: int) -> DataFrame:
    """Assign each `account_id` to a `cluster` using k-means on all category shares."""
    vectors = build_account_vectors(
        shares, col("share"), *build_feature_index(shares, "category")
    )
    vectors = materialize(vectors, "share-vectors")
    if vectors.isEmpty():
        return vectors.select("account_id", lit(0).alias("cluster"))
    # Spark's block solver fails if all vectors are equal.
    model = KMeans(k=clusters, solver="row", maxIter=50, tol=2e-3, seed=1).fit(vectors)
    return model.transform(vectors).select(
        "account_id", col("prediction").alias("cluster")
    )


def describe_clusters(clustered_shares: DataFrame) -> DataFrame:
    """Return the cluster size (`accounts`) and `mean_share` per cluster and active category."""
    # Each account's shares sum to 1, so the shares in a cluster sum to its size.
    cluster_size = F.round(F.sum("shares").over(Window.partitionBy("cluster"))).cast(
        "bigint"
    )
    return (
        clustered_shares.groupBy("cluster", "category")
        .agg(F.sum("share").alias("shares"))
        .withColumn("accounts", cluster_size)
        .withColumn("mean_share", col("shares") / col("accounts"))
        .select("cluster", "accounts", "category", "mean_share")
    )


def _compute_centroid_distances(
    clustered_shares: DataFrame, personas: DataFrame
) -> DataFrame:
    """Compute each account's squared distance to its cluster centroid.

    Shares are sparse, so start from the centroid's squared norm and adjust for non-zero shares.
    """
    mean, share = col("mean_share"), col("share")
    centroids = personas.withColumn(
        "from_zero", F.sum(mean**2).over(Window.partitionBy("cluster"))
    )
    squared_distance = F.max("from_zero") + F.sum((share - mean) ** 2 - mean**2)
    return (
        lookup_join(clustered_shares, centroids, ["cluster", "category"])
        .groupBy("account_id", "events", "cluster")
        .agg(greatest(squared_distance, lit(0.0)).alias("distance"))
    )
