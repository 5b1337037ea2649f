"""Find accounts that interact with similar sets of products."""

from pyspark.sql import DataFrame, SparkSession

from traitmill.operators.similar_sets import find_similar_sets
from traitmill.sources.scratch import settled
from traitmill.sources.tables import read_table

MIN_PRODUCTS = 5
NUM_NEIGHBOURS = 5


@settled
def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five neighbours per account with a product-set Jaccard similarity of at least 0.5.

    Accounts with fewer than five products are excluded. Returned similarities are exact, but a few
    qualifying pairs are missed, mostly near the threshold or in large groups of dissimilar accounts.
    """
    return find_nearest_neighbours(read_table(spark, data_dir, "activity_log"))


def find_nearest_neighbours(events: DataFrame) -> DataFrame:
    """Return one row per account and neighbour, with `shared` product count and `similarity`."""
    items = (
        events.select("account_id", "product_id")
        .dropna()
        .distinct()
        .toDF("owner", "item")
    )
    pairs = find_similar_sets(items, MIN_PRODUCTS, NUM_NEIGHBOURS)
    return pairs.toDF("account_id", "neighbour_id", "shared", "similarity")
