"""Mine cross-sell association rules between product categories."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, explode, size, sort_array

from traitmill.functions.aggregates import sorted_set
from traitmill.session import get_shuffle_partitions
from traitmill.sources.facts import with_category
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_tables, create_small_dataframe

# A frequent itemset needs at least MIN_BASKETS baskets and support >= 1 / MIN_SUPPORT_DIVISOR.
MIN_BASKETS = 3
MIN_SUPPORT_DIVISOR = 500
MIN_CONFIDENCE = 0.5


@settled
def cross_sell_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category combinations whose buyers are likely to also buy from another category."""
    return mine_association_rules(
        build_baskets(*read_tables(spark, data_dir, "purchases", "products"))
    )


def build_baskets(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Collect the distinct categories of each account's paid purchases into `items`."""
    paid = (
        purchases.filter(col("status") == "paid")
        .select("account_id", "product_id")
        .dropna()
    )
    categorized = with_category(paid.distinct(), products)
    return categorized.groupBy("account_id").agg(sorted_set("category").alias("items"))


def mine_association_rules(baskets: DataFrame) -> DataFrame:
    """Return one rule per frequent itemset and consequent that meets `MIN_CONFIDENCE`."""
    baskets = materialize(baskets.select("items"), "baskets")
    num_baskets = baskets.count()
    itemsets = materialize(
        _mine_frequent_itemsets(baskets, num_baskets), "frequent-sets"
    )
    item_counts = itemsets.filter(size("items") == 1).select(
        col("items")[0], "accounts"
    )
    confidence = col("accounts") / col("with_antecedent")
    return (
        itemsets.withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
        .join(itemsets.toDF("antecedent", "with_antecedent"), "antecedent")
        .filter(confidence >= MIN_CONFIDENCE)
        .join(item_counts.toDF("consequent", "with_consequent"), "consequent")
        .select(
            "antecedent",
            "consequent",
            "accounts",
            confidence.alias("confidence"),
            (confidence * num_baskets / col("with_consequent")).alias("lift"),
        )
    )


def _mine_frequent_itemsets(baskets: DataFrame, num_baskets: int) -> DataFrame:
    spark = baskets.sparkSession
    min_count = max(MIN_BASKETS, math.ceil(num_baskets / MIN_SUPPORT_DIVISOR))
    if num_baskets < min_count:
        return create_small_dataframe(spark, [], "items array<string>, accounts bigint")
    # Spark rounds minSupport up to a whole basket count, so subtracting 0.5 gives exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets,
        numPartitions=get_shuffle_partitions(spark),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        sort_array("items").alias("items"), col("freq").alias("accounts")
    )
