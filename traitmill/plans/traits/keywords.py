"""Extract each account's most distinctive search terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, log

from traitmill.functions.text import extract_terms
from traitmill.operators.groups import top_per_group, with_group_size
from traitmill.sources.facts import account_events
from traitmill.sources.scratch import materialize, settled
from traitmill.sources.tables import read_table

NUM_KEYWORDS = 5

# Round weights before ranking, so ties are broken by term instead of floating-point error.
WEIGHT_DECIMALS = 9


@settled
def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top five search terms by TF-IDF."""
    return extract_keywords(read_table(spark, data_dir, "activity_log"))


def extract_keywords(events: DataFrame, limit: int = NUM_KEYWORDS) -> DataFrame:
    """Rank terms by TF-IDF, treating all of an account's searches as one document."""
    term_frequencies = materialize(compute_term_frequencies(events), "term-uses")
    num_documents = term_frequencies.agg(count_distinct("account_id")).scalar()
    weighted = with_group_size(term_frequencies, ["term"], "users").withColumn(
        "weight", col("uses") * log(num_documents / col("users"))
    )
    order_by = [F.round("weight", WEIGHT_DECIMALS).desc(), "term"]
    top_terms = top_per_group(weighted, ["account_id"], order_by, limit)
    return top_terms.select("account_id", "place", "term", "uses", "weight")


def compute_term_frequencies(events: DataFrame) -> DataFrame:
    """Count the occurrences of each `term` in each account's searches."""
    searches = account_events(
        events.filter(col("event_type") == "search"), "search_text"
    )
    return (
        searches.select(
            "account_id", explode(extract_terms("search_text")).alias("term")
        )
        .groupBy("account_id", "term")
        .agg(count("*").alias("uses"))
    )
