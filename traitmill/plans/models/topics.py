"""Discover interest topics in account searches using latent Dirichlet allocation (LDA)."""

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    get,
    lit,
    log,
    pmod,
    xxhash64,
)

from traitmill.functions.aggregates import top_value_by
from traitmill.operators.vectors import build_account_vectors, build_feature_index
from traitmill.plans.traits.keywords import compute_term_frequencies
from traitmill.session import get_shuffle_partitions
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import open_store
from traitmill.sources.tables import read_table, create_small_dataframe

# Feature hashing includes every term while bounding the model size for any vocabulary. On a hash
# collision, the bucket is labelled with its most common term.
NUM_HASH_BUCKETS = 1 << 20

NUM_TOP_TERMS = 10
NUM_LABEL_TERMS = 3

# Each optimizer iteration samples as many accounts as the full dataset contains.
MAX_ITERATIONS = 15

TERMS_SCHEMA = "topic int, place int, term string, weight double"
TOPIC_MIX_SCHEMA = "account_id bigint, topic_mix array<double>"


@releasing()
def search_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topics: int = 12
) -> DataFrame:
    """Discover search topics and compute the topic distribution of each account with searches.

    Writes `topic_terms` (the top terms per topic) and `account_topics` (each account's shares in
    topic order, plus a candidate tag built from its dominant topic's top terms). Returns
    `account_topics`.
    """
    distributions, topic_terms = discover_topics(
        read_table(spark, data_dir, "activity_log"), topics
    )
    label_terms = [
        [term for term, _ in term_weights[:NUM_LABEL_TERMS]]
        for term_weights in topic_terms
    ]
    tags = lit([f"topic:{'_'.join(terms)}" for terms in label_terms])
    main_share = array_max("topic_mix")
    main_topic = (array_position("topic_mix", main_share) - 1).cast("int")
    account_topics = distributions.withColumns(
        {
            "main_topic": main_topic,
            "main_share": main_share,
            "candidate_tag": get(tags, main_topic),
        }
    )
    term_rows = [
        (topic, rank, term, weight)
        for topic, term_weights in enumerate(topic_terms)
        for rank, (term, weight) in enumerate(term_weights, start=1)
    ]
    store = open_store(spark, out_dir)
    store.replace(
        "topic_terms",
        create_small_dataframe(spark, term_rows, TERMS_SCHEMA).coalesce(1),
    )
    store.replace("account_topics", account_topics)
    store.commit()
    return store.read("account_topics")


def discover_topics(
    events: DataFrame, topics: int
) -> tuple[DataFrame, list[list[tuple]]]:
    """Fit LDA and return each searching account's `topic_mix` and each topic's weighted top terms.

    All of an account's searches form one document. Term frequencies are scaled sublinearly so
    that bots don't get a topic of their own.
    """
    spark = events.sparkSession
    hashed_terms = compute_term_frequencies(events).withColumn(
        "hash", pmod(xxhash64("term"), lit(NUM_HASH_BUCKETS))
    )
    term_freqs = materialize(hashed_terms, "term-uses")
    if term_freqs.isEmpty():
        return create_small_dataframe(spark, [], TOPIC_MIX_SCHEMA), [[]] * topics

    feature_index, num_features = build_feature_index(term_freqs, "hash")
    scaled_freqs = term_freqs.groupBy("account_id", "hash").agg(
        F.sum(1 + log("uses")).alias("amount")
    )
    documents = build_account_vectors(
        scaled_freqs, col("amount"), feature_index, num_features
    )
    documents = materialize(
        documents.repartition(get_shuffle_partitions(spark), "account_id"), "documents"
    )
    model = LDA(
        k=topics,
        maxIter=MAX_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
        optimizeDocConcentration=False,
        seed=1,
    ).fit(documents)
    topic_mix = vector_to_array(col("topicDistribution")).alias("topic_mix")
    return model.transform(documents).select("account_id", topic_mix), _get_top_terms(
        model, term_freqs, feature_index
    )


def _get_top_terms(
    model: LDAModel, term_freqs: DataFrame, feature_index: DataFrame
) -> list[list[tuple]]:
    """Return each topic's most distinctive terms with their weights.

    Terms are ranked by their contribution to the topic's KL divergence from the overall term
    distribution, which suppresses stop words.
    """
    counts = model.topicsMatrix().toArray().T
    weights = counts / counts.sum(axis=1, keepdims=True)
    kl_contributions = weights * np.log(weights / (counts.sum(axis=0) / counts.sum()))
    top_indices = np.argsort(-kl_contributions)[:, :NUM_TOP_TERMS]
    bucket_labels = (
        term_freqs.join(
            feature_index.filter(col("slot").isin(np.unique(top_indices).tolist())),
            "hash",
        )
        .groupBy("slot", "term")
        .count()
        .groupBy("slot")
        .agg(top_value_by("term", "count"))
    )
    term_by_index = dict(bucket_labels.collect())
    return [
        [(term_by_index[index], float(weights[topic, index])) for index in indices]
        for topic, indices in enumerate(top_indices)
    ]
