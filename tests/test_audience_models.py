"""Tests for clustering, lookalike audiences, recommendations, similarity and topic models."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import connect_duckdb
from tests.tables import rows_of
from traitmill.operators import similar_sets
from traitmill.plans.models import (
    behaviour_clusters,
    lookalike_audience,
    product_affinity,
    search_topics,
    similar_accounts,
)
from traitmill.sources.store import Store

INTERACTIONS_SQL = """
    SELECT DISTINCT account_id, product_id, category
    FROM activity_log JOIN products USING (product_id)
    WHERE account_id IS NOT NULL AND greatest(occurred_at, received_at) < '2024-06-01'
"""


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request, sample, messy, empty):
    if request.param == "messy":
        request.getfixturevalue("as_if_large")
    return {"sample": sample("sf0.01"), "messy": messy, "empty": empty}[request.param]


def make_view_events(products_by_account: dict) -> list[dict]:
    return [
        {"account_id": account, "product_id": product}
        for account, products in products_by_account.items()
        for product in products
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_and_distances_are_exact(spark, sample, out, scale):
    counts = connect_duckdb(sample(scale)).sql("""
        SELECT account_id, category, count(DISTINCT event_id) AS events
        FROM activity_log JOIN products USING (product_id)
        WHERE account_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
    """).df().pivot(index="account_id", columns="category", values="events").fillna(0)
    counts = counts[counts.sum(axis=1) >= 10]
    shares = counts.div(counts.sum(axis=1), axis=0)

    actual = behaviour_clusters(spark, sample(scale), out).toPandas()
    actual = actual.set_index("account_id").sort_index()
    assert actual.events.to_dict() == counts.sum(axis=1).to_dict()
    centroids = shares.groupby(actual.cluster).mean()
    distances = ((shares.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert actual.distance.values == pytest.approx(
        distances[np.arange(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.95
    assert actual.distance.sum() <= 0.72 * ((shares - shares.mean()) ** 2).values.sum()
    for cluster, size, category, share in Store(spark, out).read("personas").collect():
        assert size == (actual.cluster == cluster).sum()
        assert share == pytest.approx(centroids.loc[cluster, category])


def test_clustering_requires_ten_categorised_events_per_account(spark, tables, empty):
    events = make_view_events(
        {1: [1] * 10, 2: [1] * 30, 3: [1, 2] * 5, 4: [2] * 9 + [3, 4]}
    )
    products = [{"category": "a"}, {"category": "b"}, {}]
    clusters_df = behaviour_clusters(
        spark, tables(activity_log=events, products=products)
    )
    assert rows_of(clusters_df.drop("cluster")) == [(1, 10, 0), (2, 30, 0), (3, 10, 0)]
    assert clusters_df.select("cluster").distinct().count() == 2
    assert behaviour_clusters(spark, empty).isEmpty()


@pytest.mark.parametrize("habits", [1, 3])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, tables, habits):
    events = make_view_events(
        {account: [1] * 9 + [2] * (1 + account % habits) for account in range(12)}
    )
    source = tables(
        activity_log=events, products=[{"category": "a"}, {"category": "b"}]
    )
    assert (
        behaviour_clusters(spark, source).select("cluster").distinct().count() == habits
    )


def test_lookalike_audience_has_lift_over_random_baseline(spark, sample):
    connection = connect_duckdb(
        sample("sf0.1"), result=lookalike_audience(spark, sample("sf0.1"))
    )
    tags = connection.sql("""
        WITH people AS (SELECT account_id FROM accounts WHERE created_at < '2024-04-01'),
        granted AS (
            SELECT tag, account_id, min(valid_from) < '2024-04-01' AS is_seed
            FROM tag_grants JOIN people USING (account_id) WHERE tag LIKE 'hobby:%' GROUP BY ALL)
        SELECT tag, (SELECT count(*) FROM people) - count_if(is_seed) AS candidates,
               count_if(NOT is_seed) AS takers, count(place) AS returned, max(place) AS last_place,
               count(place) FILTER (NOT is_seed) AS hits, count(place) FILTER (is_seed) AS seeds
        FROM granted FULL JOIN result USING (tag, account_id)
        GROUP BY tag HAVING count_if(is_seed) >= 20 OR returned > 0
    """).df()
    assert (
        list(tags.returned)
        == list(tags.last_place)
        == list(np.ceil(tags.candidates / 20))
    )
    assert tags.seeds.sum() == 0
    assert (
        tags.hits.sum() >= 1.8 * (tags.takers * tags.returned / tags.candidates).sum()
    )
    assert not connection.sql("""
        FROM result
        QUALIFY place <> row_number() OVER (PARTITION BY tag ORDER BY score DESC, account_id)
    """).fetchall()


def test_lookalike_audience_is_padded_with_lowest_account_ids(
    spark, tables, empty, as_if_large
):
    seeds = range(1, 41, 2)
    source = tables(
        accounts=[{}] * 101 + [{"account_id": 0, "created_at": "2024-04-01"}],
        tag_grants=[{"account_id": account, "tag": "hobby:chess"} for account in seeds]
        + [{"account_id": account, "tag": "hobby:rare"} for account in range(20)],
        products=[{"category": "games"}, {"category": "food"}],
        activity_log=make_view_events({account: [1] for account in [*seeds, 4, 99]})
        + make_view_events({account: [2] for account in range(50, 90)}),
    )
    audience = rows_of(lookalike_audience(spark, source), "tag", "place", "account_id")
    assert audience == [
        ("hobby:chess", *entry) for entry in enumerate([4, 99, 2, 6, 8], start=1)
    ]
    assert lookalike_audience(spark, empty).isEmpty()


def test_recommendations_match_top_scores_over_full_catalogue(spark, source):
    connection = connect_duckdb(source, result=product_affinity(spark, source))
    rows = connection.sql(f"""
        WITH seen AS ({INTERACTIONS_SQL}),
        votes AS (
            SELECT product_id, p.category, 1 + count(account_id) AS votes,
                   votes / sum(votes) OVER (PARTITION BY p.category) AS in_category,
                   votes / sum(votes) OVER () AS overall
            FROM products p LEFT JOIN seen USING (product_id) GROUP BY product_id, p.category),
        scores AS (
            SELECT a.account_id, product_id,
                   (coalesce(own, 0) * in_category + 15 * overall) / (engaged + 15) AS exact
            FROM (SELECT account_id, count(*) AS engaged FROM seen GROUP BY ALL) a
            CROSS JOIN votes v
            LEFT JOIN (SELECT account_id, category, count(*) AS own FROM seen GROUP BY ALL) t
                ON t.account_id = a.account_id AND t.category IS NOT DISTINCT FROM v.category),
        unseen AS (FROM scores ANTI JOIN seen USING (account_id, product_id))
        SELECT max(exact, 10), list(score ORDER BY place) FILTER (place IS NOT NULL),
               list(exact ORDER BY place) FILTER (place IS NOT NULL)
        FROM unseen FULL JOIN result USING (account_id, product_id) GROUP BY account_id
    """).fetchall()
    for top_scores, actual_scores, exact_scores in rows:
        assert actual_scores == pytest.approx(
            top_scores
        ) and exact_scores == pytest.approx(top_scores)


def test_recommendations_beat_bestseller_baseline_on_holdout_month(spark, sample):
    connection = connect_duckdb(
        sample("sf0.1"), result=product_affinity(spark, sample("sf0.1"))
    )
    [(hits, baseline)] = connection.sql(f"""
        WITH seen AS ({INTERACTIONS_SQL}),
        june AS (FROM activity_log WHERE date_trunc('month', occurred_at) = '2024-06-01'),
        bestsellers AS (
            SELECT account_id, unnest(max_by(product_id, (fans, -product_id), 10)) AS product_id
            FROM (SELECT DISTINCT account_id FROM seen)
            CROSS JOIN (SELECT product_id, count(*) AS fans FROM seen GROUP BY ALL)
            ANTI JOIN seen USING (account_id, product_id) GROUP BY account_id)
        SELECT (SELECT count(*) FROM result SEMI JOIN june USING (account_id, product_id)),
               (SELECT count(*) FROM bestsellers SEMI JOIN june USING (account_id, product_id))
    """).fetchall()
    assert hits >= 1.3 * baseline


def assert_neighbour_precision_and_recall(actual: list[tuple], source: str) -> None:
    sets = dict(connect_duckdb(source).sql("""
        SELECT account_id, list_distinct(list(product_id)) AS products FROM activity_log
        WHERE account_id IS NOT NULL GROUP BY account_id HAVING len(products) >= 5
    """).fetchall())
    sets = {account: set(products) for account, products in sets.items()}
    expected = {
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for left_id, left in sets.items()
        for right_id, right in sets.items()
        if left_id != right_id and 2 * len(left & right) >= len(left | right)
    }
    max_pairs = sum(
        min(count, 5) for count in Counter(row[0] for row in expected).values()
    )
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= math.floor(
        0.97 * max_pairs
    )
    assert all(count <= 5 for count in Counter(row[0] for row in actual).values())


def test_neighbours_match_brute_force(spark, source):
    assert_neighbour_precision_and_recall(
        rows_of(similar_accounts(spark, source)), source
    )


@pytest.mark.parametrize("splits", [similar_sets.MAX_SPLITS, 1])
def test_finds_neighbours_at_threshold_and_in_oversized_buckets(
    spark, tables, monkeypatch, splits
):
    monkeypatch.setattr(similar_sets, "MAX_SPLITS", splits)
    monkeypatch.setattr(similar_sets, "SETS_PER_PART", 50)
    rng = random.Random(3)
    sets = [[1, 2, 3, 4, 5, 6]] * 200
    sets += [
        [11, 12, 13, 14, 15, 16, *rng.sample(range(100, 999), 3)] for _ in range(200)
    ]
    for offset in [2] * 150 + [10, 150] * 5:
        products = rng.sample(range(10**9), 4 * offset)
        sets += [products[offset:], products[:-offset]]
    source = tables(activity_log=make_view_events(dict(enumerate(sets))))
    assert_neighbour_precision_and_recall(
        rows_of(similar_accounts(spark, source)), source
    )


def test_candidate_pairs_scale_near_linearly_with_accounts(spark, tables, monkeypatch):
    pair_counts = Counter()
    original_candidates = similar_sets._candidates

    def spy_candidates(queries_df, bucket_members_df):
        pair_counts[len(sets)] += queries_df.join(bucket_members_df, "bucket").count()
        return original_candidates(queries_df, bucket_members_df)

    monkeypatch.setattr(similar_sets, "_candidates", spy_candidates)
    rng, sets = random.Random(2), []
    for size in (1500, 3000, 6000):
        # Generate neighbour pairs. All draw from a few bestsellers, which skews the LSH buckets.
        while len(sets) < size:
            products = rng.sample(range(6), 4) + rng.sample(range(6, 2000), 10)
            sets += [products[:-2], products[:-4] + products[-2:]]
        source = tables(activity_log=make_view_events(dict(enumerate(sets))))
        actual = rows_of(similar_accounts(spark, source))
        assert (
            sum(left_id // 2 == right_id // 2 for left_id, right_id, *_ in actual)
            >= 0.97 * size
        )
    assert (
        pair_counts[3000] < 3 * pair_counts[1500]
        and pair_counts[6000] < 3 * pair_counts[3000]
    ), pair_counts


def test_each_set_is_shuffled_about_twice_per_band(spark, tables, as_if_large, work):
    sets = [
        range(10 * (account // 2), 10 * (account // 2) + 6) for account in range(400)
    ]
    source = tables(activity_log=make_view_events(dict(enumerate(sets))))
    actual = rows_of(similar_accounts(spark, source))
    assert actual == [(account, account ^ 1, 6, 1.0) for account in range(len(sets))]
    assert work.shuffled_rows() < 3 * similar_sets.BANDS * len(sets)


def test_similarity_is_exact_for_sets_split_across_rows(spark, tables, monkeypatch):
    monkeypatch.setattr(similar_sets, "ITEMS_PER_ROW", 4)
    source = tables(
        activity_log=make_view_events({1: range(30), 2: range(3, 40), 3: range(25, 60)})
    )
    assert rows_of(similar_accounts(spark, source)) == [
        (1, 2, 27, 27 / 40),
        (2, 1, 27, 27 / 40),
    ]


def test_clustering_handles_high_cardinality_categories(spark, tables):
    products = [
        {"category": f"c{number:05d}"} for number in [*range(10_008), *range(10_000)]
    ]
    products_by_account = {
        account: [10_001 + account % 7] * 10 for account in range(1, 141)
    }
    events = make_view_events(products_by_account | {0: range(1, 10_001)})
    actual = behaviour_clusters(
        spark, tables(activity_log=events, products=products)
    ).collect()
    assert len({row.cluster for row in actual}) == 8
    assert max(row.distance for row in actual) == pytest.approx(0)


def test_finds_rare_term_topics_in_large_vocabulary(spark, tables):
    # Synthetic searches: 50,100 terms shared by three bots, plus two themes of rarer terms.
    themes = [[f"{theme}{number}" for number in range(200)] for theme in ("ski", "tea")]
    texts = [" ".join(f"w{number}" for number in range(50_100))] * 3
    texts += [" ".join(themes[account % 2]) for account in range(3, 7)]
    events = [
        {"account_id": account, "event_type": "search", "search_text": text}
        for account, text in enumerate(texts)
    ]
    topics_df = search_topics(spark, tables(activity_log=events), topics=6)
    actual = topics_df.where("account_id >= 3").collect()
    assert all(themes[row.account_id % 2][0][:3] in row.candidate_tag for row in actual)


def test_accounts_with_similar_searches_share_a_topic(spark, tables, out):
    # Synthetic searches: each account samples its terms from one of three themes.
    rng = random.Random(4)
    themes = [
        [f"{theme}{number}" for number in range(12)] for theme in ("tea", "ski", "toy")
    ]
    events = [
        {"account_id": account, "event_type": "search", "search_text": " ".join(words)}
        for account in range(150)
        for words in (rng.sample(themes[account % 3], 3) for _ in range(4))
    ]
    themes_by_tag = defaultdict(set)
    for row in search_topics(
        spark, tables(activity_log=events), out, topics=4
    ).collect():
        themes_by_tag[row.candidate_tag].add(themes[row.account_id % 3][0][:3])
    assert all(
        actual == {tag.removeprefix("topic:")[:3]}
        for tag, actual in themes_by_tag.items()
    )
    assert Store(spark, out).read("topic_terms").count() == 4 * 10


def test_every_account_with_search_terms_has_valid_topic_distribution(spark, source):
    expected_accounts = connect_duckdb(source).sql(r"""
        SELECT DISTINCT account_id FROM activity_log
        WHERE account_id IS NOT NULL AND event_type = 'search'
          AND regexp_matches(search_text, '[\p{L}\p{Nd}]') ORDER BY 1
    """).fetchall()
    distributions = rows_of(search_topics(spark, source), "account_id", "topic_mix")
    assert [row[:1] for row in distributions] == expected_accounts
    assert all(
        min(weights) >= 0 and sum(weights) == pytest.approx(1)
        for _, weights in distributions
    )
