"""Tests for model quality on held-out labels and prediction validity on edge-case inputs."""

import pytest

from tests.compare import connect_duckdb
from tests.messy import generate_messy_rows
from tests.tables import at, rows_of
from traitmill.plans.models import (
    churn_scores,
    household_tag_inference,
    persuasion_scores,
    spend_forecast,
)
from traitmill.sources.store import Store

JUNE = at("2024-06-01")

CHURN_LABELS_SQL = """
    SELECT account_id, count(*) FILTER (date_trunc('month', occurred_at) = '2024-06-01') = 0
    FROM activity_log SEMI JOIN accounts USING (account_id) GROUP BY account_id
    HAVING bool_or(occurred_at >= '2024-04-02'
                   AND greatest(occurred_at, received_at) < '2024-06-01')
"""
SPEND_LABELS_SQL = """
    SELECT account_id,
           coalesce(sum(amount_cents) FILTER (date_trunc('month', ordered_at) = '2024-06-01'), 0)
    FROM (SELECT DISTINCT * FROM purchases WHERE status = 'paid')
    SEMI JOIN accounts USING (account_id)
    GROUP BY account_id HAVING min(ordered_at) < '2024-06-01'
"""
HOUSEHOLD_LABELS_SQL = """
    SELECT account_id, last(tag ORDER BY valid_from, grant_id) = 'household:kids'
    FROM accounts
    LEFT JOIN (FROM tag_grants WHERE tag IN ('household:kids', 'household:no_kids'))
        USING (account_id)
    GROUP BY account_id
"""

# Each case is (job, prediction column, prediction upper bound, label column, label SQL).
PREDICTION_CASES = [
    (churn_scores, "churn_probability", 1, "churned", CHURN_LABELS_SQL),
    (spend_forecast, "predicted_cents", 1e18, "actual_cents", SPEND_LABELS_SQL),
    (household_tag_inference, "kids_probability", 1, "stated", HOUSEHOLD_LABELS_SQL),
]


def area_under_roc(scores, labels) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


@pytest.fixture(params=["messy", "one account", "empty"])
def source(request, messy, empty, tables):
    if request.param == "one account":
        events = [{"account_id": 1, "occurred_at": "2024-05-31"}]
        purchases = [{"account_id": 1, "ordered_at": "2024-05-31", "amount_cents": -1}]
        return tables(accounts=[{}], activity_log=events, purchases=purchases)
    return messy if request.param == "messy" else empty


@pytest.mark.parametrize(
    "prediction", PREDICTION_CASES, ids=lambda case: case[0].__name__
)
def test_predictions_are_in_range_and_labels_match_sql(spark, source, prediction):
    job, prediction_col, upper_bound, label_col, labels_sql = prediction
    rows = job(spark, source).collect()
    expected = sorted(connect_duckdb(source).sql(labels_sql).fetchall())
    assert sorted((row.account_id, row[label_col]) for row in rows) == expected
    assert all(0 <= row[prediction_col] <= upper_bound for row in rows)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.62), ("sf0.1", 0.70)])
def test_churn_auc_meets_threshold_and_matches_evaluation(
    spark, sample, out, scale, least_area
):
    scores = churn_scores(spark, sample(scale), out).toPandas()
    auc = area_under_roc(scores.churn_probability, scores.churned)
    assert auc >= least_area
    assert scores.churn_probability.mean() == pytest.approx(
        scores.churned.mean(), abs=0.1
    )
    evaluation = Store(spark, f"{out}/month=2024-06-01").read("evaluation").first()
    assert evaluation.accounts == len(scores)
    assert evaluation.area_under_roc == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.62), ("sf0.1", 0.75)])
def test_household_auc_meets_threshold(spark, sample, scale, least_area):
    labeled = household_tag_inference(spark, sample(scale)).dropna().toPandas()
    assert area_under_roc(labeled.kids_probability, labeled.stated) >= least_area


def test_household_model_learns_from_rarest_of_many_categories(spark, tables):
    products = [{"category": f"c{i:03d}"} for i in [*range(602), *range(600)]]
    account_ids = range(1, 121)
    labels = ["household:kids", "household:no_kids"]
    source = tables(
        accounts=[{} for _ in account_ids],
        products=products,
        tag_grants=[{"account_id": i, "tag": labels[i % 2]} for i in account_ids],
        activity_log=[
            {"account_id": i, "product_id": 601 + i % 2} for i in account_ids
        ],
    )
    predictions = household_tag_inference(spark, source).toPandas()
    assert area_under_roc(predictions.kids_probability, predictions.stated) == 1


def test_persuasion_scores_predict_uplift_in_later_campaigns(spark, sample):
    connection = connect_duckdb(
        sample("sf0.1"), result=persuasion_scores(spark, sample("sf0.1"))
    )
    uplift_rows = connection.sql("""
        WITH trials AS (
            SELECT *, score > median(score) OVER () AS is_high, EXISTS (
                FROM purchases p WHERE p.account_id = s.account_id AND status = 'paid'
                AND ordered_at >= sent_at AND ordered_at < sent_at + INTERVAL 14 DAY)::INT AS bought
            FROM (FROM campaign_sends QUALIFY row_number() OVER (
                      PARTITION BY campaign, account_id ORDER BY sent_at, send_id) = 1) s
            JOIN result USING (account_id) WHERE sent_at >= '2024-05-01')
        SELECT avg(bought) FILTER (arm = 'contacted') - avg(bought) FILTER (arm = 'held_out'),
               avg(score)
        FROM trials GROUP BY ROLLUP (is_high) ORDER BY is_high NULLS LAST
    """).fetchall()
    (low, _), (high, _), (overall, mean_score) = uplift_rows
    assert high - low >= 0.04 and mean_score == pytest.approx(
        overall, abs=0.04
    ), uplift_rows


def test_every_account_gets_a_valid_persuasion_score(spark, source):
    scores = dict(rows_of(persuasion_scores(spark, source)))
    assert list(zip(scores)) == sorted(
        connect_duckdb(source).sql("SELECT #1 FROM accounts").fetchall()
    )
    assert all(-1 <= score <= 1 for score in scores.values())


def test_scored_month_does_not_leak_into_persuasion_scores(spark, messy, tables):
    def is_before_cutoff(row: dict) -> bool:
        timestamp_cols = ("sent_at", "ordered_at", "occurred_at", "received_at")
        return all(
            row[column] < at("2024-05-01") for column in timestamp_cols if column in row
        )

    history = tables(
        **{
            name: list(filter(is_before_cutoff, rows))
            for name, rows in generate_messy_rows(1).items()
        }
    )
    with_future, without_future = (
        dict(rows_of(persuasion_scores(spark, s))) for s in (messy, history)
    )
    assert with_future == pytest.approx(without_future, rel=1e-9)


def test_spend_forecast_approximates_total_and_identifies_top_spenders(spark, sample):
    buyers = spend_forecast(spark, sample("sf0.1")).toPandas()
    top_decile = buyers.nlargest(len(buyers) // 10, "predicted_cents")
    assert buyers.predicted_cents.sum() == pytest.approx(
        buyers.actual_cents.sum(), rel=0.35
    )
    assert top_decile.actual_cents.sum() >= 0.3 * buyers.actual_cents.sum()


@pytest.mark.parametrize(
    "prediction", PREDICTION_CASES[:2], ids=lambda case: case[0].__name__
)
def test_target_month_does_not_leak_into_predictions(spark, messy, tables, prediction):
    job, prediction_col, *_ = prediction
    rows = generate_messy_rows(seed=1)
    history = tables(
        accounts=rows["accounts"],
        purchases=[row for row in rows["purchases"] if row["ordered_at"] < JUNE],
        activity_log=[
            row
            for row in rows["activity_log"]
            if max(row["occurred_at"], row["received_at"]) < JUNE
        ],
    )
    with_future = dict(rows_of(job(spark, messy), "account_id", prediction_col))
    without_future = dict(rows_of(job(spark, history), "account_id", prediction_col))
    assert with_future == pytest.approx(without_future, rel=1e-9)


def test_account_label_does_not_leak_into_its_own_prediction(spark, tables):
    def predict_with_label(label: str) -> dict:
        rows = generate_messy_rows(seed=1)
        grant = {
            "grant_id": -1,
            "account_id": 3,
            "tag": label,
            "valid_from": "2030-01-01",
        }
        rows["tag_grants"].append(grant)
        result_df = household_tag_inference(spark, tables(**rows))
        return dict(rows_of(result_df, "account_id", "kids_probability"))

    with_kids = predict_with_label("household:kids")
    without_kids = predict_with_label("household:no_kids")
    assert with_kids[3] == pytest.approx(without_kids[3], rel=1e-9)
    assert with_kids != pytest.approx(without_kids, rel=1e-3)
