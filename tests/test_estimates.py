"""Tests that sketch-based estimates are within tolerance of the exact values."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.compare import connect_duckdb
from traitmill.functions.times import midnight
from traitmill.plans.reports import approx_active_accounts, approx_spend_percentiles
from traitmill.plans.tags import approx_tag_reach
from traitmill.plans.tags.reach import estimate_pairwise_reach, build_tag_sketches


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request, sample, messy, empty):
    return {"sample": sample("sf0.1"), "messy": messy, "empty": empty}[request.param]


def test_active_accounts(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT day, count(DISTINCT account_id) FILTER (seen = day),
               count(DISTINCT account_id) FILTER (seen > day - 7), count(DISTINCT account_id)
        FROM (SELECT DATE '2024-01-01' + range::INT AS day FROM range(182))
        LEFT JOIN (SELECT DISTINCT account_id, occurred_at::DATE AS seen FROM activity_log)
            ON seen BETWEEN day - 29 AND day
        GROUP BY day ORDER BY day
    """).fetchall()
    actual = sorted(approx_active_accounts(spark, source).collect())
    assert [row.day for row in actual] == [day for day, *_ in exact]
    for (_, *estimates), (_, *counts) in zip(actual, exact):
        assert estimates == [pytest.approx(count, rel=0.05) for count in counts]


def test_tag_reach(spark, source):
    exact = connect_duckdb(source).sql("""
        WITH holders AS (
            SELECT tag, list(DISTINCT account_id) AS ids FROM tag_grants
            WHERE valid_from <= '2024-07-01' AND coalesce(valid_to > '2024-07-01', true)
            GROUP BY tag)
        SELECT a.tag, b.tag, list_unique(a.ids || b.ids), len(list_intersect(a.ids, b.ids))
        FROM holders a JOIN holders b ON a.tag < b.tag ORDER BY ALL
    """).fetchall()
    actual = sorted(approx_tag_reach(spark, source).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for row, (*_, union_size, intersection_size) in zip(actual, exact):
        assert row[2:] == pytest.approx(
            (union_size, intersection_size), abs=0.05 * union_size
        )


def test_tag_reach_above_sketch_capacity(spark):
    day = date(2024, 1, 1)
    account_tags_df = (
        spark.range(600_000)
        .withColumn("tag", lit("a"))
        .union(spark.range(400_000, 900_000).withColumn("tag", lit("b")))
    )
    grants_df = account_tags_df.toDF("account_id", "tag").withColumns(
        {"valid_from": midnight(day), "valid_to": lit(None)}
    )
    sketches_df = build_tag_sketches(grants_df, day)
    assert estimate_pairwise_reach(sketches_df).first()[2:] == pytest.approx(
        (900_000, 200_000), abs=30_000
    )
    assert all(len(sketch) < 2**18 for _, sketch in sketches_df.collect())


def test_spend_percentiles(spark, source):
    spends = dict(connect_duckdb(source).sql("""
        SELECT coalesce(city, 'unknown'), list(spend ORDER BY spend)
        FROM accounts JOIN (
            SELECT account_id, sum(amount_cents) AS spend
            FROM (SELECT DISTINCT * FROM purchases WHERE status = 'paid') GROUP BY account_id
        ) USING (account_id) GROUP BY 1
    """).fetchall())
    actual = sorted(approx_spend_percentiles(spark, source).collect())
    assert [row[:2] for row in actual] == [
        (city, percentile)
        for city in sorted(spends)
        for percentile in (10, 25, 50, 75, 90, 99)
    ]
    for city, percentile, buyers, estimate in actual:
        min_rank = bisect_left(spends[city], estimate) + 1
        max_rank = bisect_right(spends[city], estimate)
        tolerance = 0.005 * buyers + 1
        assert buyers == len(spends[city]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * buyers / 100 <= max_rank + tolerance
