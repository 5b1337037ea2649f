"""Tests that matching accounts to segments uses bounded memory per task."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.tables import rows_of
from traitmill import DEFAULT_AS_OF
from traitmill.operators import sizing
from traitmill.plans.segments.matching import (
    SOURCES,
    get_account_tags,
    match_segment_members,
)
from traitmill.sources.tables import read_tables


@pytest.mark.parametrize("size", [1500, 3000])
def test_partition_size_stays_bounded_as_account_count_grows(
    spark, tables, monkeypatch, size
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 2**19)
    source = tables(
        accounts=[{"account_id": account} for account in range(size)],
        tag_grants=[
            {"account_id": account, "tag": "hobby:yoga"} for account in range(size)
        ],
        segment_rules=[{"all_tags": ["hobby:yoga"]}],
    )
    accounts_df, grants_df, rules_df = read_tables(spark, source, *SOURCES)
    matched_df = match_segment_members(
        get_account_tags(accounts_df, grants_df, DEFAULT_AS_OF), rules_df
    )
    counts_df = (
        matched_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [count for (count,) in rows_of(counts_df, "count")]
    assert sum(partition_sizes) == size and max(partition_sizes) < 250
