"""Tests for the shared operators, checked against brute-force results."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    nullif,
    sort_array,
    spark_partition_id,
    when,
)

from tests.plans import plan_of
from tests.tables import rows_of
from traitmill.operators import edit_distance as edit_module
from traitmill.operators import joins
from traitmill.operators.components import connected_components
from traitmill.operators.edit_distance import edit_distance_self_join
from traitmill.operators.grid import tiled_self_join
from traitmill.operators.groups import filter_small_groups
from traitmill.operators.hot_keys import is_hot_key, salt_bucket_count
from traitmill.operators.periods import merge_periods, build_value_periods
from traitmill.operators.ranges import join_narrowest_range
from traitmill.operators.running import (
    exact_median,
    reverse_running_min,
    add_row_numbers,
    running,
    running_sum,
)
from traitmill.operators.vectors import build_account_vectors, build_feature_index
from traitmill.sources.scratch import materialize
from traitmill.sources.tables import create_small_dataframe


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def skewed(spark):
    """Return a 30,000-row DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 30_000, numPartitions=8).withColumn("key", key)


def at_minute(minute: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=minute)


def test_only_high_frequency_keys_are_hot(skewed):
    assert rows_of(
        skewed.filter(is_hot_key(skewed, ["key"])).select("key").distinct()
    ) == [(0,)]
    assert skewed.filter(is_hot_key(skewed, ["id"])).isEmpty()


def test_uniform_distribution_has_no_hot_keys(spark):
    df = spark.range(120_000).select((col("id") % 12).alias("key"))
    assert (
        df.filter(is_hot_key(df, ["key"])).isEmpty()
        and salt_bucket_count(df, ["key"]) is None
    )


def test_salt_bucket_count_scales_with_key_frequency(skewed):
    for df in (skewed, skewed.withColumn("key", nullif("key", lit(0)))):
        counts_df = df.groupBy(salt_bucket_count(df, ["key"])).count()
        assert rows_of(counts_df) == [(1, 20_000), (2, 10_000)]
        assert df.filter(~is_hot_key(df, ["key"])).count() == 20_000


def test_hot_key_predicate_is_pushed_down(skewed):
    materialized_df = materialize(skewed, "skewed")
    assert "EqualTo(key,0)" in plan_of(
        materialized_df.filter(is_hot_key(materialized_df, ["key"])), "formatted"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_small_dataframe(
        spark, [(0, "a"), (0, "b"), (4, "c"), (None, "d")], "key int, value string"
    )
    assert rows_of(joins.salted_join(skewed, lookup_df, ["key"], how)) == rows_of(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, columns):
    lookup_df = spark.range(100_000).toDF("key").hint("merge")
    joined_df = joins.salted_join(skewed.select(*columns), lookup_df, ["key"])
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_lookup_join_broadcasts_only_small_tables(spark, skewed, request):
    lookup_df = materialize(spark.range(1000).toDF("key"), "keys")
    assert "Broadcast" in plan_of(joins.lookup_join(skewed, lookup_df, ["key"]))
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in plan_of(joins.lookup_join(skewed, lookup_df, ["key"]))


def test_filter_small_groups_keeps_complete_groups_within_limit(spark):
    rows = [(size, member) for size in (1, 3, 4, 9) for member in range(size)]
    filtered_df = filter_small_groups(
        create_small_dataframe(spark, rows, "key int, member int"), ["key"], "member", 3
    )
    assert rows_of(filtered_df) == rows[:4]


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_handles_long_chains_and_stars(
    spark, chance, edges_per_task
):
    nodes = chance.sample(range(-(2**40), 2**40), 260)
    chain = nodes[:200]
    star = nodes[200:257]
    pair = nodes[257:259]
    loop = nodes[259]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star],
        pair,
        pair,
        (loop, loop),
    ]
    labels_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint"), edges_per_task
    )
    actual = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(members for _, members in actual) == sorted(
        map(sorted, [chain, star, pair])
    )
    assert all(label in members for label, members in actual)


def edit_distance(first: str, second: str) -> int:
    prev_row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, start=1):
        curr_row = [i]
        for j, second_char in enumerate(second):
            curr_row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


@pytest.mark.parametrize("small", [edit_module.SMALL_BLOCK, 1])
@pytest.mark.parametrize("crowd", [edit_module.CROWD, 2])
def test_edit_distance_join_finds_exactly_the_pairs_within_two_edits(
    spark, chance, monkeypatch, crowd, small
):
    monkeypatch.setattr(edit_module, "CROWD", crowd)
    monkeypatch.setattr(edit_module, "SMALL_BLOCK", small)
    texts = set()
    for length in [*range(1, 16), 23, 40]:
        original = chance.choices("abcé\U0001f600", k=length)
        for _ in range(16):
            text = list(original)
            for _ in range(chance.randint(0, 2)):
                start = chance.randint(0, len(text))
                text[start : start + chance.randint(0, 1)] = chance.choice(
                    ["", "a", "x"]
                )
            texts.add("".join(text))
    sorted_texts = sorted(texts, key=lambda text: (len(text), text))
    distances = [
        (0, *pair, edit_distance(*pair)) for pair in combinations(sorted_texts, 2)
    ]
    df = create_small_dataframe(
        spark, [(0, text) for text in texts] + [(1, "a")], "block int, text string"
    )
    assert rows_of(edit_distance_self_join(df, ["block"], "text")) == sorted(
        pair for pair in distances if pair[-1] <= 2
    )


@pytest.mark.parametrize("salted", [False, True])
def test_only_small_blocks_are_compared_pairwise(spark, monkeypatch, request, salted):
    blocks = []
    original_neighbours = edit_module._neighbours

    def spy_neighbours(df, block, text):
        blocks.extend(rows_of(df.select(*block).dropna().distinct()))
        return original_neighbours(df, block, text)

    if salted:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(edit_module, "_neighbours", spy_neighbours)
    monkeypatch.setattr(edit_module, "SMALL_BLOCK", 3)
    texts = {
        1: ["", "ab", None],
        2: ["", "ab", None, "vwxyz"],
        None: ["a", "b", "c", "d"],
    }
    rows = [(block, text) for block in texts for text in texts[block]]
    pairs_df = edit_distance_self_join(
        create_small_dataframe(spark, rows, "block int, text string"), ["block"], "text"
    )
    assert rows_of(pairs_df) == [(1, "", "ab", 2), (2, "", "ab", 2)]
    assert blocks == [(1,)]


def test_edit_distance_join_works_without_blocking_keys(spark):
    df = create_small_dataframe(spark, [("ab",), ("abc",), ("vwxyz",)], "text string")
    assert rows_of(edit_distance_self_join(df, [], "text")) == [("ab", "abc", 1)]


def test_range_join_selects_narrowest_of_nested_and_overlapping_ranges(spark, chance):
    ranges = []
    for range_id in range(120):
        first = chance.choice(
            [0, 2**16, 2**24 - 9, 2**32 - 2**17]
        ) + chance.randrange(-9, 2**17)
        ranges.append(
            (range_id, first, first + 2 ** chance.randrange(30) - 2, f"r{range_id}")
        )
    boundary_values = {
        bound + offset
        for _, *bounds, _ in ranges
        for bound in bounds
        for offset in (-1, 0, 1)
    }
    numbers = {number for number in boundary_values if 0 <= number < 2**32}
    numbers |= {0, 2**32 - 1, *(chance.randrange(2**30) for _ in range(200))}
    expected = []
    for number in sorted(numbers):
        matching_ranges = [
            (last - first, range_id, name)
            for range_id, first, last, name in ranges
            if first <= number <= last
        ]
        expected += [(number, min(matching_ranges)[-1])] if matching_ranges else []
    actual_df = join_narrowest_range(
        create_small_dataframe(
            spark, [(number,) for number in [*numbers, None]], "number bigint"
        ),
        "number",
        create_small_dataframe(
            spark, ranges, "range_id bigint, first bigint, last bigint, name string"
        ),
        "name",
    )
    assert rows_of(actual_df) == expected


def test_running_aggregates_carry_across_chunks(spark, chance):
    randrange = chance.randrange
    rows = [(randrange(4), randrange(-30, 30), randrange(99)) for _ in range(200)]
    actual_df = running(
        create_small_dataframe(spark, rows, "key int, at int, value int"),
        keys=["key"],
        order=["at"],
        chunk=when(col("key") < 2, floor(col("at") / 7)),
        measures={"sum": running_sum("value"), "least": reverse_running_min("value")},
    )
    expected = []
    for key, row_time, value in rows:
        group = [row[1:] for row in rows if row[0] == key]
        prefix_sum = sum(x for time, x in group if time <= row_time)
        suffix_min = min(x for time, x in group if time >= row_time)
        expected.append(
            (key, row_time, value, prefix_sum, suffix_min, sum(x for _, x in group))
        )
    assert rows_of(
        actual_df, "key", "at", "value", "sum", "least", "sum_total"
    ) == sorted(expected)


def test_medians_are_exact(spark, chance):
    groups = {
        size: [chance.randint(-9, 9) ** 7 for _ in range(size)] for size in range(1, 30)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_small_dataframe(spark, rows, "key int, value bigint")
    assert rows_of(exact_median(df, ["key"], "value", hot=col("key") % 3 == 0)) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


def test_row_numbers_are_consecutive_across_range_partitions(skewed):
    ranked_df = add_row_numbers(skewed, ["key"], [-col("id")]).filter(col("key") == 0)
    assert rows_of(ranked_df, "place", "id") == list(
        enumerate(range(29_997, -1, -3), start=1)
    )


@pytest.mark.parametrize("hot", [False, True])
def test_merged_periods_cover_the_same_minutes(spark, chance, hot):
    rows = []
    for _ in range(300):
        start, length = chance.randrange(500), chance.choice(
            [1, 2, 3, 5] * 9 + [35, 70]
        )
        rows.append((chance.randrange(4), start, start + length))
    expected = []
    for key in range(4):
        covered = {
            minute
            for row_key, start, end in rows
            if row_key == key
            for minute in range(start, end)
        }
        for _, run in groupby(
            enumerate(sorted(covered)), lambda pair: pair[1] - pair[0]
        ):
            minutes = [minute for _, minute in run]
            period_count = sum(
                row_key == key and start in minutes for row_key, start, _ in rows
            )
            expected.append(
                (key, at_minute(minutes[0]), at_minute(minutes[-1] + 1), period_count)
            )
    periods_df = create_small_dataframe(
        spark,
        [(key, at_minute(start), at_minute(end), 1) for key, start, end in rows],
        "key int, valid_from timestamp_ntz, valid_to timestamp_ntz, parts int",
    )
    assert (
        rows_of(merge_periods(periods_df, ["key"], lit(hot), {"parts": F.sum}))
        == expected
    )


def test_unchanged_value_does_not_start_new_period(spark, chance):
    minutes = sorted(chance.sample(range(900), 250))
    rows = [
        (1, at_minute(minute), chance.choice(["a"] * 5 + ["b", None]))
        for minute in minutes
    ]
    changes = [next(run) for _, run in groupby(rows, lambda row: row[2])]
    ends = [time for _, time, _ in changes[1:]] + [None]
    updates_df = create_small_dataframe(
        spark, rows, "key int, at timestamp_ntz, value string"
    )
    assert rows_of(build_value_periods(updates_df, ["key"], "at", "value")) == [
        (key, start, end, value)
        for (key, start, value), end in zip(changes, ends)
        if value
    ]


def test_tiled_self_join_returns_each_pair_once(spark):
    assert rows_of(tiled_self_join(spark.range(30), "id")) == list(
        combinations(range(30), 2)
    )


def test_each_feature_has_a_unique_vector_index(spark):
    rows = [(1, "b", 1), (2, "b", 2), (2, "a", 3), (2, "c", 4), (2, "d", 5)]
    amounts_df = create_small_dataframe(
        spark, rows, "account_id int, name string, amount int"
    )
    vectors = build_account_vectors(
        amounts_df, col("amount"), *build_feature_index(amounts_df, "name")
    ).collect()
    assert {account: list(vector.toArray()) for account, vector in vectors} == {
        1: [0, 1, 0, 0],
        2: [3, 2, 4, 5],
    }
