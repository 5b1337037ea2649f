"""Tests for benchmark contamination detection. All inline questions are synthetic."""

import random

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, make_text, sample_rows, replace_words
from tests.plans import assert_distributed
from tests.tables import rows_of
from traitmill.llm import decontamination
from traitmill.llm.corpus import SCHEMAS
from traitmill.llm.decontamination import (
    decontaminate,
    find_contamination,
    leaking_documents,
    leaks,
)
from traitmill.llm.jobs import benchmark_contamination
from traitmill.sources.tables import create_small_dataframe

TEMPLATE = (
    "{0} walks {2} {4} every morning while {1} walks {3} {4}. "
    "If {5} stops after the first {6} {7}, how much further does {8} walk?"
)


def make_question(
    first="Ann", second="Bob", short="3", long="5", unit="km", **later: str
) -> str:
    repeated_slots = {
        "first": first,
        "short": short,
        "unit": unit,
        "second": second,
    } | {name.removeprefix("then_"): value for name, value in later.items()}
    return TEMPLATE.format(first, second, short, long, unit, *repeated_slots.values())


@pytest.fixture
def benchmark(spark):
    return lambda *rows: create_small_dataframe(spark, rows, SCHEMAS["benchmark"])


def test_flags_exactly_the_contaminated_sample_documents(spark, sample, written):
    items = [text for (text,) in sample_rows(sample("sf0.01"), "benchmark", "text")]
    rows = sample_rows(sample("sf0.01"), "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in items)
    }
    partial_ids = {
        doc_id
        for doc_id, text in rows
        if any(i[:50] in text or i[-50:] in text for i in items)
    }
    actual = rows_of(
        benchmark_contamination(spark, sample("sf0.01")), "doc_id", "contaminated"
    )
    assert len(actual) == len(rows)
    assert (
        set()
        < verbatim_ids
        <= {doc_id for doc_id, contaminated in actual if contaminated}
        <= partial_ids
    )
    assert_distributed(*written)


@pytest.mark.parametrize("filter_bits", [decontamination.MOST_FILTER_BITS, 64])
def test_substituted_values_match_only_if_slots_are_consistent(
    documents, benchmark, as_if_large, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MOST_FILTER_BITS", filter_bits)
    cases = [
        (make_question(), True, 0),
        (make_question().upper().replace(" ", " \n"), True, 0),
        (make_question("Émile", "Zoe", "1,200.5", "twelve", "miles"), True, 10),
        (make_question(short="7").replace(" km", "km"), True, 2),
        (make_question("Bob", "Ann"), True, 4),
        (make_question("Eve", "Joe", "7", "9", "m", then_short="8"), False, 0),
        (make_question("Eve", "Joe", "7", "9", "m", then_unit="feet"), False, 0),
        (
            make_question(
                "Eve", "Joe", "7", "9", "m", then_first="Joe", then_second="Eve"
            ),
            False,
            0,
        ),
        (make_question("Eve", "Eve", "7", "9", "m"), False, 0),
        (make_question("nobody", "somebody", "few", "many", "paces"), False, 0),
    ]
    docs = documents(
        (n, f"{make_text(n)} “{case[0]}” {make_text(99 - n)}")
        for n, case in enumerate(cases)
    )
    result_df = find_contamination(docs, benchmark((42, make_question())))
    assert rows_of(result_df, "doc_id", "contaminated", "changed_slots", "item_id") == [
        (doc_id, contaminated, changed_slots, 42 if contaminated else None)
        for doc_id, (_, contaminated, changed_slots) in enumerate(cases)
    ]


def test_match_requires_minimum_overlap(documents, benchmark):
    long_item = make_text(1, 40)
    short_item = make_text(2, 8)
    numeric_item = " ".join(map(str, range(20)))
    texts = [
        replace_words(long_item, 10, 20, 30),
        make_text(1, 13),
        short_item,
        numeric_item,
        make_text(1, 12),
        "too short",
        " ".join(map(str, range(50, 90))),
    ]
    items_df = benchmark(
        (1, long_item), (2, short_item), (3, numeric_item), (4, "too short")
    )
    result_df = find_contamination(documents(enumerate(texts)), items_df)
    assert rows_of(result_df, "doc_id", "matched_words") == list(
        enumerate([37, 13, 8, 20, 0, 2, 0])
    )


def test_item_shorter_than_window_requires_full_match(documents, benchmark):
    items_df = benchmark(
        (1, "Who painted the ceiling?"), (2, "What is 12 divided by 4?")
    )
    snippets = [
        "who painted the ceiling",
        "What is 15 divided by 3?",
        "who painted the wall",
    ]
    docs = documents(
        (n, f"{make_text(n)} {text} {make_text(9 - n)}")
        for n, text in enumerate(snippets)
    )
    result_df = find_contamination(docs, items_df)
    assert rows_of(
        result_df, "doc_id", "item_id", "matched_words", "changed_slots"
    ) == [(0, 1, 4, 0), (1, 2, 6, 2), (2, None, 0, 0)]
    assert rows_of(decontaminate(docs, items_df), "doc_id") == [(2,)]


def test_prefers_verbatim_match_over_items_with_same_template(documents, benchmark):
    items_df = benchmark(
        *[(n, make_question(short=str(n), long="99")) for n in range(5)]
    )
    docs = documents(
        [
            (1, make_question(short="2", long="99")),
            (2, make_question(short="7", long="99")),
        ]
    )
    actual = rows_of(
        find_contamination(docs, items_df),
        "doc_id",
        "items",
        "item_id",
        "changed_slots",
    )
    assert actual == [(1, 5, 2, 0), (2, 5, 0, 2)]


def test_counts_all_items_sharing_a_hot_key_and_reports_best_match(
    documents, benchmark
):
    instruction = make_text(1, 20)
    templated_items = [(n, make_question(short=str(n), long="99")) for n in range(17)]
    prefixed_items = [(n, f"{instruction} {make_text(n, 15)}") for n in range(100, 120)]
    texts = [
        make_question("Eve", "Joe", "11", "98", "m"),
        instruction,
        prefixed_items[0][1],
    ]
    result_df = find_contamination(
        documents(enumerate(texts)), benchmark(*templated_items, *prefixed_items)
    )
    assert rows_of(result_df, "doc_id", "items", "item_id", "changed_slots") == [
        (0, 17, 11, 8),
        (1, 20, 100, 0),
        (2, 20, 100, 0),
    ]


def test_shared_instructions_do_not_cause_join_explosion(documents, benchmark, work):
    short_prefix = make_text(1, 10)
    long_prefix = make_text(2, 20)
    ids = range(1000, 3000)
    items = [
        (n, f"{short_prefix if n % 2 else long_prefix} {make_text(n, 15)}") for n in ids
    ]
    rows = [
        (n, f"{make_text(5000 + n, 5)} {short_prefix if n % 2 else long_prefix}")
        for n in ids
    ]
    matches = leaks(
        documents([*rows, (1, items[1][1]), (2, items[2][1])]), benchmark(*items)
    )
    matches = rows_of(matches, "doc_id", "matched_words", "item_id")
    assert [row[:2] for row in matches if row[0] in ids] == [(n, 20) for n in ids[::2]]
    assert {(1, 25, 1001), (2, 35, 1002)} <= set(matches)
    assert work.shuffled_rows() < len(ids) ** 2 / 10


def test_hot_key_threshold_does_not_change_results(documents, benchmark, as_if_large):
    rng = random.Random(1)

    def sample_phrases(count: int) -> str:
        values = {name: rng.choice("123") for name in ("short", "long", "then_short")}
        choices = [
            make_question(**values),
            *(make_text(seed, 8 + seed % 3) for seed in range(30)),
        ]
        return " but ".join(rng.sample(choices, count))

    templated_items = [
        (100 + n, make_question(short=str(n), long="99")) for n in range(4)
    ]
    items_df = benchmark(*[(n, sample_phrases(2)) for n in range(50)], *templated_items)
    docs = documents((n, sample_phrases(1 + n % 3)) for n in range(300))
    baseline_rows, hot_key_rows = (
        rows_of(leaks(docs, items_df, crowd=n, each_item=True)) for n in (100, 2)
    )
    contaminated_ids = {row[0] for row in baseline_rows}
    assert hot_key_rows == baseline_rows
    assert {
        doc_id for (doc_id,) in rows_of(leaking_documents(docs, items_df, crowd=2))
    } == contaminated_ids
    assert 30 < len(contaminated_ids) < 150


def test_handles_edge_case_documents_and_items(documents, benchmark):
    long_doc_suffix = EDGE_CASE_ROWS[4][1][-200:]
    duplicate_items = [(5, make_text(7)), (4, make_text(7))]
    items_df = benchmark(
        (None, long_doc_suffix), (2, None), (3, ""), *duplicate_items, (6, make_text(8))
    )
    docs = documents(EDGE_CASE_ROWS)
    result_df = find_contamination(docs, items_df)
    assert result_df.count() == len(EDGE_CASE_ROWS)
    assert rows_of(result_df.filter("contaminated"), "doc_id", "items", "item_id") == [
        (5, 1, None),
        (7, 1, 4),
        (7, 1, 4),
    ]
    expected_df = docs.filter("doc_id IS NULL OR doc_id NOT IN (5, 7)")
    assert rows_of(decontaminate(docs, items_df)) == rows_of(expected_df)
    assert decontaminate(docs, benchmark()).count() == len(EDGE_CASE_ROWS)
    assert find_contamination(documents([]), items_df).count() == 0
