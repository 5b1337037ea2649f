"""Tests for exact and fuzzy line deduplication. The misspelled lines are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, levenshtein, lit

from tests.llm.texts import EDGE_CASE_ROWS, make_text, sample_rows, words_of
from tests.plans import assert_distributed, plan_of
from tests.tables import rows_of
from traitmill.llm import edit_join
from traitmill.llm.edit_join import EditTolerance, within_edits
from traitmill.llm.jobs import texts_without_repeated_lines
from traitmill.llm.line_dedup import dedup_lines
from traitmill.sources.tables import create_small_dataframe


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    return mismatch is None or any(
        is_within_edit_distance(
            left[mismatch + left_skip :], right[mismatch + right_skip :], max_edits - 1
        )
        for left_skip, right_skip in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_dedup(rows: list[tuple], tolerance: EditTolerance) -> list[tuple]:
    seen, long_lines, result = set(), set(), []
    for doc_id, text in sorted(rows):
        retained_lines, counts = [], Counter()
        for line in text.split("\n"):
            is_long = len(line) >= tolerance.min_length
            if line in seen:
                counts["equal"] += 1
            elif is_long and any(
                is_within_edit_distance(line, prev, tolerance.max_edits)
                for prev in long_lines
            ):
                counts["similar"] += 1
            else:
                retained_lines.append(line)
            if words_of(line):
                seen.add(line)
                long_lines.update([line] * is_long)
        result.append(
            (doc_id, counts.total(), counts["similar"], "\n".join(retained_lines))
        )
    return result


def add_typos(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def cleaned_rows(deduped_df) -> list[tuple]:
    return rows_of(deduped_df, "doc_id", "removed_lines", "similar_lines", "text")


def test_banded_edit_distance_matches_levenshtein(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab😀", k=i % 40)) for i in range(3000)]
    pairs = [(text, add_typos(text, rng.randint(0, 9), rng)) for text in texts]
    pairs = create_small_dataframe(
        spark, pairs, "one string, other string"
    ).repartition(4)
    for max_edits in (0, 1, 2, 5, 30):
        banded = within_edits(col("one"), col("other"), max_edits)
        assert (
            pairs.filter(
                ~banded.eqNullSafe(levenshtein("one", "other") <= max_edits)
            ).count()
            == 0
        )


def test_sample_dedup_matches_brute_force(spark, sample, written):
    rows = sample_rows(sample("sf0.001"), "documents", "doc_id", "text")
    deduped_df = texts_without_repeated_lines(spark, sample("sf0.001"))
    assert rows_of(deduped_df) == brute_force_dedup(rows, EditTolerance())
    assert_distributed(deduped_df, *written)
    plans = "".join(map(plan_of, [deduped_df, *written]))
    assert "Python" not in plans and "Arrow" not in plans


@pytest.mark.parametrize(
    "edits, crowd", [(2, edit_join.CROWD), (2, 3), (3, 10), (1, 1)]
)
def test_fuzzy_dedup_matches_brute_force(documents, as_if_large, edits, crowd):
    rng = random.Random(edits)
    tolerance = EditTolerance(edits, min_length=16)
    originals = [
        make_text(seed)[:size] for seed, size in enumerate([16, 17, 18, 31, 70])
    ] + ["ab" * 12]
    lines = [
        add_typos(rng.choice(originals), rng.randint(1, 6), rng) for _ in range(900)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id + 50 :: 100])) for doc_id in range(-50, 50)]
    expected = brute_force_dedup(rows, tolerance)
    assert sum(row[2] for row in expected) > 100
    assert cleaned_rows(dedup_lines(documents(rows), tolerance, crowd)) == expected


def test_variants_and_templates_avoid_all_pairs_comparison(documents, monkeypatch):
    pair_counts = []
    original_verified = edit_join._verified
    monkeypatch.setattr(
        edit_join,
        "_verified",
        lambda df, *args: pair_counts.append(df.count())
        or original_verified(df, *args),
    )
    rng, line = random.Random(1), make_text(1, 30)
    variants = [
        f"{line[:pos]}{digit}{line[pos + 1 :]}"
        for pos in range(150)
        for digit in range(10)
    ]
    templated = [f"{make_text(2, 30)} {rng.randbytes(10).hex()}" for _ in range(1500)]
    deduped_df = dedup_lines(documents(enumerate(variants + templated)), crowd=50)
    assert deduped_df.filter("text != ''").count() == 1501
    assert sum(pair_counts) < 5 * 3000


def test_lines_differing_by_counter_need_few_comparisons(documents, monkeypatch):
    pair_counts = []
    original_verified = edit_join._verified
    monkeypatch.setattr(
        edit_join,
        "_verified",
        lambda df, *args: pair_counts.append(df.distinct().count())
        or original_verified(df, *args),
    )
    rows = [
        (doc_id, f"Thank you, you are our visitor {doc_id:04d}!")
        for doc_id in range(4000)
    ]
    deduped_df = dedup_lines(documents(rows))
    assert rows_of(deduped_df.filter("text != ''"), "doc_id") == [(0,)]
    assert sum(pair_counts) < 10 * len(rows)


def test_preserves_edge_case_rows_and_extra_columns(documents):
    long_line = EDGE_CASE_ROWS[4][1]
    extra_rows = [
        (10, f"one\n \n{long_line[:-1]}!\n\n{make_text(8)}\n{make_text(8)}\n"),
        (11, "same id\nthis text"),
        (11, "same id\nthat text"),
    ]
    deduped_df = dedup_lines(
        documents([*EDGE_CASE_ROWS, *extra_rows]).withColumn(
            "removed_lines", lit("old")
        )
    )
    unchanged_df = deduped_df.filter("doc_id IS NULL OR doc_id NOT IN (10, 11)")
    assert rows_of(unchanged_df) == [
        (*row, 0, 0) for row in rows_of(documents(EDGE_CASE_ROWS))
    ]
    assert cleaned_rows(deduped_df.filter("doc_id = 10")) == [
        (10, 3, 1, f" \n\n{make_text(8)}\n")
    ]
    assert rows_of(deduped_df.filter("doc_id = 11"), "removed_lines") == [(0,), (1,)]
    assert dedup_lines(documents([])).count() == 0
    with pytest.raises(ValueError):
        EditTolerance(max_edits=3, min_length=10)
