"""Tests for compact windows and passage deduplication."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_text,
    sample_rows,
    shingles_of,
    replace_words,
    words_of,
)
from tests.plans import assert_distributed
from tests.tables import rows_of
from traitmill.llm.compact_windows import find_wide_nodes
from traitmill.llm.corpus import read_documents
from traitmill.llm.jobs import texts_without_repeated_passages
from traitmill.llm.passage_match import PassageMatchConfig
from traitmill.llm.passages import dedup_passages
from traitmill.llm.words import RaggedArray, sizes_to_bounds, concat_ranges


def cartesian_tree(
    hashes: np.ndarray, left: int, right: int, min_width: int
) -> list[tuple]:
    if right - left + 1 < min_width:
        return []
    root = left + int(np.argmin(hashes[left : right + 1]))
    return [
        *cartesian_tree(hashes, left, root - 1, min_width),
        (left, root, right),
        *cartesian_tree(hashes, root + 1, right, min_width),
    ]


def repeated_words(rows: list[tuple]) -> tuple[set, set]:
    """Find by brute force the words in passages that duplicate an earlier document.

    Return two sets of (doc_id, word index): exact duplicates, and exact or near duplicates.
    """
    inverted_index = defaultdict(list)
    seen = set()
    exact_matches = set()
    near_matches = set()
    for doc_id, text in sorted(rows):
        shingles = list(map(hash, shingles_of(text, 5)))
        passages = [
            tuple(shingles[start : start + 46]) for start in range(len(shingles) - 45)
        ]
        for start, passage in enumerate(passages):
            shingle_set, positions = set(passage), [
                (doc_id, start + i) for i in range(50)
            ]
            candidates = (
                other
                for shingle in list(shingle_set)[:10]
                for other in inverted_index[shingle]
            )
            if passage in seen:
                exact_matches.update(positions)
            elif any(
                100 * len(shingle_set & other) >= 80 * len(shingle_set | other)
                for other in candidates
            ):
                near_matches.update(positions)
        for passage in set(passages) - seen:
            seen.add(passage)
            for shingle in (shingle_set := set(passage)):
                inverted_index[shingle].append(shingle_set)
    return exact_matches, exact_matches | near_matches


def removed_words(deduped_rows: list) -> set:
    return {
        (row.doc_id, word_index)
        for row in deduped_rows
        for passage in row.passages
        for word_index in range(passage.first_word, passage.end_word)
    }


@pytest.mark.parametrize("width, values", [(1, 5), (4, 3), (7, 2**32), (46, 2**32)])
def test_compact_windows_match_wide_cartesian_tree_nodes(width, values):
    sizes = np.array([0, 300, 3, 46, 0, 45, 500, 47, 0])
    bounds = sizes_to_bounds(sizes)
    hashes = (
        np.random.default_rng(width).integers(0, values, bounds[-1]).astype(np.uint64)
    )
    starts = concat_ranges(bounds[:-1], np.maximum(sizes - width + 1, 0))
    assert list(zip(*find_wide_nodes(RaggedArray(hashes, bounds), width, starts))) == [
        (text_index, *node)
        for text_index in range(len(sizes))
        for node in cartesian_tree(
            hashes, bounds[text_index], bounds[text_index + 1] - 1, width
        )
    ]


def test_removes_all_exact_duplicates_without_false_positives(spark, sample, written):
    rows = sample_rows(sample("sf0.001"), "documents", "doc_id", "text")
    deduped_rows = dedup_passages(read_documents(spark, sample("sf0.001"))).collect()
    assert_distributed(*written)
    removed, (exact_matches, all_matches) = removed_words(deduped_rows), repeated_words(
        rows
    )
    assert exact_matches < removed <= all_matches
    assert len(removed) > 0.95 * len(all_matches)

    texts = dict(rows)
    deduped_df = texts_without_repeated_passages(spark, sample("sf0.001"))
    for doc_id, n_removed, text in rows_of(
        deduped_df, "doc_id", "removed_words", "text"
    ):
        words = words_of(texts[doc_id])
        retained_words = [
            word for i, word in enumerate(words) if (doc_id, i) not in removed
        ]
        assert (words_of(text), n_removed) == (
            retained_words,
            len(words) - len(retained_words),
        )


def test_removes_near_duplicate_passages_and_preserves_surrounding_text(
    documents, as_if_large
):
    passage = make_text(1, 61)
    words = passage.split()
    duplicates = [
        passage.upper().replace("É", "é").replace("Ü", "ü"),
        replace_words(passage, 30),
        " ".join([*words[:30], "added", *words[30:]]),
        " ".join([*words[:30], *words[31:]]),
    ]
    non_duplicates = [" ".join(words[:44]), replace_words(passage, 15, 30, 45)]
    rows = [
        (
            doc_id,
            f"{make_text(100 + doc_id, 71)}\n{snippet} {make_text(200 + doc_id, 71)}",
        )
        for doc_id, snippet in enumerate([passage, *duplicates, *non_duplicates])
    ]
    deduped_df = dedup_passages(documents(rows))
    assert rows_of(deduped_df, "doc_id", "text", "shares_passage") == [
        (*rows[0], True),
        *[
            (n, f"{make_text(100 + n, 71)}\n{make_text(200 + n, 71)}", True)
            for n in range(1, 5)
        ],
        *[(*row, False) for row in rows[5:]],
    ]


def test_finds_duplicate_when_all_its_shingles_appear_in_earlier_documents(documents):
    words = [f"word{i}" for i in range(56)]
    distractors = [
        (start, " ".join(words[start : start + 5] * 12)) for start in range(52)
    ]
    duplicates = [
        (doc_id, f"own{doc_id} {' '.join(words)}") for doc_id in (100, 101, 102)
    ]
    deduped_df = dedup_passages(documents(distractors + duplicates)).filter(
        "shares_passage"
    )
    assert rows_of(deduped_df, "doc_id", "passages") == [
        (100, []),
        (101, [(1, 57, 100)]),
        (102, [(1, 57, 100)]),
    ]


def test_finds_near_duplicate_when_earlier_documents_share_its_shingles(
    documents, as_if_large
):
    words = [f"word{i}" for i in range(56)]
    distractors = [
        (start, " ".join(words[start : start + 5] * 12)) for start in range(52)
    ]
    duplicates = [(100, " ".join(words)), (101, replace_words(" ".join(words), 28))]
    deduped_df = dedup_passages(documents(distractors + duplicates)).filter(
        "shares_passage"
    )
    assert rows_of(deduped_df, "doc_id", "passages") == [
        (100, []),
        (101, [(0, 56, 100)]),
    ]


def test_finds_all_duplicates_among_templated_documents(documents):
    rng = random.Random(1)

    def fill_template(period: int) -> str:
        words = (f"w{period}_{i % period}" for i in range(60))
        return " ".join(
            word if i % 5 else rng.choice("abc") for i, word in enumerate(words)
        )

    rows = [(doc_id, fill_template(60 if doc_id % 3 else 20)) for doc_id in range(300)]
    removed = removed_words(dedup_passages(documents(rows)).collect())
    _, all_matches = repeated_words(rows)
    assert removed <= all_matches
    assert {doc_id for doc_id, _ in removed} == {doc_id for doc_id, _ in all_matches}


def test_preserves_edge_case_rows_and_removes_long_or_repetitive_duplicates(documents):
    repetitive = "la " * 5000
    extra_rows = [
        (10, EDGE_CASE_ROWS[4][1]),
        (11, make_text(8)),
        (12, repetitive),
        (13, f"so {repetitive}"),
    ]
    docs = documents([*EDGE_CASE_ROWS, *extra_rows])
    deduped_df = dedup_passages(docs)
    changed_df = deduped_df.filter("removed_words > 0")
    assert rows_of(changed_df, "doc_id", "text", "removed_words") == [
        (10, "", 30_000),
        (13, "so ", 5000),
    ]
    expected = rows_of(docs.filter("doc_id IS NULL OR doc_id NOT IN (10, 13)"))
    assert rows_of(deduped_df.filter("removed_words = 0"), *docs.columns) == expected
    assert dedup_passages(documents([])).count() == 0
    with pytest.raises(ValueError):
        PassageMatchConfig(n_hashes=2)


def test_finds_near_duplicate_when_its_shingles_also_appear_earlier_in_source(
    documents,
):
    words = [f"word{i}" for i in range(56)]
    scattered_shingles = [
        f"{' '.join(words[i : i + 5])} {make_text(i, 9)}" for i in range(52)
    ]
    rows = [
        (1, " ".join(scattered_shingles + words)),
        (2, replace_words(" ".join(words), 28)),
    ]
    deduped_df = dedup_passages(documents(rows))
    assert rows_of(deduped_df, "doc_id", "passages") == [(1, []), (2, [(0, 56, 1)])]


def test_min_hashes_are_not_shuffled_as_individual_rows(documents, work):
    rows = [
        (doc_id, " ".join(f"w{doc_id}_{i}" for i in range(2000)))
        for doc_id in range(100)
    ]
    rows.append((100, " ".join(rows[7][1].split()[500:560])))
    deduped_df = dedup_passages(documents(rows)).filter("shares_passage")
    assert rows_of(deduped_df, "doc_id", "passages") == [(7, []), (100, [(0, 60, 7)])]
    assert work.shuffled_rows() < 30 * len(rows)
