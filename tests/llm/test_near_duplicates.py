"""Tests for SuperMinHash signatures and near-duplicate document clustering."""

import random
from itertools import combinations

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
from traitmill.llm import near_duplicates
from traitmill.llm.jobs import near_duplicate_documents
from traitmill.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from traitmill.llm.superminhash import EMPTY, compute_signatures
from traitmill.llm.words import RaggedArray, sizes_to_bounds, rehash
from traitmill.sources.tables import create_small_dataframe


def brute_force_clusters(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {
        doc_id: set(shingles_of(text, max(min(shingle_size, len(words_of(text))), 1)))
        for doc_id, text in sorted(rows)
    }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([labels[left], labels[right]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def to_ragged(arrays: list[np.ndarray]) -> RaggedArray:
    return RaggedArray(np.concatenate(arrays), sizes_to_bounds(list(map(len, arrays))))


def make_near_duplicate_rows(count: int) -> list[tuple]:
    """Generate varied clusters of texts above and below the similarity threshold, with random ids."""
    rng, texts = random.Random(count), []
    for i in range(count):
        base = make_text(i % 3, 100)
        positions = rng.sample(range(100), i % 5)
        variant = replace_words(base, *positions, mark=f"m{i % 40}")
        texts.append(
            f"{variant} {make_text(100 + i % 50, rng.choice([0, 0, 5, 20, 60]))}"
        )
    return list(zip(rng.sample(range(-count, count), count), texts))


def test_early_termination_matches_full_permutation_signature():
    n_slots, rng = 24, np.random.default_rng(1)
    sets = [
        rng.integers(0, 2**63, size).astype(np.uint64) for size in (3, 0, 1, 40, 500, 0)
    ]
    expected = np.full((len(sets), n_slots), EMPTY)
    for signature, elements in zip(expected, sets):
        for hashes in np.array(
            [rehash(elements, rank) for rank in range(n_slots)]
        ).T.tolist():
            perm = list(range(n_slots))
            for rank, value in enumerate(hashes):
                swap_index = rank + ((value >> 32) * (n_slots - rank) >> 32)
                perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
                signature[perm[rank]] = min(
                    signature[perm[rank]], rank << 32 | value & 0xFFFFFFFF
                )
    assert (compute_signatures(to_ragged(sets), n_slots) == expected).all()


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    pools = np.random.default_rng(1).integers(0, 2**63, (1000, 40)).astype(np.uint64)
    left, right = (
        compute_signatures(to_ragged(list(subsets)), 64)
        for subsets in (pools[:, :30], pools[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def test_sample_clusters_match_brute_force(spark, sample, written):
    rows = sample_rows(sample("sf0.01"), "documents", "doc_id", "text")
    assert rows_of(
        near_duplicate_documents(spark, sample("sf0.01"))
    ) == brute_force_clusters(rows, 4)
    assert_distributed(*written)


@pytest.mark.parametrize("block_weight", [near_duplicates.BLOCK_WEIGHT, 1000])
def test_skewed_buckets_do_not_lose_matches(documents, as_if_large, block_weight):
    rows = make_near_duplicate_rows(300)
    clusters_df = near_duplicate_groups(documents(rows), block_weight=block_weight)
    assert rows_of(clusters_df) == brute_force_clusters(rows, 5)


def test_large_cluster_avoids_all_pairs_comparison(documents, monkeypatch):
    candidate_counts = []
    original_verified = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda df, *args: candidate_counts.append(df.count())
        or original_verified(df, *args),
    )
    base = make_text(1, 100)
    similar_texts = [f"{base} end{i}" for i in range(1500)]
    dissimilar_texts = [f"{base} {make_text(seed, 20)}" for seed in range(2, 1502)]
    docs = documents(enumerate([base] * 1500 + similar_texts + dissimilar_texts))
    clusters_df = near_duplicate_groups(
        docs, Similarity(percent=85), block_weight=30_000
    )
    assert clusters_df.filter("kept").count() == 1501
    assert sum(candidate_counts) < 15 * 3000


def test_threshold_is_inclusive_and_clustering_is_transitive(documents):
    words = make_text(1, 200).split()
    rows = [(size, " ".join(words[: size + 4])) for size in (64, 80, 100, 126)]
    rows += [(1, "Two  WORDS"), (2, "two\nwords"), (3, "É"), (4, "é")]
    clusters_df = near_duplicate_groups(documents(rows))
    assert rows_of(clusters_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (64, 64),
        (80, 64),
        (100, 64),
        (126, 126),
    ]


def test_edge_case_rows_produce_no_false_matches(documents):
    extra_rows = [
        (10, None),
        (11, ""),
        (12, make_text(8)),
        (13, EDGE_CASE_ROWS[4][1] + " more"),
    ]
    docs = documents([*EDGE_CASE_ROWS, *extra_rows])
    clusters_df = near_duplicate_groups(docs)
    assert clusters_df.count() == docs.count()
    assert rows_of(clusters_df.filter("NOT kept"), "doc_id", "component_id") == [
        (13, 5)
    ]
    expected_df = docs.filter("NOT doc_id <=> 13").distinct()
    assert rows_of(drop_near_duplicates(docs)) == rows_of(expected_df)
    assert near_duplicate_groups(documents([])).count() == 0


def test_redelivered_document_is_deduplicated(spark):
    text, other_text = make_text(1), make_text(2)
    rows = [
        ("b", 1, text),
        ("a", 1, text),
        ("a", 1, text),
        ("c", 1, other_text),
        *[("a", 2, text)] * 2,
    ]
    docs = create_small_dataframe(spark, rows, "source string, doc_id int, text string")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert rows_of(deduped_df) == [("a", 1, text), ("c", 1, other_text)]
