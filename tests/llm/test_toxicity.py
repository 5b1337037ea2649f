"""Tests for the toxicity classifier. All insults and labels are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.texts import EDGE_CASE_ROWS, make_text, sample_rows
from tests.plans import plan_of
from tests.tables import rows_of
from traitmill.llm import toxicity
from traitmill.llm.corpus import read_corpus
from traitmill.llm.identities import IDENTITY_TERMS, generate_counterfactuals
from traitmill.llm.jobs import document_toxicity
from traitmill.llm.toxicity import TrainingConfig, fit, score_toxicity, train_toxicity
from traitmill.sources.tables import create_small_dataframe


@pytest.fixture
def labels(spark):
    return lambda rows: create_small_dataframe(
        spark, list(rows), "doc_id bigint, toxic int"
    )


def test_holdout_precision_and_recall(spark, sample):
    labels_by_doc = dict(sample_rows(sample("sf0.1"), "labels", "doc_id", "toxic"))
    scored = document_toxicity(spark, sample("sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    outcomes = [
        (row.predicted, labels_by_doc.get(row.doc_id)) for row in scored if row.held_out
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (0, 1), (1, 0)])
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.9
    )


def test_scores_ignore_holdout_labels_and_extra_columns(spark, sample, tmp_path):
    source_dir = sample("sf0.001")
    is_holdout = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_label = when(is_holdout, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_corpus(spark, source_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        read_corpus(spark, source_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = document_toxicity(spark, str(tmp_path))
    assert rows_of(result) == rows_of(document_toxicity(spark, source_dir))


def test_counterfactual_pairing_reduces_false_positives_and_keeps_high_recall():
    rng = random.Random(1)
    insults = [f"insult{letter}"[::-1] for letter in "abcdefghijklmnopqrst"]

    def make_toxic_text(seed: int, group: str) -> str:
        return (
            f"{make_text(seed, 8)} {group} {make_text(-seed, 3)} {rng.choice(insults)}"
        )

    def make_neutral_text(seed: int, group: str) -> str:
        return f"{make_text(seed, 8)} {group} {make_text(-seed, 4)}"

    # Simulate real-world bias: two identity groups appear almost exclusively in toxic examples.
    texts = [
        make_toxic_text(seed, rng.choice(["muslim", "gay"])) for seed in range(1, 200)
    ]
    texts += [
        make_neutral_text(seed, "gay" if seed % 50 == 0 else "christian")
        for seed in range(200, 800)
    ]
    is_toxic = np.arange(len(texts)) < 199
    neutral_texts = pa.array(
        make_neutral_text(seed, ["muslim", "Gay"][seed % 2])
        for seed in range(1000, 1100)
    )
    toxic_texts = pa.array(
        make_toxic_text(seed, ["hindu", "gay"][seed % 2]) for seed in range(2000, 2100)
    )

    baseline, debiased = (
        fit(pa.array(texts), is_toxic, TrainingConfig(pairing=weight))
        for weight in (0, 1)
    )
    assert (baseline.scores(neutral_texts) >= 0.7).mean() >= 0.5
    assert (debiased.scores(neutral_texts) >= 0.7).mean() <= 0.02
    assert (debiased.scores(toxic_texts) >= 0.7).mean() >= 0.95


def test_detects_short_toxic_passage_anywhere_in_long_text():
    toxic_texts = [
        f"{make_text(seed, 9)} you utter nincompoop" for seed in range(20, 40)
    ]
    neutral_texts = [make_text(seed, 12) for seed in range(40, 80)]
    model = fit(pa.array(toxic_texts + neutral_texts), np.arange(60) < 20)
    words = make_text(1, 200_500).split()
    toxic_passage = "You utter nincompoop! " * 3
    texts = [
        " ".join([*words[:i], toxic_passage, *words[i:]])
        for i in (0, 99_996, len(words))
    ]
    flagged = model.scores(pa.array([*texts, " ".join(words), ""])) >= 0.7
    assert flagged.tolist() == [True, True, True, False, False]


def test_counterfactuals_replace_all_identity_terms_and_keep_other_words():
    variants = list(
        generate_counterfactuals(
            "Muslims met Jews; a woman, too. Manly!", IDENTITY_TERMS, 3
        )
    )
    assert len(set(variants)) == 3
    for variant in variants:
        first, verb, second, article, third, rest = variant.split(" ", 5)
        assert (verb, article, rest) == ("met", "a", "too. manly!")
        assert (
            first not in ("muslims", second[:-1])
            and second != "jews;"
            and third != "woman,"
        )
    assert (
        list(generate_counterfactuals("Nobody in particular.", IDENTITY_TERMS, 3)) == []
    )


def test_training_sample_respects_row_and_byte_limits(documents, labels, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, is_toxic, _: (texts.to_pylist(), is_toxic.sum())
    )
    docs = documents((doc_id, f"{doc_id:010d}") for doc_id in range(100))
    labels_df = labels((doc_id, doc_id % 2) for doc_id in range(100))
    for config, rows_per_label in (
        (TrainingConfig(rows_per_label=7), 7),
        (TrainingConfig(bytes_per_label=35), 3),
    ):
        texts, n_toxic = train_toxicity(docs, labels_df, config)
        assert (len(set(texts)), n_toxic) == (2 * rows_per_label, rows_per_label)


def test_handles_edge_case_documents_and_labels(spark, sample, documents, labels):
    toxic_rows = [(i, f"{make_text(i, 9)} you utter nincompoop") for i in range(20, 40)]
    neutral_rows = [(i, make_text(i, 12)) for i in range(40, 80)]
    edge_case_labels = [
        (1, 0),
        (2, 0),
        (5, None),
        (6, 9),
        (7, 0),
        (7, 1),
        (None, 1),
        (999, 1),
    ]
    labels_df = labels([*edge_case_labels, *((n, int(n < 40)) for n in range(20, 80))])
    model = train_toxicity(
        documents([*EDGE_CASE_ROWS, *toxic_rows, *neutral_rows]), labels_df
    )

    toxic_suffix_row = (100, f"{make_text(1, 3000)} {'You utter nincompoop! ' * 3}")
    scores = score_toxicity(
        documents([*EDGE_CASE_ROWS, toxic_suffix_row]), model
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [100]
    assert dict(scores)[1] == dict(scores)[2] == min(score for _, score in scores)

    untrained_model = train_toxicity(documents([]), labels([]))
    assert {
        score
        for _, score in score_toxicity(
            documents(EDGE_CASE_ROWS), untrained_model
        ).collect()
    } == {0.5}
    assert score_toxicity(documents([]), model).count() == 0
    docs = read_corpus(spark, sample("sf0.001"), "documents")
    assert "Exchange" not in plan_of(score_toxicity(docs, model))
