"""Tests for the document quality rules."""

import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.texts import EDGE_CASE_ROWS, make_text, words_of
from tests.plans import plan_of
from tests.tables import rows_of
from traitmill.llm.corpus import read_corpus
from traitmill.llm.jobs import document_quality
from traitmill.llm.quality import QualityRule, evaluate_quality, drop_low_quality
from traitmill.plain_sql import load_job_sql


def repeat_words(text: str) -> int:
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    return len({start + offset for start in repeated_starts for offset in range(3)})


def test_document_quality_matches_reference_sql(spark, sample, documents, tmp_path):
    documents(EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    for source_dir in (sample("sf0.01"), str(tmp_path)):
        connection = connect_duckdb(
            source_dir, documents=read_corpus(spark, source_dir, "documents")
        )
        expected = connection.sql(load_job_sql(document_quality))
        result = document_quality(spark, source_dir)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_repeated_trigram_word_count_matches_brute_force(documents):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "b", "c", "a b", "\n"], k=size))
        for size in range(60)
    ]
    actual = rows_of(
        evaluate_quality(documents(enumerate(texts))), "doc_id", "n_repeat_words"
    )
    assert actual == list(enumerate(map(repeat_words, texts)))


def test_each_violation_fails_only_the_matching_rule(documents):
    lines = [make_text(seed, 20) for seed in range(5)]
    failing_texts = {
        "too_short": make_text(1, 49),
        "repeated_words": f"{make_text(1, 30)} {make_text(1, 30)}",
        "word_length": f"{make_text(1)} {'x' * 900}",
        "symbols": f"{make_text(1)} #*$%&|<>#",
        "stop_words": make_text(1).replace("the", "teh"),
        "repeated_lines": "\n".join([make_text(1, 200), *["x" * 90] * 13]),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "… \n".join(lines),
    }
    evaluated_df = evaluate_quality(
        documents(enumerate([make_text(1, 50), *failing_texts.values()]))
    )
    assert [
        row[1:] for row in rows_of(evaluated_df, "doc_id", "kept", "failed_rules")
    ] == [
        (True, []),
        *[(False, [name]) for name in failing_texts],
    ]


def test_custom_rules_are_validated_and_applied(documents):
    docs = documents([(1, "a # b"), (2, "a b # #"), (3, None)])
    rules = [QualityRule("hashes", "n_symbols", per="n_words", most=1 / 3)]
    assert rows_of(drop_low_quality(docs, rules), "doc_id") == [(1,), (3,)]
    assert drop_low_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="n_smileys"):
        QualityRule("cheer", "n_smileys")


def test_filter_preserves_columns_and_passing_rows(documents):
    docs = documents(EDGE_CASE_ROWS)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df, "doc_id") == [(5,), (7,), (7,), (2**63 - 1,), (None,)]
    assert (
        evaluate_quality(documents([])).count()
        == drop_low_quality(documents([])).count()
        == 0
    )


def test_quality_plan_has_no_shuffle_or_python_udf(spark, sample):
    plan = plan_of(evaluate_quality(read_corpus(spark, sample("sf0.001"), "documents")))
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Generate")
    )
    assert plan.count("regexp_extract_all(coalesce") == 2
