"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_ROWS, make_text, replace_words
from tests.tables import rows_of
from traitmill.llm.corpus import SCHEMAS
from traitmill.llm.jobs import PACKING_TOKENIZER
from traitmill.llm.tokens import load_vocabulary
from traitmill.sources.scratch import materialize
from traitmill.sources.tables import create_small_dataframe

FOOTER = make_text(50, 10)
ITEM = make_text(51, 20)
ROWS = [
    (1, f"too short to count\n{FOOTER}"),
    (2, f"{make_text(2, 200)}\n{FOOTER}"),
    (3, f"{make_text(3)}\n{FOOTER}!"),
    (4, make_text(3)),
    (5, replace_words(make_text(2, 200), 100)),
    (6, f"{make_text(6)} {ITEM}"),
    (7, make_text(7, 2000)),
]


@pytest.fixture
def corpus(spark, documents, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        docs = documents(rows).withColumn("n_chars", length("text").cast("bigint"))
        docs = docs.withColumn("removed_lines", lit("theirs"))
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = create_small_dataframe(spark, [(1, ITEM)], SCHEMAS["benchmark"])
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_expected_document_and_preserves_schema(spark, corpus):
    source_dir = corpus(ROWS)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    expected_dtypes = docs.dtypes
    remaining_ids = set(dict(ROWS))
    for (name, stage), dropped_id in zip(corpus_pipeline.STAGES, [1, 4, 5, 6]):
        docs = materialize(stage(spark, docs, source_dir), name)
        remaining_ids.remove(dropped_id)
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    assert rows_of(docs.filter("doc_id = 3"), "text", "n_chars") == [
        (make_text(3), len(make_text(3)))
    ]


def test_pipeline_packs_retained_documents(spark, corpus):
    segments = (
        corpus_pipeline.run(spark, corpus(ROWS)).orderBy("doc_id", "start").collect()
    )
    encode = Tokenizer.from_str(load_vocabulary(PACKING_TOKENIZER)).encode
    texts = [ROWS[1][1], make_text(3), ROWS[6][1]]
    expected = [token for text in texts for token in [*encode(text).ids, 1]]
    assert (
        np.frombuffer(b"".join(segment.ids for segment in segments), "<u4").tolist()
        == expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_each_stage_handles_unfiltered_edge_cases(spark, corpus, rows):
    source_dir = corpus(rows)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    quality_df, *cleaned_dfs, packed_df = (
        stage(spark, docs, source_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert quality_df.count() == (5 if rows else 0)
    assert list(map(rows_of, cleaned_dfs)) == list(
        map(rows_of, [docs, docs.distinct(), docs])
    )
    assert packed_df.filter("start = 0").count() == len(rows)
