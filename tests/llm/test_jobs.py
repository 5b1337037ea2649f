"""Tests that run the corpus jobs through the CLI."""

import pytest

from traitmill import cli
from traitmill.llm.corpus import SCHEMAS
from traitmill.llm.jobs import JOBS
from traitmill.sources.store import Store
from traitmill.sources.tables import create_small_dataframe, table_path


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    for table, schema in SCHEMAS.items():
        create_small_dataframe(spark, [], schema).write.parquet(
            table_path(data_dir, table)
        )
    return data_dir


@pytest.mark.parametrize("name", JOBS)
def test_job_commits_result_and_cleans_up_scratch_files(
    spark, empty_corpus, out, left_behind, monkeypatch, name
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main([name, "--data-dir", empty_corpus, "--out-dir", out], JOBS)
    assert Store(spark, out).commits == 1
    assert not left_behind()
