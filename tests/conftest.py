import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.messy import generate_messy_rows
from tests.plans import SessionMetrics
from tests.tables import write_tables
from traitmill.operators import hot_keys
from traitmill.session import build_session
from traitmill.sources.store import Store

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", os.cpu_count(), settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return a function that maps a scale factor, such as "sf0.01", to its sample directory."""
    return lambda scale: f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_rows(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes rows, keyed by table name, to a new source directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths: lower the hot-key threshold and disable auto-broadcast."""
    monkeypatch.setattr(hot_keys, "fair_share", lambda total_rows, tasks: 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def written(monkeypatch):
    """Return a list that records every DataFrame written during the test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


@pytest.fixture
def work(spark):
    return SessionMetrics(spark)


@pytest.fixture
def left_behind(spark):
    """Return a function that lists the labels of scratch directories left over by this test."""
    scratch = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(scratch.glob("traitmill/*"))
    return lambda: {
        f.name.rpartition("-")[0] for f in set(scratch.glob("traitmill/*")) - before
    }


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a job and injects a failure just before or after a commit."""

    def run_with_failure(job, at_commit: int, committed: bool = False) -> None:
        original_commit = Store.commit
        commit_counter = count(1)

        def commit_or_fail(store, **metadata):
            should_fail = next(commit_counter) == at_commit
            if committed or not should_fail:
                original_commit(store, **metadata)
            if should_fail:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Store, "commit", commit_or_fail)
            job()

    return run_with_failure
