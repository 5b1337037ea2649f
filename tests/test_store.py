"""Tests for publishing tables and materializing intermediate results."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.tables import rows_of, corrupt_file
from traitmill.sources import store as store_module
from traitmill.sources.scratch import (
    materialize,
    releasing,
    settled,
    get_checkpoint_dir,
)
from traitmill.sources.store import TOMBSTONE_COLUMN, Store
from traitmill.sources.tables import create_small_dataframe


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key int, value string")


def test_writes_are_not_visible_before_commit(spark, out, pairs):
    store = Store(spark, out)
    store.replace("first", pairs((1, "old")))
    store.commit(step=1)
    store.replace("first", pairs((1, "new")))
    store.replace("second", pairs((2, "new")))

    reader = Store(spark, out)
    assert rows_of(reader.read("first")) == [(1, "old")]
    with pytest.raises(LookupError):
        reader.read("second")

    store.commit(step=2)
    assert rows_of(reader.read("first")) == [(1, "old")]
    assert rows_of(Store(spark, out).read("first")) == [(1, "new")]
    assert Store(spark, out).notes == {"step": 2}


def test_conflicting_concurrent_commit_is_rejected(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert Store(spark, out).notes == {"by": "first"}


def test_upserts_keep_latest_row_and_are_compacted(spark, out, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_VERSIONS", 2)
    store = Store(spark, out)
    for step in range(1, 5):
        store.upsert("table", pairs((0, f"step {step}"), (step, "once")), ["key"])
        store.commit()
        assert len(store.locations("table")) <= 2
    assert rows_of(store.read("table")) == [
        (0, "step 4"),
        *[(key, "once") for key in range(1, 5)],
    ]


def test_read_prunes_versions_by_day(spark, out):
    store = Store(spark, out)
    days = [date(2024, month, 1) for month in (1, 2, 3)]
    for day in days:
        store.append(
            "log", create_small_dataframe(spark, [(day,)], "day date"), days=[day]
        )
        store.commit()
    for file in Path(store.locations("log")[1]).glob("part-*"):
        corrupt_file(file)
    assert rows_of(store.read("log", days[::2])) == [(day,) for day in days[::2]]
    assert rows_of(store.read("log", [date(2024, 2, 2)])) == []


def test_compaction_limits_version_count_without_rewriting_large_version(
    spark, out, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_VERSIONS", 3)
    store, expected = Store(spark, out), {}

    def upsert_batch(step: int, keys: range, deleted_key: int | None) -> None:
        rows = [
            (key, date(2024, 1, 1 + key % 28), step, key == deleted_key) for key in keys
        ]
        changes_df = create_small_dataframe(
            spark, rows, f"key int, day date, step int, {TOMBSTONE_COLUMN} boolean"
        )
        store.upsert(
            "table", changes_df.coalesce(1), ["key"], days={row[1] for row in rows}
        )
        store.commit()
        expected.update(dict.fromkeys(keys, step))
        expected.pop(deleted_key, None)

    upsert_batch(0, range(0, 500_000, 28), None)
    (large_version,) = store.locations("table")
    for step in range(1, 9):
        upsert_batch(step, range(step - 1, step + 2), step - 1 if step % 2 else None)
        assert (
            len(store.locations("table")) <= 3
            and store.locations("table")[0] == large_version
        )
    assert rows_of(Store(spark, out).read("table"), "key", "step") == sorted(
        expected.items()
    )
    assert Store(spark, out).commits == 9


def test_result_stays_readable_until_release_and_scratch_files_are_deleted(
    spark, pairs
):
    files = []

    @settled
    def duplicate_rows(fail: bool):
        df = materialize(pairs((1, "x")), "personal")
        files.extend(df.inputFiles())
        assert not fail
        return df.union(df)

    with pytest.raises(AssertionError):
        duplicate_rows(fail=True)
    with releasing():
        result_df = duplicate_rows(fail=False)
        assert result_df.count() == 2
        files.extend(result_df.inputFiles())
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    files = materialize(pairs((1, "x")), "label").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
