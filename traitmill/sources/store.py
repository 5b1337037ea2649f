"""Versioned table store for job output, with atomic multi-table commits.

    <folder>/<table>/version=00000003-1f2e3d4c/...   immutable data files written by Spark
    <folder>/_commits/00000003.json                  manifest of the versions in each table

Each write adds a version directory, which is invisible to readers until a commit file lists it.
A failed run leaves the last commit readable, and a rerun resumes from it. Nothing is deleted.
A store supports a single writer at a time, which may write each table at most once per commit.

Tables with a `day` column can be written and read by `days`, so that reads skip versions outside
the requested dates.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from traitmill.functions.times import in_dates
from traitmill.session import get_shuffle_partitions
from traitmill.sources import files
from traitmill.sources.scratch import resolve_output_dir

log = logging.getLogger(__name__)

# When a table exceeds this many versions, the newest and smallest are compacted into one.
MAX_VERSIONS = 16

# Upserting a row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_removed"

# The dates covered by a set of rows, or None if unknown.
Days = Collection[date] | None


class Store:
    """A directory's tables as of its latest commit, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.commits = self._count_commits()
        manifest = {"tables": {}, "notes": {}}
        if self.commits:
            manifest = json.loads(
                files.read_text(spark, self._commit_file(self.commits))
            )
        self.notes: dict = manifest["notes"]
        self.written: list[str] = []
        self._tables: dict = manifest["tables"]

    def has(self, table: str) -> bool:
        return table in self._tables

    def locations(self, table: str) -> list[str]:
        """Return the table's data directories, for tools that read the files directly."""
        return [
            self._location(table, version)
            for version in self._tables[table]["versions"]
        ]

    def read(
        self, table: str, days: Days = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered to the given `days` and the keys in `matching`.

        `matching` holds key columns and is semi-joined directly against the file scan, so the
        table is not shuffled if Spark knows `matching` is small enough to broadcast.
        """
        if not self.has(table):
            raise LookupError(f"no table {table!r} has been published in {self.folder}")
        versions = {
            version: (min_day, max_day)
            for version, (min_day, max_day) in self._tables[table]["versions"].items()
            if days is None or any(min_day <= str(day) <= max_day for day in days)
        }
        df = self._current(table, versions, days, matching)
        return (
            df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else df
        )

    def unseen(
        self, table: str, df: DataFrame, key: str, days: Days = None
    ) -> DataFrame:
        """Return rows whose key is not yet in the table. If set, `days` must cover all of `df`."""
        if not self.has(table):
            return df
        existing_df = self.read(table, days, matching=df.select(key))
        if days is None:
            # IDs are mostly increasing, so a range filter lets the scan skip most stored data.
            existing_df = existing_df.filter(
                col(key).between(*df.agg(F.min(key), F.max(key)).first())
            )
        return df.join(existing_df, key, "left_anti")

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        days: Days = None,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        """Overwrite the table's contents with `df`."""
        version = self._new_version()
        writer = (
            df.write.format(file_format).options(**options).partitionBy(*partition_by)
        )
        self.written.append(self._location(table, version))
        writer.save(self._location(table, version))
        days = [date.min, date.max] if days is None else days or [date.max]
        self._tables[table] = {
            "versions": {version: [str(min(days)), str(max(days))]},
            "schema": df.schema.jsonValue(),
            "format": file_format,
            "options": options,
            "keys": [],
        }

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        days: Days = None,
    ) -> None:
        """Append rows that do not replace any existing rows."""
        self.upsert(table, df, [], partition_by, days)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        days: Days = None,
    ) -> None:
        """Upsert rows by `keys`. Keys must be unique in `df`, and a key's day must not change."""
        previous_metadata = self._tables.get(table, {"versions": {}, "keys": []})

        def append_version(versions: dict, df: DataFrame, days: Days) -> dict:
            self.replace(table, df, partition_by, days)
            versions = versions | self._tables[table]["versions"]
            self._tables[table].update(
                versions=versions, keys=list(keys or previous_metadata["keys"])
            )
            return versions

        versions = append_version(previous_metadata["versions"], df, days)
        if len(versions) > MAX_VERSIONS:
            versions_to_keep, versions_to_compact = self._split_by_size(table, versions)
            compacted_df = self._current(table, versions_to_compact)
            sort_cols = [
                *partition_by,
                *["day"] * (days is not None),
                *(keys or df.columns[:1]),
            ]
            day_bounds = {
                date.fromisoformat(day)
                for day_range in versions_to_compact.values()
                for day in day_range
            }
            compacted_df = compacted_df.repartitionByRange(
                *sort_cols
            ).sortWithinPartitions(sort_cols)
            append_version(
                versions_to_keep,
                compacted_df,
                None if days is None else day_bounds - {date.max},
            )

    def merge(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union `changes` with the matching stored rows, apply `combine` and upsert the result.

        Rows are matched on the first key column. `changes` may have a subset of the table's
        columns.
        """
        if self.has(table):
            existing_df = self.read(table, matching=changes.select(keys[0]).distinct())
            changes = existing_df.unionByName(changes, allowMissingColumns=True)
        self.upsert(table, combine(changes), keys)

    def attach(self, name: str, save: Callable[[str], None]) -> None:
        """Call `save` to write a non-table artifact, such as a model, to a new directory."""
        relative_path = f"{name}/version={self._new_version()}"
        save(f"{self.folder}/{relative_path}")
        self.notes[name] = relative_path

    def attached(self, name: str) -> str:
        """Return the directory of the latest artifact attached under `name`."""
        return f"{self.folder}/{self.notes[name]}"

    def commit(self, **notes) -> None:
        """Commit all pending writes, together with the job progress metadata in `notes`."""
        self.notes.update(notes)
        manifest = {
            "number": self.commits + 1,
            "tables": self._tables,
            "notes": self.notes,
        }
        manifest_json = json.dumps(manifest, indent=1)
        files.create_text_atomically(
            self.spark, self._commit_file(self.commits + 1), manifest_json
        )
        self.commits += 1
        log.info(
            "commit %d in %s: %s", self.commits, self.folder, ", ".join(self._tables)
        )

    def _current(
        self,
        table: str,
        versions: dict,
        days: Days = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key across the given versions, including tombstones."""
        metadata = self._tables[table]
        schema = StructType.fromJson(metadata["schema"])
        columns = schema.fieldNames()
        df = self.spark.read.load(
            [self._location(table, version) for version in versions],
            metadata["format"],
            schema.add("version", "string"),
            basePath=f"{self.folder}/{table}",
            **metadata["options"],
        )
        if days is not None:
            df = df.filter(in_dates("day", days))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if not metadata["keys"] or len(versions) < 2:
            return df.select(*columns)
        needs_dedup = _is_in_multiple_ranges(versions.values())
        version_rank = row_number().over(
            Window.partitionBy(*metadata["keys"]).orderBy(desc("version"))
        )
        latest_df = (
            df.filter(needs_dedup)
            .withColumn("_place", version_rank)
            .filter("_place = 1")
        )
        return latest_df.select(*columns).union(
            df.filter(~needs_dedup).select(*columns)
        )

    def _split_by_size(self, table: str, versions: dict) -> tuple[dict, dict]:
        """Split versions into older ones to keep and newer ones (at least two) to compact.

        Starting from the oldest, versions are kept while larger than all newer ones combined.
        """
        sizes = [
            files.get_total_bytes(self.spark, self._location(table, name))
            for name in versions
        ]
        split_candidates = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        split_index = min(next(split_candidates, len(sizes)), len(sizes) - 2)
        entries = list(versions.items())
        return dict(entries[:split_index]), dict(entries[split_index:])

    def _count_commits(self) -> int:
        """Find the latest commit number by exponential search, avoiding a directory listing.

        This relies on commit numbers being contiguous.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._commit_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _commit_file(self, number: int) -> str:
        return f"{self.folder}/_commits/{number:08d}.json"

    def _location(self, table: str, version: str) -> str:
        return f"{self.folder}/{table}/version={version}"

    def _new_version(self) -> str:
        # The random suffix avoids collisions with uncommitted files left by a failed run.
        return f"{self.commits + 1:08d}-{uuid.uuid4().hex[:8]}"


def _is_in_multiple_ranges(day_ranges: Collection[Sequence[str]]) -> Column:
    """Check whether a row's day is in more than one range. Only such rows can be superseded."""
    starts, ends = zip(*sorted(map(tuple, day_ranges)), strict=True)
    if starts[0] == str(date.min):
        return lit(True)
    overlap_predicates = [
        f"day BETWEEN DATE '{start}' AND DATE '{min(end, max_previous_end)}'"
        for start, end, max_previous_end in zip(
            starts[1:], ends[1:], accumulate(ends, max), strict=False
        )
        if start <= max_previous_end
    ]
    return expr(" OR ".join(overlap_predicates) or "false")


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct `day` values. Their low cardinality makes them safe to collect."""
    return sorted(day for (day,) in df.select("day").distinct().collect())


def open_store(spark: SparkSession, out_dir: str | None, *subfolders: str) -> Store:
    """Open the store at `out_dir`, or a new one in scratch storage if `out_dir` is not set."""
    return Store(spark, "/".join([resolve_output_dir(spark, out_dir), *subfolders]))


def publish(df: DataFrame, out_dir: str | None, table: str) -> DataFrame:
    """Overwrite and commit a single table, then return the published rows."""
    store = open_store(df.sparkSession, out_dir)
    store.replace(table, df)
    store.commit()
    return store.read(table)


def repartition_for_write(
    df: DataFrame, partition_col: str, *range_cols: str
) -> DataFrame:
    """Repartition by range so small partitions get one file and large ones get multiple writers."""
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), partition_col, *range_cols
    )
