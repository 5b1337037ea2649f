"""Intermediate results, kept in shared storage so that losing an executor loses nothing."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from traitmill.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The sessions and folders of what has been materialized in the innermost `releasing` block.
_scratch_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("written")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names for checkpoints.

    Only a session that runs on a single machine may fall back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="traitmill-"))
    return context.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{get_checkpoint_dir(spark)}/traitmill/{label}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Where a job writes: the given folder, or else a new one in scratch space."""
    return str(out_dir) if out_dir else make_scratch_path(spark, "output")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to scratch space and read them back.

    This cuts lineage like `checkpoint()`. It also gives the planner the rows' true size and
    lets each later reader prune columns.
    """
    spark = rows.sparkSession
    folder = make_scratch_path(spark, label)
    _scratch_paths.get([]).append((spark, folder))
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def releasing() -> Iterator[None]:
    """Remove what is materialized in a block, or in a decorated function, when that ends.

    Intermediates take space and can hold personal data. Nothing may read them afterwards.
    """
    token = _scratch_paths.set(written := [])
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for spark, folder in written:
            files.remove(spark, folder)


def settled(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function materialize its result, and remove the intermediates behind it."""

    @functools.wraps(compute)
    def compute_and_release(*arguments, **options) -> DataFrame:
        with releasing():
            result = materialize(
                compute(*arguments, **options), compute.__name__.strip("_")
            )
            kept = _scratch_paths.get().pop()
        _scratch_paths.get([]).append(kept)
        return result

    return compute_and_release


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    # Otherwise they would fill the executors' disks until the next garbage collection.
    before = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if before != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)
