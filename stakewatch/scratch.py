"""Helpers to materialize and cache intermediate results so that they tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from stakewatch.settings import is_local, session_settings
from stakewatch.sinks.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Duplicate rows compress very well, and Spark splits scans by size. Capping rows per file preserves read parallelism.
_MAX_ROWS_PER_FILE = 500_000
# Without this, a materialized result's shuffle files stay on disk until JVM garbage collection runs.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame], DataFrame]


def new_shared_folder(spark: SparkSession, label: str) -> Folder:
    """An unused folder that every executor can reach, below ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return Folder(spark, root) / f"stakewatch-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Create a temporary shared folder and delete it on exit."""
    folder = new_shared_folder(spark, label)
    folder.create()
    try:
        yield folder
    finally:
        file_system, path = folder.resolve()
        file_system.delete(path, True)


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage by writing it to shared storage."""
    spark = rows.sparkSession
    path = (folder or new_shared_folder(spark, "rows")).path
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def intermediates(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a ``materialize`` function whose results are deleted on exit."""
    with scratch_folder(spark, label) as folder:
        yield lambda rows: materialize(rows, folder / uuid.uuid4().hex)


@contextmanager
def iterations(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a ``materialize`` function for loops. Each result is deleted once the next is written, or on exit."""
    with ExitStack() as cleanup_stack:

        def materialize_iteration(rows: DataFrame) -> DataFrame:
            with cleanup_stack.pop_all():
                return materialize(
                    rows,
                    cleanup_stack.enter_context(scratch_folder(spark, label)) / "rows",
                )

        yield materialize_iteration


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist it on exit. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
