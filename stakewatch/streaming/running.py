"""Helpers for starting streaming queries and awaiting their termination."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stakewatch.scratch import cached
from stakewatch.settings import (
    SHUFFLE_PARTITIONS_KEY,
    session_settings,
    shuffle_partitions,
)
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import UpsertTable
from stakewatch.streaming.monitoring import ProgressLog

# How far out of order ``record_ts`` may be across micro-batches, for jobs that evict old rows.
DEFAULT_WATERMARK_DELAY = timedelta(minutes=10)

# Applied to each query unless already set on the session.
_QUERY_DEFAULTS = {
    # State grows with the number of members, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# These determine which late events an aggregation drops, so the jobs that capture late events depend on them.
_QUERY_SETTINGS = {
    # Merge a high-volume member's events into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
}
# Changelog checkpointing is faster, but relies on background snapshots. An availableNow query may terminate
# before a snapshot is taken, and each restart would then replay a longer changelog.
_LONG_RUNNING_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}
_SETTINGS_LOCK = Lock()
_REPORT_SECONDS = 30
# Matches the micro-batch directories of an append table or a series of append tables.
_BATCH_OUTPUT_GLOB = "{batch_id=[0-9]*,*/batch_id=[0-9]*,*/*/batch_id=[0-9]*}"


class MissingCheckpointError(RuntimeError):
    """Raised when a job has output from earlier runs but its checkpoint is missing."""


def get_checkpoint_folder(job_folder: Folder) -> Folder:
    """Return the checkpoint folder that holds a job's progress and state."""
    return job_folder / "checkpoint"


def get_last_committed_batch_id(job_folder: Folder) -> int | None:
    """Return the ID of a job's last committed micro-batch, or ``None`` if there is none."""
    commits = get_checkpoint_folder(job_folder).find("commits/[0-9]*")
    return max((int(path.rpartition("/")[2]) for path in commits), default=None)


def list_recent_source_files(job_folder: Folder) -> Iterator[str]:
    """For each file source of a job, yield the input paths from one of its two latest micro-batches."""
    for source_path in get_checkpoint_folder(job_folder).find("sources/*"):
        source_log = Folder(job_folder.spark, source_path)
        # Skip compacted log files, which repeat the entire history.
        batch_ids = [
            int(name)
            for path in source_log.find("[0-9]*")
            if (name := path.rpartition("/")[2]).isdigit()
        ]
        entries = (
            (source_log / str(max(batch_ids))).read_text().splitlines()[1:]
            if batch_ids
            else []
        )
        yield from (json.loads(entry)["path"] for entry in entries)


def require_checkpoint_for(output: Folder, job_folder: Folder) -> None:
    """Raise if output exists without a checkpoint, since new micro-batches would be skipped as already written."""
    checkpoint = get_checkpoint_folder(job_folder)
    if not checkpoint.exists() and output.find(_BATCH_OUTPUT_GLOB):
        raise MissingCheckpointError(
            f"{output.path} holds earlier output but {checkpoint.path} is missing; restore it or use a new warehouse"
        )


def start_query(
    writer: DataStreamWriter, job_folder: Folder, interval: str | None
) -> StreamingQuery:
    """Start or resume a job's query, triggered every ``interval`` or with ``availableNow`` if none is given."""
    require_checkpoint_for(job_folder, job_folder)
    spark = job_folder.spark
    defaults = {
        **_QUERY_DEFAULTS,
        SHUFFLE_PARTITIONS_KEY: str(shuffle_partitions(spark)),
    }
    if interval:
        writer = writer.trigger(processingTime=interval)
        defaults = defaults | _LONG_RUNNING_DEFAULTS
    else:
        writer = writer.trigger(availableNow=True)
    with _override_settings(spark, defaults):
        return (
            writer.queryName(job_folder.path)
            .option("checkpointLocation", get_checkpoint_folder(job_folder).path)
            .start()
        )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_folder: Folder,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch, cached during the call, and its ID."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    return start_query(
        df.writeStream.outputMode("update").foreachBatch(process_cached_batch),
        job_folder,
        interval,
    )


def start_upserts(
    df: DataFrame, table: UpsertTable, job_folder: Folder, interval: str | None
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting the rows that each micro-batch changes."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            advance_state_only(batch_df)
        else:
            table.upsert(batch_df, batch_id)

    return start_query(
        df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        job_folder,
        interval,
    )


def advance_state_only(batch_df: DataFrame) -> None:
    """Replay a micro-batch to the noop sink to update query state when its output was written before a crash."""
    batch_df.write.format("noop").mode("append").save()


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, logging their progress. If one fails, stop the others and raise."""
    progress_logs = [ProgressLog(query) for query in queries]
    next_report_time = time.monotonic() + _REPORT_SECONDS
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            if not active_queries or time.monotonic() >= next_report_time:
                next_report_time = time.monotonic() + _REPORT_SECONDS
                for log in progress_logs:
                    log.catch_up()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session settings while a query starts and takes its own copy of them."""
    with _SETTINGS_LOCK:
        unset_defaults = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with session_settings(spark, unset_defaults | _QUERY_SETTINGS):
            yield
