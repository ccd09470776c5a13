"""Ingestion job that decodes the raw topics once for all downstream jobs.

A single query processes all topics and writes each to its own table. A micro-batch's threshold changes are published
before its bets, so no job can see a bet without the changes that were received with it.

Each table's files contain consecutive ranges of ``(record_ts, seq)``. Their modification times are set in the same
order, because Spark's file source orders files by modification time. A job can therefore process a backlog in
size-limited micro-batches, split at any file boundary, while preserving message order.
"""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stakewatch import schemas
from stakewatch.operators.ledger import ARRIVAL_ORDER, rejection_reason
from stakewatch.schemas import BYTES, TEXT, TIME, schema
from stakewatch.settings import batch_limit_options
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import AppendTable
from stakewatch.sources.feeds import read_file_stream
from stakewatch.sources.messages import (
    BET_TOPIC,
    CONFIG_TOPIC,
    DECODERS,
    WITHDRAWAL_TOPIC,
)
from stakewatch.streaming.running import list_recent_source_files, start_foreach_batch

_QUARANTINE = "quarantine"
# Output tables, in the order they are published for each micro-batch.
_TABLES = {
    CONFIG_TOPIC: schemas.CONFIG_CHANGES,
    _QUARANTINE: schema(schemas.QUARANTINE, status=TEXT),
    WITHDRAWAL_TOPIC: schemas.WITHDRAWALS,
    BET_TOPIC: schemas.BETS,
}
BATCHES_PER_GROUP = 256
_GROUP_DIGITS = 7
_RECEIVED = schema(
    schemas.BETS,
    schemas.RISK_CONFIG,
    finished_time=TIME,
    reason=TEXT,
    msg_key=BYTES,
    msg_value=BYTES,
    source_table=TEXT,
    status=TEXT,
)


class Intake:
    """Classifies each message as ``accepted``, ``incomplete`` (missing a member or an amount) or ``malformed``."""

    def __init__(self, warehouse: Folder) -> None:
        self._folder = warehouse / "intake"
        self._staged = AppendTable(
            self._folder / "staged", schema(_RECEIVED, target=TEXT), ["target"]
        )

    def start(
        self, streams: Mapping[str, DataFrame], interval: str | None = None
    ) -> StreamingQuery:
        """Start decoding the raw message streams, keyed by topic name. Restarts must use the same topics."""
        decoded_df = reduce(
            DataFrame.unionByName,
            (_decode_and_validate(topic, streams[topic]) for topic in sorted(streams)),
        )
        targets_sql = f"if(status = 'malformed', NULL, source_table), if(status = 'accepted', NULL, '{_QUARANTINE}')"
        routed_df = decoded_df.selectExpr(
            "*", f"explode(array_compact(array({targets_sql}))) AS target"
        )
        return start_foreach_batch(routed_df, self._publish, self._folder, interval)

    def read(self, topic: str) -> DataFrame:
        """Read a topic's well-formed messages as a typed table."""
        spark = self._folder.spark
        table_dir = self._folder / topic
        if not table_dir.exists():
            return schemas.empty_dataframe(spark, _TABLES[topic])
        return spark.read.schema(_TABLES[topic]).parquet(
            table_dir.path, recursiveFileLookup=True
        )

    def stream(self, topic: str, job_folder: Folder) -> DataFrame:
        """Stream a topic's decoded, well-formed messages in size-limited micro-batches for the job in ``job_folder``.

        File listing skips the batch groups that the job had already moved past before this run.
        """
        spark = self._folder.spark
        recent_groups = re.findall(
            rf"/{topic}/group=(\d+)/", "\n".join(list_recent_source_files(job_folder))
        )
        source_glob = (
            self._folder
            / topic
            / _build_group_glob(max(recent_groups, default="0" * _GROUP_DIGITS))
        )
        # Disable the cache of unprocessed files so that every micro-batch can fill up to the size limit.
        return read_file_stream(
            spark,
            source_glob.path,
            _TABLES[topic],
            maxCachedFiles="0",
            **batch_limit_options(spark),
        )

    def quarantine(self) -> DataFrame:
        """Read the malformed and incomplete messages, with their rejection reasons and raw bytes."""
        return self.read(_QUARANTINE)

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        sort_columns = ["target", *ARRIVAL_ORDER]
        # The "copy" tiebreaker allows duplicates of a message to be split across range partitions.
        partitioned_df = batch.withColumn(
            "copy", monotonically_increasing_id()
        ).repartitionByRange(*sort_columns, "copy")
        self._staged.append(
            partitioned_df.sortWithinPartitions(*sort_columns), batch_id
        )
        for table in _TABLES:
            staging_dir = (
                Folder(self._folder.spark, self._staged.path_of(batch_id))
                / f"target={table}"
            )
            if file_names := [
                path.rpartition("/")[2] for path in staging_dir.find("part-*")
            ]:
                staging_dir.date_in_order(
                    sorted(file_names, key=lambda name: (int(name.split("-")[1]), name))
                )
                group_dir = (
                    self._folder
                    / f"{table}/group={batch_id // BATCHES_PER_GROUP:0{_GROUP_DIGITS}}"
                )
                group_dir.create()
                staging_dir.move_to(group_dir / f"batch_id={batch_id}")


def _build_group_glob(min_group: str) -> str:
    """Build a glob pattern matching fixed-width group IDs greater than or equal to ``min_group``."""
    later_patterns = [
        f"{min_group[:i]}[{int(digit) + 1}-9]*"
        for i, digit in enumerate(min_group)
        if digit != "9"
    ]
    return f"group={{{','.join([min_group, *later_patterns])}}}"


def _decode_and_validate(topic: str, messages: DataFrame) -> DataFrame:
    incomplete_reason = {
        BET_TOPIC: rejection_reason(),
        WITHDRAWAL_TOPIC: rejection_reason(()),
    }.get(topic, lit(None))
    status = (
        when(isnotnull("reason"), "malformed")
        .when(incomplete_reason.isNotNull(), "incomplete")
        .otherwise("accepted")
    )
    validated_df = (
        DECODERS[topic](messages)
        .withColumns(
            {
                "source_table": lit(topic),
                "status": status,
                "reason": coalesce("reason", incomplete_reason),
            }
        )
        .withColumns(
            {
                name: expr(f"if(reason IS NULL, NULL, {name})")
                for name in ("msg_key", "msg_value")
            }
        )
    )
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in _RECEIVED
        if field.name not in validated_df.columns
    }
    return validated_df.withColumns(missing_columns)
