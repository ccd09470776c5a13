"""Alert throttling: reduce repeated alerts to notices that are at least one cooldown apart."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    min_by,
    sort_array,
)

from stakewatch.functions.clock import epoch_micros, duration_to_micros
from stakewatch.schemas import INT, LONG, RATIO, TEXT, TIME, schema

NOTICES = schema(
    username=TEXT, seq=LONG, record_ts=TIME, payout_ratio=RATIO, reward_bet=INT
)
# Message timestamps have millisecond precision, so a member's block holds at most 60,000 of them.
_MAX_BLOCK_DURATION = timedelta(minutes=1)


def deduplicate_simultaneous_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the alert with the lowest ``event_no`` per member and timestamp, since only it can become a notice."""
    first_values = [
        min_by(name, "event_no").alias(name)
        for name in ("seq", "payout_ratio", "reward_bet")
    ]
    return alerts.groupBy("username", "record_ts").agg(*first_values)


def select_notices(
    candidates: DataFrame, last_notices: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Select each member's first alert, then each alert at least ``cooldown`` after the previous notice.

    ``candidates`` is the output of ``deduplicate_simultaneous_alerts``. ``last_notices`` holds the ``record_ts``
    of each member's latest existing notice.

    Each notice depends on the previous one, so selection is sequential. It takes one binary search per block
    returned by ``find_candidate_blocks``.
    """
    cooldown_us = duration_to_micros(cooldown)
    blocks = find_candidate_blocks(candidates, last_notices, cooldown)

    def apply_cooldown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_username = cooldown_end = None
        for batch in batches:
            notice_times = []
            usernames = batch["username"].to_pylist()
            stored_cooldown_ends = batch["quiet_until"].to_pylist()
            for username, stored_end, times in zip(
                usernames, stored_cooldown_ends, np.asarray(batch["times"])
            ):
                if username != current_username:
                    current_username = username
                    cooldown_end = stored_end
                index = 0 if cooldown_end is None else times.searchsorted(cooldown_end)
                notice_times.append(times[index] if index < len(times) else None)
                if notice_times[-1] is not None:
                    cooldown_end = notice_times[-1] + cooldown_us
            yield pa.record_batch(
                [batch["username"], pa.array(notice_times, pa.int64())],
                ["username", "micros"],
            )

    sorted_blocks = blocks.repartition("username").sortWithinPartitions(
        "username", "block"
    )
    notice_keys = sorted_blocks.mapInArrow(
        apply_cooldown, "username STRING, micros BIGINT"
    )
    return (
        _with_epoch_micros(candidates)
        .join(notice_keys, ["username", "micros"], "left_semi")
        .select(*NOTICES.names)
    )


def find_candidate_blocks(
    candidates: DataFrame, last_notices: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Return the blocks of sorted alert ``times`` that may contain a notice, with the stored ``quiet_until``.

    Each member's alerts are bucketed and sorted in parallel into blocks no longer than a minute or the cooldown,
    so a block yields at most one notice. Only each block's first time, last time and largest gap are shuffled to
    the member's task, which uses them to bound the notice times. Denser alerts give tighter bounds: for a bot,
    pruning leaves about one block per cooldown.
    """
    cooldown_us = duration_to_micros(cooldown)
    block = expr(
        f"micros - pmod(micros, {duration_to_micros(min(cooldown, _MAX_BLOCK_DURATION))}) AS block"
    )
    blocks = (
        _with_epoch_micros(candidates)
        .groupBy("username", block)
        .agg(sort_array(collect_list("micros")).alias("times"))
    )
    max_gap_sql = (
        "array_max(transform(times, (time, at) -> time - times[greatest(at - 1, 0)]))"
    )
    stats_struct = expr(
        f"struct(block, array_min(times) AS first, array_max(times) AS last, {max_gap_sql} AS gap)"
    )

    @arrow_udf("array<bigint>")
    def prune_blocks_udf(block_stats: pa.Array, cooldown_ends: pa.Array) -> pa.Array:
        members = zip(block_stats, cooldown_ends.to_pylist())
        return pa.array(
            [_prune_blocks(stats.values, end, cooldown_us) for stats, end in members],
            pa.list_(pa.int64()),
        )

    candidate_blocks = (
        blocks.groupBy("username")
        .agg(sort_array(collect_list(stats_struct)).alias("outlines"))
        .join(
            _with_epoch_micros(last_notices).selectExpr(
                "username", f"micros + {cooldown_us} AS quiet_until"
            ),
            "username",
            "left",
        )
        .select(
            "username",
            "quiet_until",
            explode(prune_blocks_udf("outlines", "quiet_until")).alias("block"),
        )
    )
    return blocks.join(candidate_blocks, ["username", "block"])


def _prune_blocks(
    block_stats: pa.StructArray, cooldown_end: int | None, cooldown_us: int
) -> np.ndarray:
    """Track lower and upper bounds on each notice's time, and keep the blocks that overlap those ranges."""
    blocks, starts, ends, gaps = (field.to_numpy() for field in block_stats.flatten())
    keep_mask = np.zeros(len(blocks), bool)
    earliest = latest = starts[0] if cooldown_end is None else cooldown_end
    while (low := ends.searchsorted(earliest)) < len(blocks):
        high = ends.searchsorted(latest)
        keep_mask[low : high + 1] = True
        if high == len(blocks):
            break
        earliest = max(earliest, starts[low]) + cooldown_us
        latest = (
            starts[high]
            if latest <= starts[high]
            else min(latest + gaps[high], ends[high])
        ) + cooldown_us
    return blocks[keep_mask]


def _with_epoch_micros(df: DataFrame) -> DataFrame:
    return df.withColumn("micros", epoch_micros(col("record_ts")))
