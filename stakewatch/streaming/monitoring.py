"""Per-micro-batch progress logging for monitoring streaming jobs."""

import logging

from pyspark.sql.streaming import StreamingQuery

_LOG = logging.getLogger(__name__)


class ProgressLog:
    """Logs a query's throughput and state size at INFO level, and warns when the watermark drops late rows."""

    def __init__(self, query: StreamingQuery) -> None:
        self._query, self._last_logged = query, -1

    def catch_up(self) -> None:
        """Log the non-empty micro-batches that have finished since the last call."""
        for progress in self._query.recentProgress:
            if progress.batchId <= self._last_logged or not progress.numInputRows:
                continue
            self._last_logged = progress.batchId
            _LOG.info(
                "%s batch %d: %d rows read in %d ms, %d rows of state",
                progress.name,
                progress.batchId,
                progress.numInputRows,
                progress.batchDuration,
                sum(operator.numRowsTotal for operator in progress.stateOperators),
            )
            if any(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                _LOG.warning(
                    "%s set aside rows that came later than its disorder allows",
                    progress.name,
                )
