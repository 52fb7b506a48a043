"""Await streaming queries and log each micro-batch to show whether they are keeping up."""

import logging
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

logger = logging.getLogger(__name__)

POLL_SECONDS = 1


def format_progress(progress: StreamingQueryProgress) -> str:
    """Format a batch's log line. Aggregations combine late rows first, so they may undercount."""
    line = f"{progress.name} batch {progress.batchId}: {progress.batchDuration / 1000:.1f} s"
    if watermark := progress.eventTime.get("watermark"):
        num_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        line += f", watermark {watermark}, at least {num_dropped} dropped as late"
    return line


def _log_batches_after(query: StreamingQuery, last_logged_id: int) -> int:
    """Log the batches completed after ``last_logged_id`` and return the latest logged batch id."""

    def is_new_batch(progress: StreamingQueryProgress) -> bool:
        # An idle query also reports progress periodically, using the next batch's id.
        return progress.batchId > last_logged_id and "addBatch" in progress.durationMs

    latest = query.lastProgress
    if latest is not None and (
        is_new_batch(latest) or latest.batchId > last_logged_id + 1
    ):
        for progress in filter(is_new_batch, query.recentProgress):
            logger.info("%s", format_progress(progress))
            last_logged_id = progress.batchId
    return last_logged_id


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, its error is raised immediately."""
    active_queries = dict.fromkeys(queries, -1)
    while active_queries:
        for query, last_logged_id in list(active_queries.items()):
            has_terminated = query.awaitTermination(POLL_SECONDS)
            if logger.isEnabledFor(logging.INFO):
                active_queries[query] = _log_batches_after(query, last_logged_id)
            if has_terminated:
                del active_queries[query]
