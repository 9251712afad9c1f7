"""Start, monitor and stop streaming queries."""

import hashlib
import logging
import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

logger = logging.getLogger(__name__)

# A trigger is a processing-time interval, or CATCH_UP to process the available data and then stop (`availableNow`).
DEFAULT_TRIGGER = "5 seconds"
CATCH_UP = "catch-up"


def start_query(
    writer: DataStreamWriter, name: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a query, suffixing its name with a checkpoint path hash so one session can run multiple instances."""
    configured_writer = (
        writer.trigger(availableNow=True)
        if trigger == CATCH_UP
        else writer.trigger(processingTime=trigger)
    )
    suffix = hashlib.sha256(checkpoint.encode()).hexdigest()[:8]
    return (
        configured_writer.queryName(f"{name}_{suffix}")
        .option("checkpointLocation", checkpoint)
        .start()
    )


def parquet_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Return an exactly-once Parquet append writer. The sink's commit log hides duplicate files from retries."""
    return df.writeStream.format("parquet").outputMode("append").option("path", path)


def _log_progress(active: list[StreamingQuery]) -> None:
    for query in active:
        if progress := query.lastProgress:
            dropped_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            log_args = (
                query.name,
                progress.batchId,
                progress.numInputRows,
                dropped_count,
            )
            logger.info(
                "%s is active: batch %d read %d rows and dropped %d late groups",
                *log_args,
            )
        else:
            logger.info("%s is active and has not finished a batch yet", query.name)


def supervise_queries(
    *query_factories: Callable[[], StreamingQuery],
    seconds: float = math.inf,
    poll_seconds: float = 5.0,
    on_poll: Callable[[list[StreamingQuery]], None] = _log_progress,
) -> list[StreamingQuery]:
    """Run queries concurrently until all terminate, one fails, or `seconds` have elapsed.

    `on_poll` is called with the active queries on every poll. All queries are stopped before this function returns
    or propagates a failure.
    """
    queries: list[StreamingQuery] = []
    try:
        for factory in query_factories:
            queries.append(factory())
        deadline = time.monotonic() + seconds
        while True:
            active = [query for query in queries if query.isActive]
            for query in queries:
                if error := query.exception():
                    raise error
            remaining = deadline - time.monotonic()
            if not active or remaining <= 0:
                return queries
            on_poll(active)
            active[0].awaitTermination(max(0.01, min(poll_seconds, remaining)))
    finally:
        for query in queries:
            query.stop()
