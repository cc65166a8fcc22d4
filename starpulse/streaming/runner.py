"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start a query; without ``processing_time`` it drains what is available and stops.

    A continuous deployment passes ``processing_time`` (for example
    '10 seconds', the flush interval of the serving tables).  The checkpoint
    lets a restarted query resume without loss or duplicate output.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for drain-and-stop queries, re-raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
