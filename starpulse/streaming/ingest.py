"""Landing streams: crawler messages into the raw observation and detail logs.

Valid messages are decoded and appended through the parquet file sink,
partitioned by ingest date; messages whose text is not a JSON object go to a
quarantine table through a second sink.  Each sink keeps its own checkpoint
and commit log, so a restart neither loses nor duplicates output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starpulse.sources.messages import DETAIL_TOPIC, TRENDING_TOPIC, decode_details, decode_observations, quarantine
from starpulse.streaming.runner import start


def with_ingest_watermark(stream: DataFrame, delay: str = "10 seconds", column: str = "msg_time") -> DataFrame:
    """Declare the ingest-time watermark; a stateless query drops nothing because of it."""
    return stream.withWatermark(column, delay)


def with_processing_time(stream: DataFrame) -> DataFrame:
    """Add ``proc_time``, the wall-clock time of the micro-batch that processed each row."""
    return stream.withColumn("proc_time", F.current_timestamp())


def ingest_topic(
    messages: DataFrame,
    topic: str,
    log_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the landing and quarantine sinks for one topic.

    The 10-second watermark on the transport time is declared for downstream
    stateful consumers; this query is stateless, so it drops nothing.
    """
    src = with_ingest_watermark(messages)
    decoded = decode_observations(src, topic) if topic == TRENDING_TOPIC else decode_details(src, topic)
    landed = start(
        decoded.writeStream.format("parquet").option("path", log_path).partitionBy("ingest_date"),
        f"{checkpoint_root}/log", processing_time,
    )
    bad = quarantine(src.filter(F.col("topic") == topic))
    rejected = start(
        bad.writeStream.format("parquet").option("path", quarantine_path),
        f"{checkpoint_root}/quarantine", processing_time,
    )
    return [landed, rejected]


def ingest_trending(messages, log_path, quarantine_path, checkpoint_root, processing_time=None):
    return ingest_topic(messages, TRENDING_TOPIC, log_path, quarantine_path, checkpoint_root, processing_time)


def ingest_details(messages, log_path, quarantine_path, checkpoint_root, processing_time=None):
    return ingest_topic(messages, DETAIL_TOPIC, log_path, quarantine_path, checkpoint_root, processing_time)
