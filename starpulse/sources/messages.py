"""Message codecs for the two crawler topics.

Decoding is lenient the way the landing job is: fields bind by name, absent
fields are NULL, unknown fields are ignored and a field whose JSON type does
not match is NULL while the row is kept.  A message whose text is not a JSON
object is rejected to a quarantine table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starpulse.functions.json import is_json_object, json_reject_reason, typed_members
from starpulse.operators.cleaning import clean_raw
from starpulse.schemas import DETAIL_BODY, OBSERVATION_BODY, RAW_COLUMNS

TRENDING_TOPIC = "repo_trending_obs"
DETAIL_TOPIC = "repo_detail_obs"

# Microsecond ISO-8601 text with offset, so a timestamp survives the round trip.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose text is NULL or not one JSON object, with a short reason."""
    return messages.filter(~F.coalesce(is_json_object(F.col("value")), F.lit(False))).select(
        "topic", "shard", "offset_no", "msg_time", "value", json_reject_reason(F.col("value")).alias("reason")
    )


def decode_observations(messages: DataFrame, topic: str = TRENDING_TOPIC) -> DataFrame:
    """Observation messages of ``topic`` decoded and cleaned into raw-log rows.

    ``_insert_time`` is the transport time; a body field of that name is
    ignored.  Producer retries stay separate rows.
    """
    valid = messages.filter((F.col("topic") == topic) & is_json_object(F.col("value")))
    body = valid.select(typed_members(F.col("value"), OBSERVATION_BODY).alias("b"), F.col("msg_time").alias("_insert_time"))
    return clean_raw(body.select("b.*", "_insert_time"))


def decode_details(messages: DataFrame, topic: str = DETAIL_TOPIC) -> DataFrame:
    """Detail messages decoded into detail-log rows with the payload kept as JSON text.

    The payload member alone is re-serialised from a VARIANT, so arrays, nested
    objects, nulls and non-ASCII text keep their JSON value, whatever the rest
    of the body holds; an absent payload is NULL.
    """
    valid = messages.filter((F.col("topic") == topic) & is_json_object(F.col("value")))
    fields = T.StructType([*DETAIL_BODY.fields, T.StructField("payload", T.VariantType())])
    body = valid.select(typed_members(F.col("value"), fields).alias("b"), F.col("msg_time").alias("_insert_time"))
    return body.select(
        "b.record_id", "b.repo_id", "b.data_type", F.to_json("b.payload").alias("payload"), "b.crawl_batch", "b.event_time", "_insert_time",
        F.date_format("_insert_time", "yyyy-MM-dd").alias("ingest_date"),
    )


def encode_observations(obs: DataFrame) -> DataFrame:
    """Raw observation rows as UTF-8 JSON message text, one object per row.

    NULL columns are written as JSON null, non-ASCII text as itself, and the
    transport time as microsecond ISO-8601 text in UTC.
    """
    return obs.select(
        F.to_json(
            F.struct(*[F.col(c) for c in RAW_COLUMNS]),
            {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_TEXT},
        ).alias("value")
    )


def read_kafka_messages(spark, bootstrap_servers: str, topics: list[str], starting_offsets: str = "latest"):
    """Subscribe to the crawler topics and expose them in the landed message layout.

    Needs the Spark Kafka connector on the classpath.  ``shard`` is the Kafka
    partition, ``offset_no`` the offset and ``msg_time`` the record timestamp.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("shard"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("value"),
    )


def write_kafka_messages(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish encoded messages (a ``value`` column) to a topic; needs the Kafka connector."""
    (
        messages.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
