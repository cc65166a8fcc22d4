"""Jobs over JSON text whose members nobody declared: field profiles and shareable copies."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpulse.functions import json_trees

COUNTS = "topic string, path string, json_type string, messages bigint, first_us bigint, last_us bigint"


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and field, the messages that hold it; a NULL path counts all JSON objects of the topic."""
    for batch in batches:
        seen: dict[tuple, list] = {}
        for topic, text, time in zip(*[column.to_pylist() for column in batch.columns]):
            try:
                value = json_trees.parse(text)
            except ValueError:
                continue
            if not isinstance(value, dict):
                continue
            for path, kind in {(None, "object"), *json_trees.fields(value)}:
                count = seen.setdefault((topic, path, kind), [0, None, None])
                count[0] += 1
                if time is not None:
                    count[1] = time if count[1] is None else min(count[1], time)
                    count[2] = time if count[2] is None else max(count[2], time)
        text_of = lambda name: None if name is None else name.encode("utf-8", "replace").decode()
        rows = [(topic, text_of(path), kind, *count) for (topic, path, kind), count in seen.items()]
        types = [pa.string()] * 3 + [pa.int64()] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)],
            names=["topic", "path", "json_type", "messages", "first_us", "last_us"])


def field_profile(messages: DataFrame) -> DataFrame:
    """Per topic, field path and JSON type: how many messages hold it, their share, and the first and last time.

    Only messages that are wholly one JSON object count.  Each task sends on one
    row per field and batch, so the shuffle follows the fields and not the messages.
    """
    counts = messages.select("topic", "value", F.unix_micros("msg_time").alias("us")).mapInArrow(_count_fields, COUNTS)
    profile = counts.groupBy("topic", "path", "json_type").agg(
        F.sum("messages").alias("messages"), F.timestamp_micros(F.min("first_us")).alias("first_seen"),
        F.timestamp_micros(F.max("last_us")).alias("last_seen"))
    totals = counts.filter(F.col("path").isNull()).groupBy(F.col("topic").alias("of_topic")).agg(F.sum("messages").alias("total"))
    return profile.filter(F.col("path").isNotNull()).join(totals, F.col("topic").eqNullSafe(F.col("of_topic"))).select(
        "topic", "path", "json_type", "messages", (F.col("messages") / F.col("total")).alias("share"), "first_seen", "last_seen")


def anonymize_logins(details: DataFrame, secret: str) -> DataFrame:
    """Every row with pseudonyms for the logins in its payload, and how many were replaced.

    A pseudonym is a hash of the secret and the login, so equal logins stay
    equal in all rows and runs.  A payload that is not wholly one JSON array
    becomes NULL, since broken text may still show logins.
    """
    @F.pandas_udf("payload string, logins_replaced bigint")
    def cleaned(payloads: pd.Series) -> pd.DataFrame:
        out = []
        for text in payloads:
            try:
                value = json_trees.parse(text)
            except ValueError:
                value = None
            listed = isinstance(value, list)
            replaced = json_trees.replace_logins(value, secret) if listed else 0
            out.append((json_trees.to_text(value) if listed else None, replaced))
        return pd.DataFrame(out, columns=["payload", "logins_replaced"])

    rows = details.withColumn("_cleaned", cleaned("payload"))
    return rows.select(*[F.col("_cleaned.payload").alias(c) if c == "payload" else F.col(c) for c in details.columns],
                       F.col("_cleaned.logins_replaced").alias("logins_replaced"))
