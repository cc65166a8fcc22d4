"""Streams that remember earlier batches: time-bounded deduplication and consumer progress.

Deduplication needs to know which deliveries it kept lately.  The table it
writes holds exactly that, so the table is its state: each batch reads the ids
and times kept within the horizon around its own rows, and nothing older.  The
state therefore expires with time, has one small row per delivery, survives a
restart, and a batch that runs twice finds its own rows and adds nothing.

Consumer progress is an ordinary streaming aggregate in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starpulse.functions.columns import utc_date_text
from starpulse.operators.cleaning import ROW_TIEBREAK, tiebreak
from starpulse.operators.keyed import latest_per_key
from starpulse.schemas import RAW_OBSERVATIONS
from starpulse.sources import lake

KEPT = T.StructType([*RAW_OBSERVATIONS.fields, T.StructField("ingest_date", T.StringType())])
PROGRESS = "topic string, shard int, message_cnt long, last_offset long, last_msg_time timestamp, proc_time timestamp, batch_id long"


def redelivered_times(deliveries: Column, horizon: Column) -> Column:
    """Of one record's deliveries, the times whose rows must not be kept.

    ``deliveries`` is an array of (time, known) in time order; ``known`` marks
    those kept before.  A new one is dropped when the last kept one before it
    lies within ``horizon``, and a known one since its row is there already.
    The fold carries the newly kept times only: at most one per horizon.
    """
    def keep(state: Column, delivery: Column) -> Column:
        again = F.coalesce(delivery["time"] <= state["last"] + horizon, F.lit(False))
        added = F.when(again | delivery["known"], state["kept"]).otherwise(F.concat(state["kept"], F.array(delivery["time"])))
        last = F.when(again & ~delivery["known"], state["last"]).otherwise(delivery["time"])
        return F.struct(last.alias("last"), added.alias("kept"))

    nothing = F.struct(F.lit(None).cast("timestamp").alias("last"), F.array().cast("array<timestamp>").alias("kept"))
    return F.array_except(F.transform(deliveries, lambda d: d["time"]), F.aggregate(deliveries, nothing, keep)["kept"])


def first_deliveries_among(rows: DataFrame, known: DataFrame, length: Column) -> DataFrame:
    """The rows that are no redeliveries within ``length`` of a kept row, among ``known`` and themselves.

    Only ids and times are brought together per record.  The times to drop
    then join the rows as marks in the one shuffle that carries whole rows,
    which deals them out by time: a task so gets the rows of one date or two,
    and they can be written by date as they lie.
    """
    both = rows.select("record_id", "_insert_time", F.lit(False).alias("known")).unionByName(
        known.select("record_id", "_insert_time", F.lit(True).alias("known"))).repartition("record_id")
    times = both.groupBy("record_id", F.col("_insert_time").alias("time")).agg(
        F.bool_or("known").alias("known"), F.bool_or(~F.col("known")).alias("new"))
    records = times.groupBy("record_id").agg(
        F.sort_array(F.collect_list(F.struct("time", "known"))).alias("deliveries"), F.bool_or("new").alias("new"))
    unclear = records.filter(F.col("new") & ((F.size("deliveries") > 1) | F.col("deliveries")[0]["known"]))
    dropped = unclear.select("record_id", F.explode(redelivered_times(F.col("deliveries"), length)).alias("_insert_time"))
    marked = rows.withColumn("dropped", F.lit(False)).unionByName(
        dropped.withColumn("dropped", F.lit(True)), allowMissingColumns=True)
    dealt = marked.withColumn("ingest_date", utc_date_text(F.col("_insert_time"))).repartitionByRange("_insert_time", "record_id")
    order = [F.col("dropped").desc(), F.col("stars").desc_nulls_last(), *tiebreak(ROW_TIEBREAK)]
    return latest_per_key(dealt, ["ingest_date", "_insert_time", "record_id"], order).filter(~F.col("dropped")).select(*KEPT.fieldNames())


def keep_first_deliveries(spark: SparkSession, batch: DataFrame, path: str, horizon: str) -> None:
    """Append a batch's rows to the table at ``path``, without redeliveries within ``horizon`` of a kept row.

    Rows without ``record_id`` or ``_insert_time`` are skipped.  Of rows of a
    record at the same time one stays, the one with most stars.  A late row
    that precedes all kept ones of its record is no redelivery and stays.
    """
    length = F.expr(f"interval {horizon}")
    rows = batch.filter(F.col("record_id").isNotNull() & F.col("_insert_time").isNotNull())
    span = rows.agg((F.min("_insert_time") - length).alias("start"), F.max("_insert_time").alias("end")).first()
    if span["end"] is None:
        return
    near = F.col("_insert_time").between(F.lit(span["start"]), F.lit(span["end"]))
    dates = F.col("ingest_date").between(utc_date_text(F.lit(span["start"])), utc_date_text(F.lit(span["end"])))
    known = lake.read_or_empty(spark, path, KEPT).filter(near & dates)
    first_deliveries_among(rows, known, length).write.mode("append").partitionBy("ingest_date").parquet(path)


def consumer_progress(messages: DataFrame) -> DataFrame:
    """Per topic and shard: messages so far, greatest offset and time, and when the last ones were processed.

    ``messages`` is a stream with a ``proc_time`` column.  The state has one
    row per shard, and a busy shard is counted in every task that reads it.
    """
    return messages.groupBy("topic", "shard").agg(
        F.count(F.lit(1)).alias("message_cnt"), F.max("offset_no").alias("last_offset"),
        F.max("msg_time").alias("last_msg_time"), F.max("proc_time").alias("proc_time"),
    )


def latest_progress(log: DataFrame) -> DataFrame:
    """The newest entry of each shard in the progress log, with the lag in whole seconds."""
    newest = latest_per_key(log, ["topic", "shard"], [F.col("batch_id").desc()])
    lag = F.floor((F.unix_micros("proc_time") - F.unix_micros("last_msg_time")) / F.lit(1_000_000))
    return newest.select("topic", "shard", "message_cnt", "last_offset", "last_msg_time", "proc_time", lag.alias("lag_seconds"))
