"""Keyed tables kept current from the raw log stream inside ``foreachBatch``.

Each micro-batch appends its latest row per key, and readers take the latest
of those.  So a batch writes no more than it brings, and nothing written is
ever replaced.  Every ``FOLD_EVERY`` batches the dates that got rows since are
folded to one row per key.  The winner per key is the greatest ORD, not the last arrival:
late rows, out-of-order batches and replays after a crash give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starpulse.operators import snapshot
from starpulse.operators.cleaning import read_clean
from starpulse.operators.keyed import latest_per_key
from starpulse.sources import lake


# Batches between two folds: readers open at most this many appends per date.
FOLD_EVERY = 20


def snapshot_schema() -> T.StructType:
    fields = [
        ("repo_id", T.LongType()), ("repo_name", T.StringType()), ("description", T.StringType()),
        ("url", T.StringType()), ("primary_language", T.StringType()), ("stars", T.LongType()),
        ("forks", T.LongType()), ("daily_stars", T.LongType()), ("stars_1d", T.LongType()),
        ("stars_7d", T.LongType()), ("topics", T.ArrayType(T.StringType())), ("open_issues", T.LongType()),
        ("closed_issues", T.LongType()), ("contributor_count", T.LongType()), ("snapshot_date", T.StringType()),
        ("etl_time", T.TimestampType()), ("_record_id", T.StringType()),
    ]
    return T.StructType([T.StructField(n, t) for n, t in fields])


def hourly_schema() -> T.StructType:
    fields = [
        ("repo_id", T.LongType()), ("repo_name", T.StringType()), ("language", T.StringType()),
        ("hour_slot", T.StringType()), ("current_stars", T.LongType()), ("stars_increment", T.LongType()),
        ("forks_increment", T.LongType()), ("rank_by_stars", T.LongType()), ("rank_by_language", T.LongType()),
        ("update_time", T.TimestampType()), ("_record_id", T.StringType()), ("slot_date", T.StringType()),
    ]
    return T.StructType([T.StructField(n, t) for n, t in fields])


def daily_agg_schema() -> T.StructType:
    fields = [
        ("repo_id", T.LongType()), ("repo_name", T.StringType()), ("language", T.StringType()),
        ("total_stars", T.LongType()), ("daily_stars_delta", T.LongType()), ("total_forks", T.LongType()),
        ("daily_forks_delta", T.LongType()), ("open_issues_cnt", T.LongType()), ("avg_response_hours", T.DoubleType()),
        ("contributor_cnt", T.LongType()), ("stat_date", T.StringType()), ("etl_time", T.TimestampType()),
    ]
    return T.StructType([T.StructField(n, t) for n, t in fields])


def reject_keyless(batch: DataFrame, rejects_path: str, batch_id: int) -> None:
    """Rows that cannot be keyed (no repo_id or ingest time) go to the batch's part of a rejects table."""
    bad = batch.filter(F.col("repo_id").isNull() | F.col("_insert_time").isNull()).withColumn("reason", F.lit("null key"))
    lake.replace_partitions(bad.withColumn("batch_id", F.lit(batch_id)), rejects_path, ["batch_id"])


def upsert_snapshot(batch: DataFrame, path: str) -> None:
    """Add a batch of raw rows to the daily snapshot."""
    lake.append_keyed(snapshot.daily_snapshot(read_clean(batch), keep_order_column=True), path, "snapshot_date")


def current_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The daily snapshot: the latest row of each repository and date."""
    rows = lake.read_keyed(spark, path, snapshot_schema(), "snapshot_date")
    return latest_per_key(rows, ["repo_id", "snapshot_date"], snapshot.snapshot_order())


def refresh_daily_agg(spark: SparkSession, batch: DataFrame, snapshot_path: str, agg_path: str) -> None:
    """Recompute the daily aggregate of the dates a batch touches from the snapshot and replace those dates."""
    dates = lake.touched_values(snapshot.snapshot_rows(read_clean(batch)), "snapshot_date")
    touched = current_snapshot(spark, snapshot_path).filter(F.col("snapshot_date").isin(dates))
    lake.replace_partitions(snapshot.daily_agg(touched), agg_path, ["stat_date"])


def upsert_hourly_serving(batch: DataFrame, path: str) -> None:
    """Add a batch to the hourly serving table (placeholder increments as written)."""
    rows = snapshot.hourly_latest(read_clean(batch), keep_order_column=True)
    lake.append_keyed(rows.withColumn("slot_date", F.substring("hour_slot", 1, 10)), path, "slot_date")


def current_hourly_serving(spark: SparkSession, path: str) -> DataFrame:
    """The hourly serving table: the latest row of each repository and hour slot."""
    rows = lake.read_keyed(spark, path, hourly_schema(), "slot_date")
    return latest_per_key(rows, ["repo_id", "hour_slot"], snapshot.hourly_order())


def fold_when_due(spark: SparkSession, batch_id: int, snapshot_path: str | None = None, hourly_path: str | None = None) -> None:
    """After every ``FOLD_EVERY``-th batch, fold the dates of the given tables that got rows since their last fold."""
    if (batch_id + 1) % FOLD_EVERY:
        return
    if snapshot_path:
        lake.fold_keyed(spark, snapshot_path, snapshot_schema(), "snapshot_date", ["repo_id", "snapshot_date"], snapshot.snapshot_order())
    if hourly_path:
        lake.fold_keyed(spark, hourly_path, hourly_schema(), "slot_date", ["repo_id", "hour_slot"], snapshot.hourly_order())
