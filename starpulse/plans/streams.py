"""Streaming jobs over the landed tables.

Each job reads its input table as a stream, runs until the available input
is processed, and returns the table it keeps, read back.  ``out`` names the
folder that holds the job's tables and checkpoints: calling a job again with
the same ``out`` resumes from its checkpoint.  With ``processing_time`` set
(for example '10 seconds', the serving tables' flush interval) a job runs
continuously on that trigger instead of stopping when the input is drained.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpulse.functions.columns import utc_date_text
from starpulse.operators import growth
from starpulse.plans.common import RAW_LOG
from starpulse.schemas import (
    CHANGELOG_COLUMNS,
    DETAIL_LOG_SCHEMA,
    HOURLY_COLUMNS,
    MESSAGES,
    ODS_COLUMNS,
    ODS_RAW,
    RAW_COLUMNS,
    RAW_OBSERVATIONS,
    SNAPSHOT_COLUMNS,
)
from starpulse.session import new_run_dir, remove_scratch, use_utc
from starpulse.sources import lake
from starpulse.sources.tables import read_table_stream
from starpulse.streaming import growth as sgrowth
from starpulse.streaming import ingest, stateful, upserts
from starpulse.streaming.runner import run_to_end, start

CHANGELOG = (
    "repo_id long, repo_name string, language string, stars_before long, stars_after long, stars_delta long, "
    "event_time timestamp, snapshot_date string"
)
HOURLY_GROWTH = (
    "repo_id long, repo_name string, language string, hour_slot string, current_stars long, stars_increment long, "
    "forks_increment long, rank_by_stars long, rank_by_language long, update_time timestamp, slot_date string"
)
MOVERS = "window_start timestamp, window_end timestamp, repo_id long, stars_gain long, rank_no long, window_date string"


def _raw_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    use_utc(spark)
    return read_table_stream(spark, root, RAW_LOG, RAW_OBSERVATIONS, max_files_per_trigger)


def ingest_trending_messages(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Streams observation messages into the raw log; rejects go to the quarantine table."""
    use_utc(spark)
    out = out or new_run_dir(spark, "ingest_trending_messages")
    messages = read_table_stream(spark, root, "crawler_messages", MESSAGES, max_files_per_trigger)
    run_to_end(
        *ingest.ingest_trending(
            messages, f"{out}/ods_trending_raw", f"{out}/quarantine", f"{out}/_checkpoints", processing_time
        )
    )
    return spark.read.schema(ODS_RAW).parquet(f"{out}/ods_trending_raw").select(*ODS_COLUMNS)


def ingest_detail_messages(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Streams detail messages into the detail raw log with payloads kept as JSON text."""
    use_utc(spark)
    out = out or new_run_dir(spark, "ingest_detail_messages")
    messages = read_table_stream(spark, root, "crawler_messages", MESSAGES, max_files_per_trigger)
    run_to_end(
        *ingest.ingest_details(
            messages, f"{out}/ods_github_api_raw", f"{out}/quarantine", f"{out}/_checkpoints", processing_time
        )
    )
    return spark.read.schema(DETAIL_LOG_SCHEMA).parquet(f"{out}/ods_github_api_raw")


def _foreach(spark, root, out, max_files, handler, name: str, processing_time: str | None = None):
    stream = _raw_stream(spark, root, max_files)
    q = start(stream.writeStream.foreachBatch(handler), f"{out}/_checkpoints/{name}", processing_time)
    run_to_end(q)


def _scratch(out: str) -> str:
    """A new folder for one batch's intermediate copies."""
    return f"{out}/_scratch/{uuid.uuid4().hex[:12]}"


def snapshot_daily_upsert(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Keeps the daily snapshot current from the raw log stream."""
    out = out or new_run_dir(spark, "snapshot_daily_upsert")
    path = f"{out}/dwd_repo_snapshot_di"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        upserts.reject_keyless(batch, f"{out}/dwd_repo_snapshot_di_rejects", batch_id)
        upserts.upsert_snapshot(batch, path)
        upserts.fold_when_due(spark, batch_id, path)
        batch.unpersist()

    _foreach(spark, root, out, max_files_per_trigger, handle, "snapshot", processing_time)
    return upserts.current_snapshot(spark, path).select(*SNAPSHOT_COLUMNS)


def daily_agg_upsert(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Keeps the snapshot and its daily aggregate current; only touched dates are recomputed."""
    out = out or new_run_dir(spark, "daily_agg_upsert")
    snap, agg = f"{out}/dwd_repo_snapshot_di", f"{out}/dws_repo_daily_agg"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        upserts.reject_keyless(batch, f"{out}/dwd_repo_snapshot_di_rejects", batch_id)
        upserts.upsert_snapshot(batch, snap)
        upserts.refresh_daily_agg(spark, batch, snap, agg)
        upserts.fold_when_due(spark, batch_id, snap)
        batch.unpersist()

    _foreach(spark, root, out, max_files_per_trigger, handle, "daily_agg", processing_time)
    return lake.read_or_empty(spark, agg, upserts.daily_agg_schema()).select(*upserts.daily_agg_schema().fieldNames())


def hourly_serving_upsert(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Keeps the hourly serving table current as written (placeholder increments and ranks)."""
    out = out or new_run_dir(spark, "hourly_serving_upsert")
    path = f"{out}/dws_repo_hourly_agg"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        upserts.upsert_hourly_serving(batch, path)
        upserts.fold_when_due(spark, batch_id, hourly_path=path)
        batch.unpersist()

    _foreach(spark, root, out, max_files_per_trigger, handle, "hourly", processing_time)
    return upserts.current_hourly_serving(spark, path).select(*HOURLY_COLUMNS)


def stream_lake_and_serving(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """One checkpointed stream feeding the daily snapshot, daily aggregate and hourly serving tables.

    Returns one row per table with its row count and date partitions.
    """
    out = out or new_run_dir(spark, "stream_lake_and_serving")
    snap, agg, hourly = f"{out}/dwd_repo_snapshot_di", f"{out}/dws_repo_daily_agg", f"{out}/dws_repo_hourly_agg"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        upserts.reject_keyless(batch, f"{out}/dwd_repo_snapshot_di_rejects", batch_id)
        upserts.upsert_snapshot(batch, snap)
        upserts.refresh_daily_agg(spark, batch, snap, agg)
        upserts.upsert_hourly_serving(batch, hourly)
        upserts.fold_when_due(spark, batch_id, snap, hourly)
        batch.unpersist()

    _foreach(spark, root, out, max_files_per_trigger, handle, "lake_and_serving", processing_time)
    tables = [
        ("dwd_repo_snapshot_di", upserts.current_snapshot(spark, snap), "snapshot_date"),
        ("dws_repo_daily_agg", lake.read_or_empty(spark, agg, upserts.daily_agg_schema()), "stat_date"),
        ("dws_repo_hourly_agg", upserts.current_hourly_serving(spark, hourly), "slot_date"),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(part).alias("partitions")).select(
            F.lit(name).alias("table_name"), "row_count", "partitions"
        )
        for name, df, part in tables
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stream_hourly_growth(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Hourly growth kept current from the raw log stream, repairing slots that late rows touch."""
    out = out or new_run_dir(spark, "stream_hourly_growth")
    log, last, hourly = f"{out}/dwd_observations", f"{out}/dwd_repo_last_of_day", f"{out}/dws_repo_hourly_growth"

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = sgrowth.add_to_log(spark, batch, log)
        if day is None:
            return
        scratch = _scratch(out)
        slots = growth.hourly_slots(sgrowth.rows_since(spark, log, last, day, scratch)).filter(F.col("hour_slot") >= day)
        ranked = growth.rank_in_slots(slots, scratch=scratch).withColumn("slot_date", F.substring("hour_slot", 1, 10))
        sgrowth.replace_since(spark, ranked, hourly, "slot_date", day)
        remove_scratch(spark, scratch)

    _foreach(spark, root, out, max_files_per_trigger, handle, "hourly_growth", processing_time)
    rows = lake.read_or_empty(spark, hourly, HOURLY_GROWTH)
    return rows.filter(F.col("repo_id").isNotNull()).select(*HOURLY_COLUMNS)


def stream_stars_changelog(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Star changelog kept current from the raw log stream; late rows correct the changes around them."""
    out = out or new_run_dir(spark, "stream_stars_changelog")
    log, last, changelog = f"{out}/dwd_observations", f"{out}/dwd_repo_last_of_day", f"{out}/dwd_repo_stars_changelog_di"

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = sgrowth.add_to_log(spark, batch, log)
        if day is not None:
            scratch = _scratch(out)
            changes = growth.stars_changelog(sgrowth.rows_since(spark, log, last, day, scratch))
            sgrowth.replace_since(spark, changes.filter(F.col("snapshot_date") >= day), changelog, "snapshot_date", day)
            remove_scratch(spark, scratch)

    _foreach(spark, root, out, max_files_per_trigger, handle, "changelog", processing_time)
    return lake.read_or_empty(spark, changelog, CHANGELOG).filter(F.col("repo_id").isNotNull()).select(*CHANGELOG_COLUMNS)


def stream_dedupe_records(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    horizon: str = "10 minutes",
    processing_time: str | None = None,
) -> DataFrame:
    """Drops redeliveries arriving within ``horizon`` of a kept delivery of the same record."""
    out = out or new_run_dir(spark, "stream_dedupe_records")
    path = f"{out}/ods_trending_dedup"

    def handle(batch: DataFrame, batch_id: int) -> None:
        stateful.keep_first_deliveries(spark, batch, path, horizon)

    stream = ingest.with_ingest_watermark(_raw_stream(spark, root, max_files_per_trigger), horizon, "_insert_time")
    run_to_end(start(stream.writeStream.foreachBatch(handle), f"{out}/_checkpoints/dedupe", processing_time))
    return lake.read_or_empty(spark, path, stateful.KEPT).select(*RAW_COLUMNS)


def stream_consumer_progress(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """How far the job has read each shard of the message topics, and how long processing trails the messages.

    Every batch adds the shards that it moved to a progress log.  A batch that
    runs again after a crash replaces its own entries.
    """
    use_utc(spark)
    out = out or new_run_dir(spark, "stream_consumer_progress")
    path = f"{out}/consumer_progress"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lake.replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])

    messages = ingest.with_processing_time(read_table_stream(spark, root, "crawler_messages", MESSAGES, max_files_per_trigger))
    progress = stateful.consumer_progress(messages).writeStream.outputMode("update").foreachBatch(handle)
    run_to_end(start(progress, f"{out}/_checkpoints/progress", processing_time))
    return stateful.latest_progress(lake.read_or_empty(spark, path, stateful.PROGRESS))


def five_minute_movers(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    n: int = 100,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Top star gainers per five-minute window, kept current from the raw log stream.

    A window is written once the newest observation is 10 seconds past its
    end, and those still open when the input is drained are written then.  A
    late row is never dropped: it corrects the windows that it changes.
    """
    out = out or new_run_dir(spark, "five_minute_movers")
    log, last, movers = f"{out}/dwd_observations", f"{out}/dwd_repo_last_of_day", f"{out}/ads_five_minute_movers"

    def refresh(day: str | None, delay: str | None) -> None:
        """Rank the windows from ``day`` on, or from the last date written if that is earlier."""
        written = lake.read_or_empty(spark, movers, MOVERS).agg(F.max("window_date")).first()[0]
        day = min(day or written or "", written or "")
        scratch = _scratch(out)
        changes = growth.stars_changelog(sgrowth.rows_since(spark, log, last, day, scratch)).filter(F.col("snapshot_date") >= day)
        windows = sgrowth.five_minute_windows(changes)
        if delay:
            newest = lake.read_or_empty(spark, last, sgrowth.OBSERVATION).agg(F.max("_insert_time").alias("newest"))
            windows = windows.join(newest, F.col("window_end") <= F.col("newest") - F.expr(f"interval {delay}")).drop("newest")
        ranked = sgrowth.rank_windows(windows, n).withColumn("window_date", utc_date_text(F.col("window_start")))
        sgrowth.replace_since(spark, ranked, movers, "window_date", day)
        remove_scratch(spark, scratch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = sgrowth.add_to_log(spark, batch, log)
        if day is not None:
            refresh(day, "10 seconds")

    _foreach(spark, root, out, max_files_per_trigger, handle, "movers", processing_time)
    refresh(None, None)
    rows = lake.read_or_empty(spark, movers, MOVERS).filter(F.col("repo_id").isNotNull())
    return rows.select("window_start", "window_end", "repo_id", "stars_gain", "rank_no")


__all__ = [
    "ingest_trending_messages", "ingest_detail_messages", "snapshot_daily_upsert", "daily_agg_upsert",
    "hourly_serving_upsert", "stream_lake_and_serving", "stream_hourly_growth", "stream_stars_changelog",
    "stream_dedupe_records", "stream_consumer_progress", "five_minute_movers",
]
