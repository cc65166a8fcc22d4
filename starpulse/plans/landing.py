"""Batch landing of crawl responses, the leaderboard refresh and the full rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpulse.operators import dims, growth, quality, reports, snapshot, staging as models
from starpulse.operators.cleaning import clean_raw, dedupe_records, dedupe_written, first_deliveries, read_clean, stage_source
from starpulse.operators.details import detail_metrics, latest_items, payload_items
from starpulse.plans.common import (
    CRAWLER_STARTED_AT,
    DASHBOARD_AS_OF,
    DETAIL_LOG,
    NIGHTLY_AS_OF,
    RAW_LOG,
)
from starpulse.schemas import DETAIL_COLUMNS, RAW_COLUMNS
from starpulse.session import materialize, new_run_dir, use_utc
from starpulse.sources import lake
from starpulse.sources.search import build_detail_records, normalize_search_pages as normalize
from starpulse.sources.tables import read_table
from starpulse.streaming.growth import five_minute_windows, rank_windows


def normalize_search_pages(
    spark: SparkSession, root: str, started_at: dt.datetime = CRAWLER_STARTED_AT
) -> DataFrame:
    """Flattens landed search pages into observation records; invalid items go to a rejects table."""
    use_utc(spark)
    out = new_run_dir(spark, "normalize_search_pages")
    records, rejects = normalize(read_table(spark, root, "search_pages"), started_at)
    lake.append(rejects, f"{out}/search_item_rejects")
    return records


def shape_detail_records(
    spark: SparkSession, root: str, started_at: dt.datetime = CRAWLER_STARTED_AT
) -> DataFrame:
    """Successful issue and pull responses as detail records with deterministic ids."""
    use_utc(spark)
    return build_detail_records(read_table(spark, root, "detail_responses"), started_at)


def ingest_search_and_details(
    spark: SparkSession, root: str, started_at: dt.datetime = CRAWLER_STARTED_AT
) -> DataFrame:
    """Lands a crawl: search pages and detail responses appended to the raw logs, rejects kept.

    Returns one row per written table with its row count.
    """
    use_utc(spark)
    out = new_run_dir(spark, "ingest_search_and_details")
    records, rejects = normalize(read_table(spark, root, "search_pages"), started_at)
    details = build_detail_records(read_table(spark, root, "detail_responses"), started_at)
    lake.append(clean_raw(records.select(*RAW_COLUMNS)), f"{out}/ods_trending_raw", ["ingest_date"])
    lake.append(rejects, f"{out}/search_item_rejects")
    lake.append(
        details.select(*DETAIL_COLUMNS).withColumn("ingest_date", F.date_format("_insert_time", "yyyy-MM-dd")),
        f"{out}/ods_github_api_raw", ["ingest_date"],
    )
    tables = ["ods_trending_raw", "search_item_rejects", "ods_github_api_raw"]
    parts = [
        spark.read.parquet(f"{out}/{t}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def leaderboard_refresh(
    spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF, n: int = 100, out: str | None = None
) -> DataFrame:
    """The five-minute cache refresh: every leaderboard written as a new version with its expiry.

    The changelog and the deduplicated rows are computed once and written;
    the global and per-language leaderboards, the repository details and the
    five-minute movers are all read from those written tables.  Returns one
    row per board with its row count and expiry.
    """
    use_utc(spark)
    out = out or new_run_dir(spark, "leaderboard_refresh")
    bound = F.lit(as_of + dt.timedelta(microseconds=1)).cast("timestamp")
    obs = read_clean(read_table(spark, root, RAW_LOG)).filter(F.col("_insert_time") < bound)
    dedup = materialize(dedupe_records(obs), "dedup", f"{out}/_inputs")
    changes = materialize(growth.stars_changelog(dedup), "changelog", f"{out}/_inputs")
    expires = as_of + dt.timedelta(minutes=5)
    midnight = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=as_of.tzinfo)
    recent = changes.filter(F.col("event_time") >= F.lit(midnight - dt.timedelta(minutes=5)).cast("timestamp"))
    movers = rank_windows(five_minute_windows(recent), n).withColumn("expires_at", F.lit(expires).cast("timestamp"))
    boards = {
        "top_repos": reports.top_repos(changes, as_of, n),
        "top_repos_by_language": reports.top_repos_by_language(changes, as_of, n),
        "repo_detail": reports.repo_detail(dedup, as_of),
        "five_minute_movers": movers,
    }
    parts = []
    for name, board in boards.items():
        version = lake.write_version(board, f"{out}/{name}")
        parts.append(
            spark.read.parquet(version).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("board"), "row_count", F.lit(expires).cast("timestamp").alias("expires_at")
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def rebuild_from_raw_log(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Backfill: rebuild every derived layer from the full raw logs and switch readers to it.

    Each layer is written once to a new version and later layers read the
    written copies, so every layer's lineage stays short.  Returns one row
    per rebuilt table with its row count.
    """
    use_utc(spark)
    out = new_run_dir(spark, "rebuild_from_raw_log")
    raw = read_table(spark, root, RAW_LOG)
    cats = read_table(spark, root, "language_categories")
    details_raw = read_table(spark, root, DETAIL_LOG)

    def save(name: str, df: DataFrame, partition_by=()) -> DataFrame:
        version = lake.write_version(df, f"{out}/{name}", partition_by)
        return spark.read.schema(df.schema).parquet(version)

    ods = save("ods_trending_raw", clean_raw(raw), ["ingest_date"])
    obs = ods.select(*RAW_COLUMNS)
    dedup = save("dwd_observations_dedup", dedupe_written(obs, scratch=f"{out}/_inputs"))
    items = save("dwd_detail_items", latest_items(payload_items(first_deliveries(details_raw))))
    metrics = save("dws_detail_metrics_daily", detail_metrics(payload_items(details_raw)))
    base = snapshot.daily_snapshot(obs)
    snap = save("dwd_repo_snapshot_di", snapshot.enrich_with_details(base, metrics).select(*base.columns),
                ["snapshot_date"])
    save("dws_repo_daily_agg", snapshot.daily_agg(snap), ["stat_date"])
    daily = save("dws_repo_daily_range", snapshot.daily_range(dedup), ["stat_date"])
    steps = growth.observation_steps(dedup, f"{out}/_inputs")
    hourly = save("dws_repo_hourly_agg", growth.rank_in_slots(growth.slots_of_steps(steps)))
    save("dwd_repo_stars_changelog_di", growth.changes_of_steps(steps), ["snapshot_date"])
    save("dim_repo", dims.repo_dim_scd1(dedup, as_of))
    save("dim_language", dims.language_dim(dedup, cats, as_of))
    save("ads_language_trend_1d", reports.language_trend(daily, as_of))
    save("ads_global_metrics_1d", reports.global_metrics(hourly, as_of))
    stg = save("stg_repo_daily", models.stage_repo_daily(stage_source(obs)))
    save("dim_repo_versions", models.repo_dim_versions(stg, as_of))
    save("fact_repo_hourly", models.fact_repo_hourly(stg, as_of))
    save("quality_check_log", quality.staging_quality_report(stg, as_of))
    names = [
        "ods_trending_raw", "dwd_observations_dedup", "dwd_detail_items", "dws_detail_metrics_daily",
        "dwd_repo_snapshot_di", "dws_repo_daily_agg", "dws_repo_daily_range", "dws_repo_hourly_agg",
        "dwd_repo_stars_changelog_di", "dim_repo", "dim_language", "ads_language_trend_1d",
        "ads_global_metrics_1d", "stg_repo_daily", "dim_repo_versions", "fact_repo_hourly", "quality_check_log",
    ]
    parts = [
        spark.read.parquet(lake.current_version(spark, f"{out}/{n}")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
