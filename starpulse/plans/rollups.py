"""Jobs for ingest-time rollups, growth, reports, leaderboards and serving tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpulse.operators import growth, reports, serving, snapshot
from starpulse.operators.cleaning import dedupe_details, dedupe_records, first_deliveries
from starpulse.operators.details import detail_metrics, latest_items, payload_items
from starpulse.plans.common import (
    DASHBOARD_AS_OF,
    DETAIL_LOG,
    LOAD_CUTOFF,
    NIGHTLY_AS_OF,
    RETENTION_AS_OF,
    TIER_CUTOFF,
    TIER_END,
    TIER_START,
    deduped,
    observations,
)
from starpulse.schemas import HOURLY_COLUMNS, SNAPSHOT_COLUMNS
from starpulse.session import new_run_dir, use_utc
from starpulse.sources import lake
from starpulse.sources.tables import read_table


def _before(df: DataFrame, bound: dt.datetime) -> DataFrame:
    return df.filter(F.col("_insert_time") < F.lit(bound).cast("timestamp"))


def _slot_end(as_of: dt.datetime) -> dt.datetime:
    """End of the hour slot holding ``as_of``: later rows cannot change earlier slots."""
    return as_of.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)


def daily_range_agg(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-repository aggregate over every deduplicated observation: real intraday ranges."""
    return snapshot.daily_range(deduped(spark, root))


def hourly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-repository growth: latest stars, summed poll-to-poll deltas, ranks within each slot."""
    return growth.hourly_growth(deduped(spark, root))


def global_metrics_daily(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Daily headline metrics from hourly growth: repositories, stars and forks added, leaders."""
    return reports.global_metrics(growth.hourly_slots(deduped(spark, root)), as_of)


def total_stars_added(spark: SparkSession, root: str) -> DataFrame:
    """All stars added over the whole history (the dashboard's headline number)."""
    return reports.total_stars_added(global_metrics_daily(spark, root))


def avg_daily_stars_gauge(spark: SparkSession, root: str) -> DataFrame:
    """Mean over dates of the daily stars added per repository (the dashboard gauge)."""
    return reports.avg_daily_stars(global_metrics_daily(spark, root))


def stars_trend_7d(spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Hourly stars added per language over the week before ``as_of``.

    Rows delivered after the slot holding ``as_of`` cannot change earlier
    slots, so they are cut at the scan before deduplication.
    """
    rows = dedupe_records(_before(observations(spark, root), _slot_end(as_of)))
    return reports.stars_trend(growth.hourly_slots(rows), as_of, 7)


def repo_ranking_board(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The dashboard table: repositories by current stars with stars added, first ``n`` rows."""
    return reports.repo_ranking(growth.hourly_slots(deduped(spark, root)), n)


def _hourly_monthly_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Hourly growth written partitioned by slot month; returns the written table."""
    table = growth.hourly_growth(deduped(spark, root)).withColumn("slot_month", serving.slot_month())
    path = f"{out}/dws_repo_hourly_agg"
    lake.write_monthly(table, path)
    return spark.read.schema(table.schema).parquet(path)


def write_hourly_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Writes hourly growth one folder per month, spread by repository, and returns it."""
    return _hourly_monthly_table(spark, root, new_run_dir(spark, "write_hourly_monthly"))


def retain_hot_months(spark: SparkSession, root: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Keeps whole months inside the serving window in a new serving version and returns it.

    The month-partitioned table is read with a month filter, so months outside
    the window are never scanned; the retained rows go to a new version that
    readers switch to.
    """
    out = new_run_dir(spark, "retain_hot_months")
    table = _hourly_monthly_table(spark, root, out)
    kept = serving.retain_hot_months(table, as_of)
    version = lake.write_version(kept, f"{out}/ads_repo_hourly_hot", ["slot_month"])
    return spark.read.schema(table.schema).parquet(version).select(*HOURLY_COLUMNS)


def read_tiered_hourly(
    spark: SparkSession,
    root: str,
    start: dt.datetime = TIER_START,
    end: dt.datetime = TIER_END,
    cutoff: dt.datetime = TIER_CUTOFF,
) -> DataFrame:
    """One range query over the hot serving copy and the cold lake copy of hourly growth."""
    out = new_run_dir(spark, "read_tiered_hourly")
    cold = _hourly_monthly_table(spark, root, out)
    hot_path = f"{out}/ads_repo_hourly_hot"
    lake.write_monthly(cold.filter(F.col("slot_month") >= f"{cutoff:%Y-%m}"), hot_path)
    hot = spark.read.schema(cold.schema).parquet(hot_path)
    return serving.read_tiered(hot, cold, start, end, cutoff).select(*HOURLY_COLUMNS, "tier")


def stars_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Writes the star changelog partitioned by date and returns the written table."""
    out = new_run_dir(spark, "stars_changelog")
    changes = growth.stars_changelog(deduped(spark, root))
    path = f"{out}/dwd_repo_stars_changelog_di"
    lake.replace_partitions(changes, path, ["snapshot_date"])
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def _changelog_until(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    upto = as_of + dt.timedelta(microseconds=1)
    return growth.stars_changelog(dedupe_records(_before(observations(spark, root), upto)))


def top_repos_today(
    spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF, n: int = 100, out: str | None = None
) -> DataFrame:
    """Writes the day's leaderboard as a new cached version, which replaces the last one, and returns it."""
    out = out or new_run_dir(spark, "top_repos_today")
    board = reports.top_repos(_changelog_until(spark, root, as_of), as_of, n)
    version = lake.write_version(board, f"{out}/leaderboard_global")
    return spark.read.schema(board.schema).parquet(version)


def top_repos_by_language_today(
    spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF, n: int = 100, out: str | None = None
) -> DataFrame:
    """Replaces each language's cached leaderboard (one partition per language) and returns them."""
    out = out or new_run_dir(spark, "top_repos_by_language_today")
    board = reports.top_repos_by_language(_changelog_until(spark, root, as_of), as_of, n)
    path = f"{out}/leaderboard_by_language"
    # A folder name cannot tell an empty language from none, so partitions go by an encoded copy.
    keyed = board.withColumn("language_key", F.coalesce(F.concat(F.lit("="), F.base64(F.encode("language", "UTF-8"))), F.lit("none")))
    lake.replace_partitions(keyed, path, ["language_key"])
    return spark.read.schema(keyed.schema).parquet(path).select(*board.columns)


def trailing_star_growth(spark: SparkSession, root: str) -> DataFrame:
    """The crawler's placeholder growth fields filled in: since the day's first poll, 24 hours, 7 days."""
    return growth.trailing_growth(deduped(spark, root))


def _daily_range_for_trend(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.daily_range(deduped(spark, root))


def language_trend_daily(
    spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF, out: str | None = None
) -> DataFrame:
    """Replaces the report rows of the recomputed dates and returns the report table."""
    out = out or new_run_dir(spark, "language_trend_daily")
    trend = reports.language_trend(_daily_range_for_trend(spark, root), as_of)
    path = f"{out}/ads_language_trend_1d"
    lake.replace_partitions(trend, path, ["stat_date"])
    return spark.read.schema(trend.schema).parquet(path).select(*trend.columns)


def language_distribution(spark: SparkSession, root: str, date: dt.date | None = None) -> DataFrame:
    """Summed daily peak stars by language with shares, for one date or all dates."""
    trend = reports.language_trend(_daily_range_for_trend(spark, root), NIGHTLY_AS_OF)
    return reports.language_distribution(trend, date)


def snapshot_with_details(spark: SparkSession, root: str) -> DataFrame:
    """The daily snapshot with detail metrics instead of the written zeros."""
    snap = snapshot.daily_snapshot(observations(spark, root))
    metrics = detail_metrics(payload_items(read_table(spark, root, DETAIL_LOG)))
    return snapshot.enrich_with_details(snap, metrics).select(
        "repo_id", "snapshot_date", "stars", "closed_issues", "contributor_count", "avg_response_hours"
    )


def conform_serving_rows(spark: SparkSession, root: str) -> DataFrame:
    """Loads valid hourly serving rows; rows breaking a declared rule go to a rejects table."""
    out = new_run_dir(spark, "conform_serving_rows")
    rows = snapshot.hourly_latest(observations(spark, root))
    valid, rejects = serving.conform(rows, HOURLY_COLUMNS)
    lake.append(rejects, f"{out}/dws_repo_hourly_agg_rejects")
    return valid


def replace_daily_partitions(spark: SparkSession, root: str, cutoff: dt.datetime = LOAD_CUTOFF) -> DataFrame:
    """Loads the snapshot before ``cutoff``, then merges the later rows into touched dates only."""
    out = new_run_dir(spark, "replace_daily_partitions")
    path = f"{out}/dwd_repo_snapshot_di"
    obs = observations(spark, root)
    bound = F.lit(cutoff).cast("timestamp")
    schema = snapshot.daily_snapshot(obs, keep_order_column=True).schema
    for part in (obs.filter(F.col("_insert_time") < bound), obs.filter(F.col("_insert_time") >= bound)):
        rows = snapshot.snapshot_rows(part)
        lake.upsert_latest(spark, path, rows, ["repo_id", "snapshot_date"], snapshot.snapshot_order(),
                           "snapshot_date", schema)
    return lake.read_keyed(spark, path, schema, "snapshot_date").select(*SNAPSHOT_COLUMNS)


def dedupe_detail_records(spark: SparkSession, root: str) -> DataFrame:
    """Detail records without redeliveries or key-less rows, one per record id."""
    use_utc(spark)
    return dedupe_details(read_table(spark, root, DETAIL_LOG))


def detail_metrics_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and ingest day: closed issues, distinct authors, mean hours to close."""
    use_utc(spark)
    return detail_metrics(payload_items(read_table(spark, root, DETAIL_LOG)))


def latest_detail_items(spark: SparkSession, root: str) -> DataFrame:
    """Upserts every item's latest version into the items table and returns it.

    Redeliveries (same record id) are dropped first, so they change neither
    an item's version nor its sightings.
    """
    use_utc(spark)
    out = new_run_dir(spark, "latest_detail_items")
    items = latest_items(payload_items(first_deliveries(read_table(spark, root, DETAIL_LOG))))
    path = f"{out}/dwd_detail_items"
    lake.replace_partitions(items, path, ["data_type"])
    return spark.read.schema(items.schema).parquet(path).select(*items.columns)


def repo_growth_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive days with a net star gain, per repository."""
    return reports.growth_streaks(growth.stars_changelog(deduped(spark, root)))


SHARE_START = dt.date(2026, 2, 3)
SHARE_END = dt.date(2026, 3, 3)


def language_share_shift(
    spark: SparkSession, root: str, start: dt.date = SHARE_START, end: dt.date = SHARE_END
) -> DataFrame:
    """How each language's share of daily peak stars moved between two dates."""
    trend = reports.language_trend(_daily_range_for_trend(spark, root), NIGHTLY_AS_OF)
    return reports.language_share_shift(trend, start, end)


def repo_churn_daily(spark: SparkSession, root: str) -> DataFrame:
    """Repositories entering, leaving and staying on the trending list, day over day."""
    return reports.repo_churn(deduped(spark, root))
