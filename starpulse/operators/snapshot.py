"""Ingest-time snapshots and daily rollups.

The daily snapshot and the hourly serving table keep the latest observation
per key, where "latest" is the greatest ORD = (_insert_time, record_id) with a
NULL record_id lowest.  Because the order is a property of the rows and not
of their arrival, replays and late rows give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpulse.functions.columns import hour_slot, utc_date_text
from starpulse.operators.cleaning import tiebreak
from starpulse.operators.keyed import latest_per_key, ord_latest
from starpulse.schemas import DAILY_AGG_COLUMNS, HOURLY_COLUMNS, SNAPSHOT_COLUMNS


def snapshot_rows(obs: DataFrame, *extra: str) -> DataFrame:
    """Observations projected to the snapshot layout and ``extra`` columns, before choosing one per key.

    Rows without repo_id or _insert_time cannot be keyed and are left out.
    ``_record_id`` is kept beside the row so later upserts can order ties.
    """
    return obs.filter(F.col("repo_id").isNotNull() & F.col("_insert_time").isNotNull()).select(
        "repo_id", "repo_name", "description", "url",
        F.col("language").alias("primary_language"),
        "stars", "forks", "daily_stars", "stars_1d", "stars_7d", "topics", "open_issues",
        F.lit(0).cast("bigint").alias("closed_issues"),
        F.lit(0).cast("bigint").alias("contributor_count"),
        utc_date_text(F.col("_insert_time")).alias("snapshot_date"),
        F.col("_insert_time").alias("etl_time"),
        F.col("record_id").alias("_record_id"),
        *extra,
    )


SNAPSHOT_TIEBREAK = [
    "repo_name", "description", "url", "primary_language", "stars", "forks", "daily_stars",
    "stars_1d", "stars_7d", "topics", "open_issues",
]
HOURLY_TIEBREAK = ["repo_name", "language", "current_stars", "stars_increment", "forks_increment"]


def snapshot_order():
    """ORD of snapshot rows: greatest (etl_time, record id) first; equal rows in a fixed order."""
    return ord_latest("etl_time", "_record_id") + tiebreak(SNAPSHOT_TIEBREAK)


def daily_snapshot(obs: DataFrame, keep_order_column: bool = False) -> DataFrame:
    """Latest observation per repository and UTC ingest date, copied as it is."""
    latest = latest_per_key(snapshot_rows(obs), ["repo_id", "snapshot_date"], snapshot_order())
    return latest if keep_order_column else latest.select(*SNAPSHOT_COLUMNS)


def daily_agg(snapshot: DataFrame) -> DataFrame:
    """Daily aggregate over the snapshot as written: maxima and max-minus-min deltas.

    The snapshot holds one row per key, so the deltas come out 0 (NULL without stars).
    """
    return snapshot.groupBy("repo_id", "snapshot_date").agg(
        F.max("repo_name").alias("repo_name"),
        F.max("primary_language").alias("language"),
        F.max("stars").alias("total_stars"),
        (F.max("stars") - F.min("stars")).alias("daily_stars_delta"),
        F.max("forks").alias("total_forks"),
        (F.max("forks") - F.min("forks")).alias("daily_forks_delta"),
        F.max("open_issues").alias("open_issues_cnt"),
        F.lit(0.0).alias("avg_response_hours"),
        F.max("contributor_count").alias("contributor_cnt"),
        F.max("etl_time").alias("etl_time"),
    ).withColumnRenamed("snapshot_date", "stat_date").select(*DAILY_AGG_COLUMNS)


def daily_range(dedup: DataFrame) -> DataFrame:
    """Daily aggregate over every deduplicated observation of the ingest day.

    Unlike ``daily_agg`` the deltas are the real intraday star and fork ranges.
    """
    return (
        dedup.withColumn("stat_date", utc_date_text(F.col("_insert_time")))
        .groupBy("repo_id", "stat_date")
        .agg(
            F.max("repo_name").alias("repo_name"),
            F.max("language").alias("language"),
            F.max("stars").alias("total_stars"),
            (F.max("stars") - F.min("stars")).alias("daily_stars_delta"),
            F.max("forks").alias("total_forks"),
            (F.max("forks") - F.min("forks")).alias("daily_forks_delta"),
            F.max("open_issues").alias("open_issues_cnt"),
            F.lit(0.0).alias("avg_response_hours"),
            F.lit(0).cast("bigint").alias("contributor_cnt"),
            F.max("_insert_time").alias("etl_time"),
        )
        .select(*DAILY_AGG_COLUMNS)
    )


def hourly_rows(obs: DataFrame, *extra: str) -> DataFrame:
    """Observations in the serving layout, and ``extra`` columns, with the placeholder values as written.

    ``stars_increment`` is the crawler's ``stars_1d`` field, ``forks_increment``
    the fork total, and both ranks 0.
    """
    return obs.filter(F.col("repo_id").isNotNull() & F.col("_insert_time").isNotNull()).select(
        "repo_id", "repo_name", "language",
        hour_slot(F.col("_insert_time")).alias("hour_slot"),
        F.col("stars").alias("current_stars"),
        F.col("stars_1d").alias("stars_increment"),
        F.col("forks").alias("forks_increment"),
        F.lit(0).cast("bigint").alias("rank_by_stars"),
        F.lit(0).cast("bigint").alias("rank_by_language"),
        F.col("_insert_time").alias("update_time"),
        F.col("record_id").alias("_record_id"),
        *extra,
    )


def hourly_order():
    """ORD of serving rows: greatest (update_time, record id) first; equal rows in a fixed order."""
    return ord_latest("update_time", "_record_id") + tiebreak(HOURLY_TIEBREAK)


def hourly_latest(obs: DataFrame, keep_order_column: bool = False) -> DataFrame:
    """Latest observation per repository and ingest hour slot, as the serving table holds it."""
    latest = latest_per_key(hourly_rows(obs), ["repo_id", "hour_slot"], hourly_order())
    return latest if keep_order_column else latest.select(*HOURLY_COLUMNS)


def enrich_with_details(snapshot: DataFrame, metrics: DataFrame) -> DataFrame:
    """Fill closed issues, contributors and response hours from the detail metrics; 0 where absent."""
    m = metrics.select(
        F.col("repo_id").alias("_m_repo"), F.col("stat_date").alias("_m_date"),
        F.col("closed_issues").alias("_m_closed"), F.col("contributor_count").alias("_m_contrib"),
        F.col("avg_response_hours").alias("_m_hours"),
    )
    cond = (F.col("repo_id") == F.col("_m_repo")) & (F.col("snapshot_date") == F.col("_m_date"))
    base = snapshot.drop(*[c for c in ("closed_issues", "contributor_count", "avg_response_hours") if c in snapshot.columns])
    joined = base.join(m, cond, "left")
    return joined.withColumn("closed_issues", F.coalesce(F.col("_m_closed"), F.lit(0).cast("bigint"))).withColumn(
        "contributor_count", F.coalesce(F.col("_m_contrib"), F.lit(0).cast("bigint"))
    ).withColumn("avg_response_hours", F.coalesce(F.col("_m_hours"), F.lit(0.0))).drop(
        "_m_repo", "_m_date", "_m_closed", "_m_contrib", "_m_hours"
    )
