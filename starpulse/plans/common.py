"""Inputs shared by the jobs and their default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starpulse.operators.cleaning import dedupe_records, read_clean, stage_source
from starpulse.operators.staging import stage_repo_daily
from starpulse.session import use_utc
from starpulse.sources.tables import read_table

UTC = dt.timezone.utc

# Default parameters of the jobs: the end of the observed span, and the
# points in time the leaderboards and dashboards are evaluated at.
NIGHTLY_AS_OF = dt.datetime(2026, 3, 4, tzinfo=UTC)
DASHBOARD_AS_OF = dt.datetime(2026, 3, 3, 12, 0, 0, tzinfo=UTC)
RETENTION_AS_OF = dt.datetime(2026, 6, 10, tzinfo=UTC)
FORECAST_AS_OF = dt.datetime(2026, 2, 25, tzinfo=UTC)
LOAD_CUTOFF = dt.datetime(2026, 2, 20, tzinfo=UTC)
TIER_START = dt.datetime(2026, 2, 20, tzinfo=UTC)
TIER_END = dt.datetime(2026, 3, 4, tzinfo=UTC)
TIER_CUTOFF = dt.datetime(2026, 3, 1, tzinfo=UTC)
CRAWLER_STARTED_AT = dt.datetime(2026, 2, 1, tzinfo=UTC)
CREATED_AFTER = "2026-01-01"

RAW_LOG = "trending_observations"
DETAIL_LOG = "api_raw_details"


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw observation rows with the language and license defaults."""
    use_utc(spark)
    return read_clean(read_table(spark, root, RAW_LOG))


def deduped(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated observations: one row per record id, earliest delivery."""
    return dedupe_records(observations(spark, root))


def staged(spark: SparkSession, root: str) -> DataFrame:
    """Staging input rows dated by crawl time."""
    return stage_source(observations(spark, root))


def staging(spark: SparkSession, root: str) -> DataFrame:
    """The nightly staging table, one row per repository and crawl date."""
    return stage_repo_daily(staged(spark, root))
