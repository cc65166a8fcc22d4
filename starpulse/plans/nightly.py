"""Nightly batch models and checks, dated by crawl time.

``nightly_models_and_checks`` is the entry point a scheduler runs: it writes
the staging table, builds the dimension and fact models from the written
copy, runs the staging tests into the quality log, appends batch lineage and
compacts the raw log.  The other functions are the individual models and
tests, each runnable on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpulse.operators import quality, staging as models
from starpulse.plans.common import NIGHTLY_AS_OF, RAW_LOG, observations, staged, staging
from starpulse.session import materialize, new_run_dir, use_utc
from starpulse.sources import lake
from starpulse.sources.tables import read_table


def stage_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a crawl time, their crawl date and their batch as provenance."""
    return staged(spark, root).select(
        "record_id", "repo_id", "stars", "event_time", "_insert_time", "source_batch", "snapshot_date"
    )


def write_staging(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the staging table under ``out`` and return the written copy."""
    table = staging(spark, root)
    path = f"{out}/stg_repo_daily"
    table.write.mode("errorifexists").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def staging_repo_daily(spark: SparkSession, root: str) -> DataFrame:
    """Writes the nightly staging table, runs its column tests into the quality log, returns it."""
    out = new_run_dir(spark, "staging_repo_daily")
    written = write_staging(spark, root, out)
    lake.append(quality.staging_quality_report(written, NIGHTLY_AS_OF), f"{out}/quality_check_log")
    return written


def best_row_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's highest-star observation per crawl date (ties: earliest delivery)."""
    return models.best_row_per_day(staged(spark, root))


def dim_repo_versions(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """The nightly repository dimension as written: one row per attribute combination, doubled-owner full name."""
    return models.repo_dim_versions(staging(spark, root), as_of)


def fact_repo_hourly_model(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """The nightly 'hourly' fact as written: one '<date>/00' slot per repository-day, ranks across all dates."""
    return models.fact_repo_hourly(staging(spark, root), as_of)


def rank_stars_overall(spark: SparkSession, root: str) -> DataFrame:
    """Every staging repository-day numbered by stars, without collapsing to one partition."""
    return models.rank_overall(staging(spark, root))


def rank_stars_within_language(spark: SparkSession, root: str) -> DataFrame:
    """Staging repository-days numbered by stars within each language, robust to a dominant language."""
    return models.rank_within_language(staging(spark, root))


def check_not_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose repo_id or snapshot_date is NULL, one row per failing column."""
    return quality.check_not_null(
        staging(spark, root), ["repo_id", "snapshot_date"], ["repo_id", "snapshot_date", "source_batch"]
    )


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys of staging: repo_id alone (as declared) and (repo_id, snapshot_date)."""
    return quality.staging_unique_checks(staging(spark, root))


def check_star_range(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose stars are below zero."""
    return quality.check_range(staging(spark, root), "stars", min_value=0).select(
        "repo_id", "snapshot_date", "stars"
    )


def staging_quality_report(
    spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF, out: str | None = None
) -> DataFrame:
    """Appends the five staging tests to the quality log and returns the log."""
    out = out or new_run_dir(spark, "staging_quality_report")
    report = quality.staging_quality_report(staging(spark, root), as_of)
    path = f"{out}/quality_check_log"
    lake.append(report, path)
    return spark.read.schema(report.schema).parquet(path)


def trace_to_raw(spark: SparkSession, root: str) -> DataFrame:
    """Pairs staging rows with their raw records; orphans are also written to their own table."""
    out = new_run_dir(spark, "trace_to_raw")
    stg = write_staging(spark, root, out)
    raw = observations(spark, root)
    lake.append(quality.orphans(stg, raw), f"{out}/orphan_staging_rows")
    return quality.trace_to_raw(stg, raw)


def batch_lineage_log(
    spark: SparkSession,
    root: str,
    source: str = "ods_trending_raw",
    target: str = "stg_repo_daily",
    as_of: dt.datetime = NIGHTLY_AS_OF,
    out: str | None = None,
) -> DataFrame:
    """Appends one lineage row per source batch of the staging table and returns the lineage log."""
    out = out or new_run_dir(spark, "batch_lineage_log")
    rows = quality.batch_lineage(staging(spark, root), source, target, as_of)
    path = f"{out}/lineage_log"
    lake.append(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def nightly_restatements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Finds the repository-days that late rows made wrong after they were published, and publishes their dates again.

    The staging table first holds what each nightly run knew.  Then only the
    affected dates are replaced by what all rows give.
    """
    out = out or new_run_dir(spark, "nightly_restatements")
    path = f"{out}/stg_repo_daily"
    rows = staged(spark, root)
    if lake.read_lake(spark, path) is None:
        lake.replace_partitions(models.stage_repo_daily(rows.filter(models.on_time())), path, ["snapshot_date"])
    found = materialize(models.nightly_restatements(rows), "restatements")
    dates = found.select("snapshot_date").distinct()
    lake.replace_partitions(
        models.stage_repo_daily(rows.join(F.broadcast(dates), "snapshot_date", "left_semi")), path, ["snapshot_date"])
    return found


def compact_raw_log(spark: SparkSession, root: str, max_records_per_file: int = 1_000_000) -> DataFrame:
    """Compacts the raw log into sorted files at a new destination and returns the compacted rows."""
    use_utc(spark)
    out = new_run_dir(spark, "compact_raw_log")
    raw = read_table(spark, root, RAW_LOG)
    with_date = raw.withColumn("ingest_date", F.date_format("_insert_time", "yyyy-MM-dd"))
    dest = f"{out}/ods_trending_raw_compacted"
    lake.compact(with_date, dest, ["ingest_date"], ["repo_id", "_insert_time"], max_records_per_file)
    back = spark.read.schema(with_date.schema).parquet(dest)
    return back.select(*raw.columns)


def nightly_models_and_checks(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """The nightly run: staging, dimension and fact models, tests and quality log, lineage, compaction.

    Returns one row per table written, with its row count, read from the
    written tables.
    """
    out = new_run_dir(spark, "nightly")
    stg = write_staging(spark, root, out)
    models.repo_dim_versions(stg, as_of).write.parquet(f"{out}/dim_repo")
    models.fact_repo_hourly(stg, as_of).write.parquet(f"{out}/fact_repo_hourly")
    lake.append(quality.staging_quality_report(stg, as_of), f"{out}/quality_check_log")
    lake.append(quality.batch_lineage(stg, "ods_trending_raw", "stg_repo_daily", as_of), f"{out}/lineage_log")
    raw = read_table(spark, root, RAW_LOG)
    lake.compact(
        raw.withColumn("ingest_date", F.date_format("_insert_time", "yyyy-MM-dd")),
        f"{out}/ods_trending_raw_compacted", ["ingest_date"], ["repo_id", "_insert_time"], 1_000_000,
    )
    tables = ["stg_repo_daily", "dim_repo", "fact_repo_hourly", "quality_check_log", "lineage_log",
              "ods_trending_raw_compacted"]
    parts = [
        spark.read.parquet(f"{out}/{t}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


__all__ = [
    "stage_source_rows", "staging_repo_daily", "best_row_per_day", "dim_repo_versions",
    "fact_repo_hourly_model", "rank_stars_overall", "rank_stars_within_language",
    "check_not_null_keys", "check_unique_keys", "check_star_range", "staging_quality_report",
    "trace_to_raw", "batch_lineage_log", "nightly_restatements", "compact_raw_log", "nightly_models_and_checks",
]
