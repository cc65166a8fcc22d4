"""Jobs over the raw observation log: cleaning, dedup, clocks, candidates and dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpulse.operators import cleaning, dims, json_logs, reports
from starpulse.plans.common import (
    CREATED_AFTER,
    DASHBOARD_AS_OF,
    DETAIL_LOG,
    LOAD_CUTOFF,
    NIGHTLY_AS_OF,
    RAW_LOG,
    deduped,
    observations,
)
from starpulse.schemas import RAW_COLUMNS
from starpulse.session import new_run_dir, use_utc
from starpulse.sources import lake
from starpulse.sources.messages import encode_observations
from starpulse.sources.tables import read_table


def clean_raw_observations(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the raw-log cleaning; every row kept."""
    use_utc(spark)
    return cleaning.clean_raw(read_table(spark, root, RAW_LOG))


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    """One row per record id: the earliest delivery, ties to more stars."""
    return deduped(spark, root).select(*RAW_COLUMNS)


def clock_day_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that the crawl clock and the ingest clock put on different UTC days."""
    use_utc(spark)
    return cleaning.clock_day_mismatch(read_table(spark, root, RAW_LOG))


def ingest_lag_check(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl batch, the largest ingest lag graded against the 30-second and 5-minute alert levels."""
    use_utc(spark)
    return cleaning.ingest_lag(read_table(spark, root, RAW_LOG))


def encode_observation_messages(spark: SparkSession, root: str) -> DataFrame:
    """Writes every raw row as message text to a text sink and returns the written messages."""
    use_utc(spark)
    out = new_run_dir(spark, "encode_observation_messages")
    messages = encode_observations(read_table(spark, root, RAW_LOG))
    path = f"{out}/repo_trending_obs"
    messages.write.mode("errorifexists").text(path)
    return spark.read.text(path)


def trending_candidates(
    spark: SparkSession, root: str, created_after: str = CREATED_AFTER, n: int = 150
) -> DataFrame:
    """Per crawl batch, repositories created after ``created_after`` ranked by stars, first ``n``."""
    return reports.trending_candidates(deduped(spark, root), created_after, n)


def detail_targets(spark: SparkSession, root: str, created_after: str = CREATED_AFTER, n: int = 10) -> DataFrame:
    """Per crawl batch, the first ``n`` trending repositories, each with both detail types to fetch."""
    return reports.detail_targets(reports.trending_candidates(deduped(spark, root), created_after, n), n)


def repo_detail_as_of(
    spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF, ids: list[int] | None = None
) -> DataFrame:
    """Latest record per repository at ``as_of``; rows delivered later are pruned at the scan."""
    rows = observations(spark, root).filter(F.col("_insert_time") <= F.lit(as_of).cast("timestamp"))
    id_df = spark.createDataFrame([(int(i),) for i in ids], "repo_id bigint") if ids is not None else None
    return reports.repo_detail(cleaning.dedupe_records(rows), as_of, id_df)


def approx_trending_repos_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct repositories per ingest day and language, from a sketch (exact for small groups)."""
    return reports.approx_distinct_repos(deduped(spark, root))


def enrich_observations_with_dims(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated observations with first trending date, language category and mainstream flag."""
    cats = read_table(spark, root, "language_categories")
    return dims.enrich_with_dims(deduped(spark, root), cats)


def language_dim(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """One row per language seen: hashed id, caller category and mainstream flag, first ingest date."""
    cats = read_table(spark, root, "language_categories")
    return dims.language_dim(deduped(spark, root), cats, as_of)


def repo_dim_current(spark: SparkSession, root: str, as_of: dt.datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Writes the type-1 repository dimension as a new version and returns the current version."""
    out = new_run_dir(spark, "repo_dim_current")
    dim = dims.repo_dim_scd1(deduped(spark, root), as_of)
    version = lake.write_version(dim, f"{out}/dim_repo")
    return spark.read.schema(dim.schema).parquet(version)


def repo_dim_incremental_merge(
    spark: SparkSession, root: str, cutoff: dt.datetime = LOAD_CUTOFF, as_of: dt.datetime = NIGHTLY_AS_OF
) -> DataFrame:
    """Builds the dimension from rows before ``cutoff``, merges the later batch, switches readers.

    Both parts come from the same deduplicated log, so a redelivery after the
    cutoff of a record seen before it is not mistaken for new data.
    """
    out = new_run_dir(spark, "repo_dim_incremental_merge")
    base = f"{out}/dim_repo"
    rows = deduped(spark, root)
    before = rows.filter(F.col("_insert_time") < F.lit(cutoff).cast("timestamp"))
    after = rows.filter(F.col("_insert_time") >= F.lit(cutoff).cast("timestamp"))
    first = dims.repo_dim_scd1(before, as_of)
    v1 = lake.write_version(first, base)
    existing = spark.read.schema(first.schema).parquet(v1)
    merged = dims.merge_repo_dim(existing, dims.repo_dim_scd1(after, as_of))
    lake.write_version(merged, base)
    return spark.read.schema(first.schema).parquet(lake.current_version(spark, base))


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages of both topics whose text is not a JSON object, with a reason."""
    from starpulse.sources.messages import quarantine

    use_utc(spark)
    return quarantine(read_table(spark, root, "crawler_messages"))


def upsert_config_columns(spark: SparkSession, root: str) -> DataFrame:
    """Merges setting changes into the settings table and returns the written table."""
    from starpulse.operators.keyed import upsert_columns

    out = new_run_dir(spark, "upsert_config_columns")
    target = read_table(spark, root, "crawler_config")
    updates = read_table(spark, root, "config_updates")
    merged = upsert_columns(target, updates, ["config_key"], ["config_value", "updated_at"], "updated_at")
    version = lake.write_version(merged, f"{out}/crawler_config")
    return spark.read.schema(merged.schema).parquet(version)


def language_dim_incremental_merge(
    spark: SparkSession, root: str, cutoff: dt.datetime = LOAD_CUTOFF, as_of: dt.datetime = NIGHTLY_AS_OF
) -> DataFrame:
    """Builds the language dimension from rows before ``cutoff``, merges the later batch, switches readers.

    A language in both keeps the lesser first-seen date, so the result equals
    the one-shot dimension.
    """
    out = new_run_dir(spark, "language_dim_incremental_merge")
    base = f"{out}/dim_language"
    rows = deduped(spark, root)
    cats = read_table(spark, root, "language_categories")
    bound = F.lit(cutoff).cast("timestamp")
    first = dims.language_dim(rows.filter(F.col("_insert_time") < bound), cats, as_of)
    v1 = lake.write_version(first, base)
    existing = spark.read.schema(first.schema).parquet(v1)
    batch = dims.language_dim(rows.filter(F.col("_insert_time") >= bound), cats, as_of)
    merged = dims.merge_language_dim(existing, batch)
    lake.write_version(merged, base)
    return spark.read.schema(first.schema).parquet(lake.current_version(spark, base))


def message_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the topics' JSON messages by type and time, so that new, changed or vanished ones are noticed."""
    use_utc(spark)
    return json_logs.field_profile(read_table(spark, root, "crawler_messages"))


def anonymize_detail_log(spark: SparkSession, root: str, secret: str = "example", out: str | None = None) -> DataFrame:
    """Writes a copy of the detail log that can be shared, with pseudonyms for people's logins, and returns it."""
    use_utc(spark)
    out = out or new_run_dir(spark, "anonymize_detail_log")
    shared = json_logs.anonymize_logins(read_table(spark, root, DETAIL_LOG), secret)
    return spark.read.schema(shared.schema).parquet(lake.write_version(shared, f"{out}/api_raw_details_shared"))
