"""Dimensions: the corrected repository dimension and the language dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpulse.functions.columns import language_id, utc_date_text
from starpulse.schemas import REPO_DIM_COLUMNS

REPO_ATTRS = ["repo_name", "owner", "description", "url", "topics", "license", "is_fork", "created_at"]


def repo_dim_scd1(dedup: DataFrame, as_of: dt.datetime, *extra: str) -> DataFrame:
    """One current row per repository: latest attributes, with ``extra`` ones, and first ingest date.

    A single aggregate per repository (latest row by (_insert_time, record_id)
    and earliest ingest time); it combines partially on the map side, so a
    repository seen in every poll costs one row per input partition.
    """
    per_repo = dedup.groupBy("repo_id").agg(
        F.max_by(F.struct(*REPO_ATTRS, *extra), F.struct("_insert_time", "record_id")).alias("_latest"),
        F.min("_insert_time").alias("_first_seen"),
    )
    return per_repo.select(
        "repo_id",
        *[F.col("_latest")[c].alias(c) for c in [*REPO_ATTRS, *extra]],
        utc_date_text(F.col("_first_seen")).alias("first_trending_date"),
    ).select(
        "repo_id", "repo_name", "owner",
        F.col("repo_name").alias("full_name"),
        "description", "url", "topics", "license",
        F.lit(None).cast("boolean").alias("is_archived"),
        "is_fork", "created_at", "first_trending_date",
        F.lit(as_of).cast("timestamp").alias("etl_time"), *extra,
    )


def merge_repo_dim(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a newer batch's dimension rows into an existing dimension.

    Repositories in the batch take its attributes; the first date is the lesser
    of the two.  Repositories only in one side are kept as they are.
    """
    old = existing.select("repo_id", F.col("first_trending_date").alias("_old_first"), F.lit(True).alias("_in_old"))
    merged = batch.withColumn("_in_new", F.lit(True)).join(old, "repo_id", "full_outer")
    from_new = merged.filter(F.col("_in_new")).withColumn(
        "first_trending_date", F.least(F.col("first_trending_date"), F.col("_old_first"))
    ).select(*REPO_DIM_COLUMNS)
    only_old = existing.join(batch.select("repo_id"), "repo_id", "left_anti").select(*REPO_DIM_COLUMNS)
    return from_new.unionByName(only_old)


def language_dim(dedup: DataFrame, categories: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per language seen (exact text), hashed id, caller category, first ingest date.

    Languages missing from ``categories`` get 'Other' and not mainstream.
    """
    langs = dedup.groupBy("language").agg(F.min("_insert_time").alias("_first"))
    cats = categories.select(
        F.col("language_name").alias("_cat_name"), F.col("category").alias("_cat"),
        F.col("is_mainstream").alias("_main"),
    )
    joined = langs.join(cats, F.col("language") == F.col("_cat_name"), "left")
    return joined.select(
        language_id(F.col("language")).alias("language_id"),
        F.col("language").alias("language_name"),
        F.coalesce(F.col("_cat"), F.lit("Other")).alias("category"),
        F.coalesce(F.col("_main"), F.lit(False)).alias("is_mainstream"),
        utc_date_text(F.col("_first")).alias("first_seen_date"),
        F.lit(as_of).cast("timestamp").alias("etl_time"),
    )


def merge_language_dim(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Incremental language dimension: batch attributes, the lesser first-seen date."""
    old = existing.select("language_name", F.col("first_seen_date").alias("_old_first"))
    new = batch.join(old, "language_name", "left").withColumn(
        "first_seen_date", F.least(F.col("first_seen_date"), F.col("_old_first"))
    ).drop("_old_first")
    only_old = existing.join(batch.select("language_name"), "language_name", "left_anti")
    return new.select(*existing.columns).unionByName(only_old)


def enrich_with_dims(dedup: DataFrame, categories: DataFrame) -> DataFrame:
    """Observations with first trending date, language category and mainstream flag.

    The first dates are one aggregate row per repository joined back; AQE
    broadcasts them when small and splits a hot repository's partition
    otherwise.  No row is dropped for lack of a match.
    """
    firsts = dedup.groupBy("repo_id").agg(utc_date_text(F.min("_insert_time")).alias("first_trending_date"))
    cats = categories.select(
        F.col("language_name").alias("_cat_name"), F.col("category").alias("_cat"),
        F.col("is_mainstream").alias("_main"),
    )
    out = dedup.join(firsts, "repo_id", "left").join(cats, F.col("language") == F.col("_cat_name"), "left")
    return out.select(
        "record_id", "repo_id", "language", "stars", "_insert_time", "first_trending_date",
        F.coalesce(F.col("_cat"), F.lit("Other")).alias("category"),
        F.coalesce(F.col("_main"), F.lit(False)).alias("is_mainstream"),
    )
