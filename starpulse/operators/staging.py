"""Nightly staging models, dated by crawl time.

These reproduce the nightly models as written, including their quirks:
staging takes each column's own daily maximum (a row can mix polls), the
repository dimension has one row per attribute combination with a doubled
owner in ``full_name``, and the 'hourly' fact is daily with ranks that span
every date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpulse.operators.cleaning import tiebreak
from starpulse.operators.keyed import distributed_row_number
from starpulse.schemas import STAGING_COLUMNS

STAGED_MAX_COLUMNS = [
    "repo_name", "language", "stars", "forks", "topics", "description", "url",
    "owner", "license", "is_fork",
]


def stage_repo_daily(staged: DataFrame) -> DataFrame:
    """One row per (repo_id, snapshot_date); each other column is its own maximum.

    NULL keys form their own groups.  Strings compare in binary order, arrays
    element by element, booleans with true above false, NULLs ignored.  The
    aggregate is partial on the map side, so a hot repository costs one row per
    input partition and day in the shuffle.
    """
    return staged.groupBy("repo_id", "snapshot_date").agg(
        *[F.max(c).alias(c) for c in STAGED_MAX_COLUMNS],
        F.max("source_batch").alias("source_batch"),
    ).select(*STAGING_COLUMNS)


def best_row_per_day(staged: DataFrame) -> DataFrame:
    """The highest-star observation per repository and crawl date.

    NULL stars rank lowest; ties go to the earliest (_insert_time, record_id),
    NULL record_id first.
    """
    keyed = staged.filter(F.col("repo_id").isNotNull() & F.col("snapshot_date").isNotNull())
    w = Window.partitionBy("repo_id", "snapshot_date").orderBy(
        F.col("stars").desc_nulls_last(), F.col("_insert_time").asc(), F.col("record_id").asc_nulls_first(),
        *tiebreak(["forks"]),
    )
    return (
        keyed.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("repo_id", "snapshot_date", "record_id", "stars", "forks", "_insert_time")
    )


def repo_dim_versions(staging: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The nightly dimension as written: one row per distinct attribute combination.

    ``full_name`` is owner + '/' + repo_name, which doubles the owner because
    ``repo_name`` already holds 'owner/name'.
    """
    attrs = ["repo_id", "repo_name", "owner", "description", "url", "topics", "license", "is_fork"]
    return (
        staging.groupBy(*attrs)
        .agg(F.min("snapshot_date").alias("first_trending_date"))
        .select(
            "repo_id", "repo_name", "owner",
            F.concat(F.col("owner"), F.lit("/"), F.col("repo_name")).alias("full_name"),
            "description", "url", "topics", "license", "is_fork", "first_trending_date",
            F.lit(as_of).cast("timestamp").alias("etl_time"),
        )
    )


def fact_repo_hourly(staging: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The nightly 'hourly' fact as written: one '<date>/00' slot per repository-day.

    Staging is already unique per repository and day, so the increments are
    0 (NULL without stars).  Ranks number all rows together across dates,
    ties by repo_id then hour_slot.
    """
    daily = staging.groupBy("repo_id", "repo_name", "language", "snapshot_date").agg(
        F.max("stars").alias("current_stars"),
        (F.max("stars") - F.min("stars")).alias("stars_increment"),
        (F.max("forks") - F.min("forks")).alias("forks_increment"),
    ).withColumn("hour_slot", F.concat(F.date_format("snapshot_date", "yyyy-MM-dd"), F.lit("/00")))
    order = [
        F.col("current_stars").desc_nulls_last(),
        F.col("repo_id").asc_nulls_first(),
        F.col("hour_slot").asc_nulls_first(),
        F.col("repo_name").asc_nulls_first(),
    ]
    ranked = distributed_row_number(daily, order, (), "rank_by_stars")
    ranked = distributed_row_number(ranked, order, ("language",), "rank_by_language")
    return ranked.select(
        "repo_id", "repo_name", "language", "hour_slot", "current_stars", "stars_increment",
        "forks_increment", "rank_by_stars", "rank_by_language",
        F.lit(as_of).cast("timestamp").alias("etl_time"),
    )


def rank_overall(staging: DataFrame) -> DataFrame:
    """Number every repository-day 1..n by stars (NULL last), ties repo_id then date."""
    keyed = staging.filter(F.col("repo_id").isNotNull() & F.col("snapshot_date").isNotNull()).select(
        "repo_id", "snapshot_date", "stars"
    )
    order = [F.col("stars").desc_nulls_last(), F.col("repo_id").asc(), F.col("snapshot_date").asc()]
    return distributed_row_number(keyed, order, (), "rank_by_stars")


def rank_within_language(staging: DataFrame) -> DataFrame:
    """Number repository-days 1..n within each language, by stars (NULL last), ties repo_id then date.

    A dominant language is split over several tasks by the range partitioning.
    """
    keyed = staging.filter(F.col("repo_id").isNotNull() & F.col("snapshot_date").isNotNull()).select(
        "repo_id", "snapshot_date", "language", "stars"
    )
    order = [F.col("stars").desc_nulls_last(), F.col("repo_id").asc(), F.col("snapshot_date").asc()]
    return distributed_row_number(keyed, order, ("language",), "rank_by_language")


def on_time(hour: int = 0, minute: int = 30):
    """Whether a staged row had arrived when the nightly run first published its crawl date, on the next day."""
    run = F.col("snapshot_date").cast("timestamp") + F.expr(f"interval 1 day {hour} hours {minute} minutes")
    return F.col("_insert_time") < run


def nightly_restatements(staged: DataFrame) -> DataFrame:
    """Repository-days whose first published stars or forks were missing or wrong because rows arrived late.

    ``settled_at`` is when the rows seen so far first gave both final values.
    One aggregate per repository and day; redelivered rows change nothing.
    """
    def reached(column: str):
        """Arrival of the first row that has the final value; NULL when there is no value."""
        return F.min(F.when(F.col(column).isNotNull(), F.struct(-F.col(column), "_insert_time")))["_insert_time"]

    early = on_time()
    days = staged.filter(F.col("repo_id").isNotNull() & F.col("snapshot_date").isNotNull()).groupBy("repo_id", "snapshot_date").agg(
        (~F.bool_or(early)).alias("missing"),
        F.max(F.when(early, F.col("stars"))).alias("stars_published"), F.max("stars").alias("stars_final"),
        F.max(F.when(early, F.col("forks"))).alias("forks_published"), F.max("forks").alias("forks_final"),
        F.greatest(F.min("_insert_time"), reached("stars"), reached("forks")).alias("settled_at"),
    )
    same = F.col("stars_published").eqNullSafe(F.col("stars_final")) & F.col("forks_published").eqNullSafe(F.col("forks_final"))
    return days.filter(F.col("missing") | ~same)
