"""Jobs that look for news in the crawled data: surges, topics, renames, contributors, forecasts, search."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpulse.operators import communities, dims, forecast, histories, responses, text_search, trends
from starpulse.operators.cleaning import dedupe_records
from starpulse.plans.common import DASHBOARD_AS_OF, DETAIL_LOG, FORECAST_AS_OF, NIGHTLY_AS_OF, RAW_LOG, deduped, observations
from starpulse.session import materialize, new_run_dir, use_utc
from starpulse.sources import lake
from starpulse.sources.tables import read_table

SEARCH_PHRASES = ("local agent", "rust compiler", "Outil léger")


def star_surges(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    """Days on which a repository gained far more stars than it usually does."""
    return trends.star_surges(deduped(spark, root), factor)


def rising_topics(spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Topics ranked by how much more star growth they drew in the last seven days than in the seven before."""
    obs = observations(spark, root).filter(F.col("_insert_time") <= F.lit(as_of).cast("timestamp"))
    return trends.rising_topics(obs, dedupe_records(obs), as_of)


def repo_renames(spark: SparkSession, root: str) -> DataFrame:
    """Repositories renamed or moved to another owner, with the current name to follow."""
    use_utc(spark)
    return histories.repo_renames(read_table(spark, root, RAW_LOG))


def trending_stays(spark: SparkSession, root: str, gap: str = "24 hours") -> DataFrame:
    """Each repository's unbroken stays on the trending list, with what it gained and how long it was away."""
    use_utc(spark)
    return histories.trending_stays(read_table(spark, root, RAW_LOG), gap)


def detail_item_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of state of an issue or pull request between two consecutive sightings."""
    use_utc(spark)
    return histories.detail_item_state_changes(read_table(spark, root, DETAIL_LOG))


def crawl_health_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of usable, rate-limited, failed and unreadable responses per kind of request."""
    use_utc(spark)
    return responses.crawl_health_hourly(read_table(spark, root, "search_pages"), read_table(spark, root, "detail_responses"))


def repo_contributors_current(spark: SparkSession, root: str) -> DataFrame:
    """Current contributors of each repository with their share of the contributions."""
    use_utc(spark)
    return responses.repo_contributors_current(read_table(spark, root, "detail_responses"))


def developer_communities(spark: SparkSession, root: str) -> DataFrame:
    """Groups of repositories connected through shared contributors, directly or by way of others."""
    return communities.developer_communities(repo_contributors_current(spark, root))


def repo_text_search(
    spark: SparkSession, root: str, phrases: tuple[str, ...] = SEARCH_PHRASES, n: int = 20, out: str | None = None
) -> DataFrame:
    """Writes the word index of the current repository dimension and answers search phrases from it.

    ``text_search.search`` answers later phrases from the index under ``out``.
    """
    out = out or new_run_dir(spark, "repo_text_search")
    text_search.write_index(dims.repo_dim_scd1(deduped(spark, root), NIGHTLY_AS_OF), out)
    return text_search.search(spark, out, list(phrases), n)


def forecast_stars_7d(
    spark: SparkSession, root: str, as_of: dt.datetime = FORECAST_AS_OF, out: str | None = None
) -> DataFrame:
    """Each repository's expected stars seven days after ``as_of``, from what was known then.

    The learned damping is saved under ``out``; a later run with the same
    folder uses it unless it was learned after that run's ``as_of``.  When it
    learns, the run also logs the error over the last seven days before
    ``as_of``, forecast with a damping learned from the time before them.
    """
    out = out or new_run_dir(spark, "forecast_stars_7d")
    known = deduped(spark, root).filter(F.col("_insert_time") <= F.lit(as_of).cast("timestamp"))
    known = materialize(known.select("repo_id", "record_id", "stars", "_insert_time"), "sightings")
    saved = lake.current_version(spark, f"{out}/damping")
    usable = saved and not spark.read.parquet(saved).filter(F.col("learned_until") > F.lit(as_of).cast("timestamp")).take(1)
    if not usable:
        week_ago = as_of - dt.timedelta(days=forecast.HORIZON_DAYS)
        tried = forecast.apply_damping(forecast.growth_until(known, week_ago), forecast.learn_damping(known, week_ago))
        error = forecast.forecast_error(forecast.with_actual(tried, known, week_ago))
        lake.append(error.withColumn("as_of", F.lit(week_ago).cast("timestamp")), f"{out}/errors")
        saved = lake.write_version(forecast.learn_damping(known, as_of), f"{out}/damping")
    forecasts = forecast.apply_damping(forecast.growth_until(known, as_of), spark.read.parquet(saved))
    return forecasts.select("repo_id", "current_stars", "forecast_stars")
