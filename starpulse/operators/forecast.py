"""Star forecasts: each repository's recent growth carried forward, damped as past periods taught."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 7
HISTORY_DAYS = 21
DAY = 86400.0


def growth_until(dedup: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per repository seen up to ``as_of``: its stars then, and the gain that its recent growth promises.

    The promise is the mean daily gain over the last ``HISTORY_DAYS`` days
    times the days from the last sighting to the end of the forecast.
    ``history`` says how much stands behind it: 0 for a single sighting, whose
    promise is one percent of its stars a day, else 1 to 3 for a span under one
    day, under four days, or longer.
    """
    bound = F.lit(as_of).cast("timestamp")
    recent = F.col("_insert_time") > F.lit(as_of - dt.timedelta(days=HISTORY_DAYS)).cast("timestamp")
    seen = F.struct("_insert_time", "record_id")
    sightings = dedup.filter((F.col("_insert_time") <= bound) & F.col("stars").isNotNull())
    repos = sightings.groupBy("repo_id").agg(
        F.max_by(F.struct("stars", "_insert_time"), seen).alias("last"),
        F.min_by(F.when(recent, F.struct("stars", "_insert_time")), F.when(recent, seen)).alias("first"))
    seconds = lambda t: F.unix_micros(t) / 1e6
    span = F.coalesce((seconds(F.col("last._insert_time")) - seconds(F.col("first._insert_time"))) / DAY, F.lit(0.0))
    ahead = F.least(HORIZON_DAYS + (seconds(bound) - seconds(F.col("last._insert_time"))) / DAY, F.lit(float(HORIZON_DAYS + HISTORY_DAYS)))
    daily = F.when(span > 0, (F.col("last.stars") - F.col("first.stars")) / span).otherwise(F.col("last.stars") * 0.01)
    history = F.when(span <= 0, 0).when(span < 1, 1).when(span < 4, 2).otherwise(3)
    return repos.select("repo_id", F.col("last.stars").alias("current_stars"), (daily * ahead).alias("promised"), history.alias("history"))


def with_actual(growth: DataFrame, dedup: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Adds the stars of each repository's last sighting on the forecast's last day; others are dropped."""
    end = as_of + dt.timedelta(days=HORIZON_DAYS)
    last_day = dedup.filter(
        (F.col("_insert_time") > F.lit(end - dt.timedelta(days=1)).cast("timestamp"))
        & (F.col("_insert_time") <= F.lit(end).cast("timestamp")) & F.col("stars").isNotNull())
    return growth.join(last_day.groupBy("repo_id").agg(F.max_by("stars", F.struct("_insert_time", "record_id")).alias("actual")), "repo_id")


def learn_damping(dedup: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per ``history`` class, the share of the promised gain that came true in the period that ends at ``as_of``.

    It is the least-squares factor, held between 0 and 1.5.
    """
    start = as_of - dt.timedelta(days=HORIZON_DAYS)
    past = with_actual(growth_until(dedup, start), dedup, start)
    came, promised = F.col("actual") - F.col("current_stars"), F.col("promised")
    factor = F.sum(came * promised) / F.nullif(F.sum(promised * promised), F.lit(0.0))
    return past.groupBy("history").agg(F.greatest(F.lit(0.0), F.least(factor, F.lit(1.5))).alias("damping"), F.count("*").alias("repos")).withColumn(
        "learned_until", F.lit(as_of).cast("timestamp"))


def apply_damping(growth: DataFrame, model: DataFrame) -> DataFrame:
    """Forecasts from the growth and a learned model; a class it does not know keeps its promise, a single sighting its stars."""
    factor = F.coalesce("damping", F.when(F.col("history") == 0, 0.0).otherwise(1.0))
    stars = F.greatest(F.round(F.col("current_stars") + factor * F.col("promised")).cast("bigint"), F.lit(0).cast("bigint"))
    return growth.join(F.broadcast(model.select("history", "damping")), "history", "left").withColumn("forecast_stars", stars)


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """One row: repositories compared, the forecasts' total error, and that of expecting no growth."""
    return forecasts.agg(
        F.count("*").alias("repos"), F.sum(F.abs(F.col("forecast_stars") - F.col("actual"))).alias("error"),
        F.sum(F.abs(F.col("current_stars") - F.col("actual"))).alias("error_without_growth"))
