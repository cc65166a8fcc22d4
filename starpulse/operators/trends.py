"""Growth alerts and trends from cumulative star counts: surging repositories, rising topics.

Gains between observations add up to a difference of two counts.  So a gain
over any span needs a repository's last count before and in the span only,
which one aggregate with map-side partial results gives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpulse.operators.keyed import distributed_row_number



def daily_gains(dedup: DataFrame) -> DataFrame:
    """Stars gained per repository and UTC ingest date, with a name it had that day.

    Rows without stars are ignored and dates without rows do not exist.  The
    first date of a repository counts from its first observation.
    """
    seen = F.struct("_insert_time", "record_id")
    days = dedup.filter(F.col("stars").isNotNull()).groupBy(
        "repo_id", F.to_date("_insert_time").alias("stat_date")
    ).agg(
        F.min_by("stars", seen).alias("first_stars"), F.max_by("stars", seen).alias("last_stars"),
        F.max("repo_name").alias("repo_name"),
    )
    before = F.lag("last_stars").over(Window.partitionBy("repo_id").orderBy("stat_date"))
    return days.select(
        "repo_id", "stat_date", "repo_name",
        (F.col("last_stars") - F.coalesce(before, F.col("first_stars"))).alias("stars_gained"),
    )


def star_surges(dedup: DataFrame, factor: float = 3.0, days: int = 7) -> DataFrame:
    """Days on which a repository gained at least ``factor`` times its usual daily gain.

    The usual gain is the median over its dates among the ``days`` calendar
    days before; days without one, or with one that is not positive, give no row.
    """
    gains = daily_gains(dedup)
    lately = Window.partitionBy("repo_id").orderBy(F.unix_date("stat_date")).rangeBetween(-days, -1)
    usual = F.percentile("stars_gained", F.lit(0.5)).over(lately)
    return gains.withColumn("usual_gain", usual).filter(
        (F.col("usual_gain") > 0) & (F.col("stars_gained") >= F.lit(float(factor)) * F.col("usual_gain"))
    ).select(
        "repo_id", "stat_date", "repo_name", "stars_gained", "usual_gain",
        (F.col("stars_gained") / F.col("usual_gain")).alias("surge"),
    )


def current_topics(obs: DataFrame) -> DataFrame:
    """One row per repository and distinct topic of its latest row that has a topic list."""
    latest = obs.filter(
        F.col("repo_id").isNotNull() & F.col("_insert_time").isNotNull() & F.col("topics").isNotNull()
    ).groupBy("repo_id").agg(F.max_by("topics", F.struct("_insert_time", "record_id", "topics")).alias("topics"))
    topic = F.explode(F.array_distinct(F.filter("topics", lambda t: t.isNotNull())))
    return latest.select("repo_id", topic.alias("topic"))


def rising_topics(obs: DataFrame, dedup: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Topics by how much more stars their repositories gained in the last ``days`` days than in those before.

    ``obs`` are the raw rows and ``dedup`` the deduplicated ones, both up to
    ``as_of``.  A repository counts in full for each of its topics.
    """
    seen = F.struct("_insert_time", "record_id")

    def stars_at(days_back: int):
        bound = F.lit(as_of - dt.timedelta(days=days_back)).cast("timestamp")
        return F.max_by(F.when(F.col("_insert_time") <= bound, F.col("stars")),
                        F.when(F.col("_insert_time") <= bound, seen))

    per_repo = dedup.filter(F.col("stars").isNotNull()).groupBy("repo_id").agg(
        F.min_by("stars", seen).alias("first"), F.max_by("stars", seen).alias("now"),
        stars_at(days).alias("then"), stars_at(2 * days).alias("earlier"),
    )
    then, earlier = F.coalesce("then", "first"), F.coalesce("earlier", "first")
    gains = per_repo.select("repo_id", (F.col("now") - then).alias("gained"), (then - earlier).alias("gained_before"))
    topics = current_topics(obs).join(gains, "repo_id", "left").groupBy("topic").agg(
        F.count(F.lit(1)).alias("repo_cnt"),
        F.coalesce(F.sum("gained"), F.lit(0)).alias("stars_gained"),
        F.coalesce(F.sum("gained_before"), F.lit(0)).alias("stars_gained_before"),
    ).withColumn("change", F.col("stars_gained") - F.col("stars_gained_before"))
    return distributed_row_number(topics, [F.col("change").desc(), F.col("topic").asc()], name="rank_no")
