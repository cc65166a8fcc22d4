"""Reports, dashboard queries and leaderboards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpulse.functions.columns import LONG_MIN, crawl_date, slot_start, utc_date_text
from starpulse.operators.keyed import latest_per_key


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def language_trend(daily: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per date and language: repositories, summed and average peak stars, top repo, growth rate.

    The growth rate compares with the same language's previous calendar day
    and is 0.0 when that day is missing or its total is 0 or NULL.  The lag
    runs over one row per language and date.
    """
    per_day = daily.groupBy("stat_date", "language").agg(
        F.count(F.lit(1)).alias("repo_cnt"),
        F.sum("total_stars").alias("total_stars"),
        F.avg("total_stars").alias("avg_stars"),
        F.max_by(
            F.col("repo_name"), F.struct(F.coalesce(F.col("total_stars"), F.lit(LONG_MIN)), -F.col("repo_id"))
        ).alias("top_repo"),
    ).withColumn("stat_date", F.to_date("stat_date"))
    w = Window.partitionBy("language").orderBy("stat_date")
    prev_total = F.lag("total_stars").over(w)
    prev_date = F.lag("stat_date").over(w)
    with_prev = per_day.withColumn("_prev_total", prev_total).withColumn("_prev_date", prev_date)
    rate = F.when(
        (F.datediff(F.col("stat_date"), F.col("_prev_date")) == 1)
        & F.col("_prev_total").isNotNull()
        & (F.col("_prev_total") != 0),
        (F.col("total_stars") - F.col("_prev_total")) / F.col("_prev_total"),
    ).otherwise(F.lit(0.0))
    return with_prev.select(
        "stat_date", "language", F.col("repo_cnt").cast("bigint").alias("repo_cnt"),
        F.col("total_stars").cast("bigint").alias("total_stars"), "avg_stars", "top_repo",
        rate.cast("double").alias("stars_growth_rate"), _ts(as_of).alias("etl_time"),
    )


def global_metrics(hourly: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per date: repositories seen, stars and forks added, stars per repository, hottest language, top repo.

    One pass rolls the hourly rows up to repository-days and language-days, so
    each daily figure is a small aggregate of aggregates.
    """
    h = hourly.withColumn("stat_date", F.to_date(F.substring("hour_slot", 1, 10)))
    parts = h.groupingSets([["stat_date", "repo_id"], ["stat_date", "language"]], "stat_date", "repo_id", "language").agg(
        (F.grouping("language") == 1).alias("_of_repo"),
        F.sum("stars_increment").alias("stars_added"),
        F.sum("forks_increment").alias("forks_added"),
        F.max_by("repo_name", "hour_slot").alias("repo_name"),
    )
    of_repo = F.col("_of_repo")
    days = parts.groupBy("stat_date").agg(
        F.count_if(of_repo).alias("total_trending_repos"),
        F.sum(F.when(of_repo, F.col("stars_added"))).alias("total_stars_added"),
        F.sum(F.when(of_repo, F.col("forks_added"))).alias("total_forks_added"),
        F.min_by("repo_name", F.when(of_repo, F.struct(-F.col("stars_added"), F.col("repo_id")))).alias("fastest_growing_repo"),
        F.min_by("language", F.when(~of_repo, F.struct(-F.col("stars_added"), F.col("language")))).alias("hottest_language"),
    )
    return days.select(
        "stat_date",
        F.col("total_trending_repos").cast("bigint").alias("total_trending_repos"),
        F.col("total_stars_added").cast("bigint").alias("total_stars_added"),
        F.col("total_forks_added").cast("bigint").alias("total_forks_added"),
        (F.col("total_stars_added") / F.col("total_trending_repos")).cast("double").alias("avg_daily_stars"),
        "hottest_language", "fastest_growing_repo", _ts(as_of).alias("etl_time"),
    )


def total_stars_added(metrics: DataFrame) -> DataFrame:
    """The dashboard's headline number: all stars added."""
    return metrics.agg(F.sum("total_stars_added").cast("bigint").alias("total_stars_added"))


def avg_daily_stars(metrics: DataFrame) -> DataFrame:
    """The dashboard gauge: mean over dates of the daily stars added per repository."""
    return metrics.agg(F.avg("avg_daily_stars").alias("avg_daily_stars"))


def stars_trend(hourly: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Stars added per hour slot and language over the ``days`` before ``as_of``."""
    start = as_of - dt.timedelta(days=days)
    s = slot_start(F.col("hour_slot"))
    return (
        hourly.filter((s >= _ts(start)) & (s < _ts(as_of)))
        .groupBy("hour_slot", "language")
        .agg(F.sum("stars_increment").cast("bigint").alias("stars_increment"))
    )


def language_distribution(trend: DataFrame, date: dt.date | None = None) -> DataFrame:
    """Summed daily peak stars by language, for one date or all dates, with each share.

    The share divides by the total over languages; the window runs over one
    row per language.
    """
    t = trend if date is None else trend.filter(F.col("stat_date") == F.lit(date))
    by_lang = t.groupBy("language").agg(F.sum("total_stars").cast("bigint").alias("total_stars"))
    total = F.sum("total_stars").over(Window.partitionBy())
    share = F.when(total == 0, F.lit(0.0)).otherwise(F.col("total_stars") / total)
    return by_lang.select("language", "total_stars", share.cast("double").alias("share"))


def repo_ranking(hourly: DataFrame, n: int = 100) -> DataFrame:
    """Repositories by current stars with stars added over all slots, first ``n`` rows.

    Grouped by repo name and language, as the chart does.  The limit plans as
    a per-partition top-n before a single small merge.
    """
    per_repo = hourly.groupBy("repo_name", "language").agg(
        F.max_by("current_stars", F.struct("hour_slot", "repo_id")).alias("current_stars"),
        F.sum("stars_increment").cast("bigint").alias("stars_increment"),
    )
    order = [F.col("current_stars").desc_nulls_last(), F.col("repo_name").asc_nulls_last(), F.col("language").asc_nulls_last()]
    top = per_repo.orderBy(*order).limit(n)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def _today_changes(changelog: DataFrame, as_of: dt.datetime) -> DataFrame:
    midnight = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=as_of.tzinfo)
    return changelog.filter((F.col("event_time") >= _ts(midnight)) & (F.col("event_time") <= _ts(as_of)))


def _gains(changes: DataFrame) -> DataFrame:
    return changes.groupBy("repo_id").agg(
        F.sum("stars_delta").cast("bigint").alias("stars_delta"),
        F.max_by(F.struct("repo_name", "language"), "event_time").alias("_latest"),
    ).select("repo_id", F.col("_latest.repo_name").alias("repo_name"), F.col("_latest.language").alias("language"),
             "stars_delta")


def top_repos(changelog: DataFrame, as_of: dt.datetime, n: int = 100) -> DataFrame:
    """Leaderboard of stars gained since midnight UTC, top ``n``, with a five-minute expiry."""
    gains = _gains(_today_changes(changelog, as_of))
    order = [F.col("stars_delta").desc(), F.col("repo_id").asc()]
    top = gains.orderBy(*order).limit(n)
    ranked = top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select(
        "repo_id", "repo_name", "stars_delta", "rank_no",
        _ts(as_of + dt.timedelta(minutes=5)).alias("expires_at"),
    )


def top_repos_by_language(changelog: DataFrame, as_of: dt.datetime, n: int = 100) -> DataFrame:
    """Per-language leaderboards of stars gained since midnight UTC, top ``n`` each."""
    gains = _gains(_today_changes(changelog, as_of))
    w = Window.partitionBy("language").orderBy(F.col("stars_delta").desc(), F.col("repo_id").asc())
    ranked = gains.withColumn("rank_no", F.row_number().over(w).cast("bigint")).filter(F.col("rank_no") <= n)
    return ranked.select(
        "repo_id", "repo_name", "stars_delta", "rank_no",
        _ts(as_of + dt.timedelta(minutes=5)).alias("expires_at"), "language",
    )


def repo_detail(dedup: DataFrame, as_of: dt.datetime, ids: DataFrame | None = None) -> DataFrame:
    """Latest known record per repository at ``as_of``, optionally for a set of ids."""
    rows = dedup.filter(F.col("_insert_time") <= _ts(as_of))
    if ids is not None:
        rows = rows.join(ids.select("repo_id").distinct(), "repo_id", "left_semi")
    latest = latest_per_key(rows, ["repo_id"], [F.col("_insert_time").desc(), F.col("record_id").desc()])
    return latest.select(
        "repo_id", "repo_name", "language", "stars", "forks", "open_issues", "description", "url",
        F.col("_insert_time").alias("last_seen"),
        _ts(as_of + dt.timedelta(minutes=5)).alias("expires_at"),
    )


def trending_candidates(dedup: DataFrame, created_after: str, n: int = 150) -> DataFrame:
    """Per crawl batch, repositories created after a date, by stars descending, first ``n``.

    A repository seen twice in one batch uses its latest row.
    """
    created = crawl_date(F.col("created_at"))
    rows = dedup.filter(
        created.isNotNull() & (created > F.to_date(F.lit(created_after)))
        & F.col("stars").isNotNull() & F.col("crawl_batch").isNotNull()
    )
    one = latest_per_key(rows, ["crawl_batch", "repo_id"], [F.col("_insert_time").desc(), F.col("record_id").desc()])
    w = Window.partitionBy("crawl_batch").orderBy(F.col("stars").desc(), F.col("repo_id").asc())
    ranked = one.withColumn("rank_no", F.row_number().over(w).cast("bigint")).filter(F.col("rank_no") <= n)
    return ranked.select("crawl_batch", "repo_id", "repo_name", "stars", "rank_no")


def detail_targets(candidates: DataFrame, n: int = 10, types: Sequence[str] = ("issues", "pulls")) -> DataFrame:
    """Each batch's first ``n`` candidates, once per detail type to fetch."""
    return candidates.filter(F.col("rank_no") <= n).select(
        "crawl_batch", "repo_id", "rank_no", F.explode(F.array(*[F.lit(t) for t in types])).alias("data_type")
    )


def approx_distinct_repos(dedup: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Distinct repositories per ingest date and language: a sketch, exact for small groups.

    Every group gets a HyperLogLog++ estimate (``rsd`` relative error).
    Groups whose estimate is below ``3 * exact_below`` are counted exactly from
    their (group, repo) pairs, so small counts carry no sketch error; that set
    of groups is at most one row per date and language.
    """
    rows = dedup.select(utc_date_text(F.col("_insert_time")).alias("stat_date"), "language", "repo_id")
    sketch = rows.groupBy("stat_date", "language").agg(
        F.approx_count_distinct("repo_id", rsd).alias("_estimate")
    )
    small = sketch.filter(F.col("_estimate") < 3 * exact_below).select("stat_date", "language")
    exact = (
        rows.join(small, ["stat_date", "language"], "left_semi")
        .groupBy("stat_date", "language")
        .agg(F.count_distinct("repo_id").alias("_exact"))
    )
    return sketch.join(exact, ["stat_date", "language"], "left").select(
        "stat_date", "language", F.coalesce(F.col("_exact"), F.col("_estimate")).cast("double").alias("repos")
    )


def growth_streaks(changelog: DataFrame) -> DataFrame:
    """Per repository, the longest run of consecutive UTC days with a positive net star change.

    The changelog is first summed to one row per repository and day; runs are
    found on those rows (gaps and islands: a day minus its position among the
    repository's positive days is constant along a run).  Ties between runs of
    equal length go to the earlier one.
    """
    days = changelog.groupBy("repo_id", F.to_date("event_time").alias("day")).agg(
        F.sum("stars_delta").alias("net")
    )
    positive = days.filter(F.col("net") > 0)
    w = Window.partitionBy("repo_id").orderBy("day")
    islands = positive.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("repo_id", "_run").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start"), F.max("day").alias("end"),
        F.sum("net").cast("bigint").alias("gained"),
    )
    best = runs.groupBy("repo_id").agg(
        F.min_by(F.struct("length", "start", "end", "gained"), F.struct(-F.col("length"), F.col("start"))).alias("b"),
        F.sum("length").alias("positive_days"),
    )
    return best.select(
        "repo_id",
        F.col("b.length").cast("bigint").alias("longest_streak_days"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
        F.col("b.gained").alias("streak_stars_gained"),
        F.col("positive_days").cast("bigint").alias("positive_days"),
    )


def language_share_shift(trend: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per language, its share of summed daily peak stars on ``start`` and on ``end``, and the change.

    Shares are of the day's total over languages (0.0 when that total is 0);
    a language absent on one of the days has share 0.0 there.  Both days come
    from one aggregate over the two dates; the day totals are one row per day.
    """
    two = trend.filter(F.col("stat_date").isin(F.lit(start), F.lit(end))).groupBy("stat_date", "language").agg(
        F.sum("total_stars").alias("stars")
    )
    totals = two.groupBy("stat_date").agg(F.sum("stars").alias("day_total"))
    shares = two.join(totals, "stat_date").select(
        "stat_date", "language",
        F.when(F.col("day_total") == 0, F.lit(0.0)).otherwise(F.col("stars") / F.col("day_total")).alias("share"),
    )
    per_lang = shares.groupBy("language").agg(
        F.coalesce(F.max(F.when(F.col("stat_date") == F.lit(start), F.col("share"))), F.lit(0.0)).alias("share_start"),
        F.coalesce(F.max(F.when(F.col("stat_date") == F.lit(end), F.col("share"))), F.lit(0.0)).alias("share_end"),
    )
    return per_lang.select(
        "language",
        F.lit(start).cast("date").alias("start_date"),
        F.lit(end).cast("date").alias("end_date"),
        F.col("share_start").cast("double").alias("share_start"),
        F.col("share_end").cast("double").alias("share_end"),
        (F.col("share_end") - F.col("share_start")).cast("double").alias("share_change"),
    )


def repo_churn(dedup: DataFrame) -> DataFrame:
    """Per ingest day: repositories that entered, left or stayed on the trending list since the day before.

    Presence is one row per repository and UTC ingest day.  A full outer join
    with the presence of the previous day (shifted by one) classifies each
    repository; only days that have observations are reported.  The first day
    counts every repository as entered.
    """
    seen = dedup.select("repo_id", F.to_date("_insert_time").alias("day")).distinct()
    days = seen.select("day").distinct()
    shifted = seen.select("repo_id", F.date_add("day", 1).alias("day"), F.lit(True).alias("_was"))
    both = seen.withColumn("_is", F.lit(True)).join(shifted, ["repo_id", "day"], "full_outer").join(
        days, "day", "left_semi"
    )
    return both.groupBy("day").agg(
        F.count_if(F.col("_is").isNotNull() & F.col("_was").isNull()).cast("bigint").alias("entered"),
        F.count_if(F.col("_is").isNull() & F.col("_was").isNotNull()).cast("bigint").alias("left"),
        F.count_if(F.col("_is").isNotNull() & F.col("_was").isNotNull()).cast("bigint").alias("stayed"),
    ).withColumnRenamed("day", "stat_date")
