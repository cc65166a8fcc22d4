"""Histories of values that crawls sighted: repository names, states of issues and pull requests.

They follow the crawl clock, so redelivered and late rows change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starpulse.functions.columns import parse_iso_timestamp, utc_date_text
from starpulse.functions.json import array_elements, integer_member, text_member
from starpulse.operators.details import DETAIL_TYPES
from starpulse.operators.keyed import with_previous


def value_changes(sightings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each change of ``value`` between consecutive sightings of a key, by ``seen_at``.

    Returns the keys, the value before and after, and both sighting times.  Of
    several values at one time the greatest counts.  First sightings are no change.
    """
    each = sightings.groupBy(*keys, "seen_at").agg(F.max("value").alias("value"))
    each = each.withColumn("_day", utc_date_text(F.col("seen_at")))
    steps = with_previous(each, keys, "_day", ["seen_at"], ["value", "seen_at"])
    return steps.filter(F.col("value") != F.col("prev_value")).select(
        *keys, F.col("prev_value").alias("before"), F.col("value").alias("after"),
        F.col("prev_seen_at").alias("seen_before"), F.col("seen_at").alias("seen_after"),
    )


def repo_renames(obs: DataFrame) -> DataFrame:
    """Repositories that changed their name or owner, with the times around it and the name they have now.

    Rows without repo_id, repo_name or a readable crawl time are skipped.
    """
    names = obs.select(
        "repo_id", F.col("repo_name").alias("value"), parse_iso_timestamp(F.col("event_time")).alias("seen_at")
    ).filter(F.col("repo_id").isNotNull() & F.col("value").isNotNull() & F.col("seen_at").isNotNull())
    now = names.groupBy("repo_id").agg(F.max_by("value", F.struct("seen_at", "value")).alias("current_name"))

    def owner(name: str) -> Column:
        return F.substring_index(name, "/", 1)

    return value_changes(names, ["repo_id"]).join(now, "repo_id").select(
        "repo_id", F.col("before").alias("name_before"), F.col("after").alias("name_after"),
        (owner("before") != owner("after")).alias("owner_changed"),
        F.col("seen_before").alias("last_seen_before"), F.col("seen_after").alias("first_seen_after"), "current_name",
    )


def detail_item_state_changes(details: DataFrame) -> DataFrame:
    """Each time an issue or pull request changed state between two consecutive sightings.

    Usable rows have a repo_id, a known data type, a readable crawl time and a
    payload that is one JSON array; elements without an integer id or a text
    state are skipped.
    """
    usable = details.withColumn("seen_at", parse_iso_timestamp(F.col("event_time"))).filter(
        F.col("repo_id").isNotNull() & F.col("data_type").isin(*DETAIL_TYPES) & F.col("seen_at").isNotNull()
    )
    sightings = usable.select("repo_id", "data_type", "seen_at", F.explode(array_elements(F.col("payload"))).alias("item")).select(
        "repo_id", "data_type", "seen_at",
        integer_member(F.col("item"), "id").alias("item_id"), text_member(F.col("item"), "state").alias("value"),
    ).filter(F.col("item_id").isNotNull() & F.col("value").isNotNull())
    return value_changes(sightings, ["repo_id", "data_type", "item_id"]).select(
        "repo_id", "data_type", "item_id", F.col("before").alias("state_before"), F.col("after").alias("state_after"),
        "seen_before", "seen_after",
    )


def trending_stays(obs: DataFrame, gap: str = "24 hours") -> DataFrame:
    """Each repository's unbroken stays on the trending list, by crawl time.

    A sighting more than ``gap`` after the previous one starts a new stay.  A
    day's sightings of a repository are summed up per stay first, so only those
    sums of a repository come together.
    """
    length = F.expr(f"interval {gap}")
    sightings = obs.select("repo_id", parse_iso_timestamp(F.col("event_time")).alias("seen_at"), "stars").filter(
        F.col("repo_id").isNotNull() & F.col("seen_at").isNotNull()
    ).groupBy("repo_id", "seen_at").agg(F.max("stars").alias("stars")).withColumn("_day", utc_date_text(F.col("seen_at")))
    steps = with_previous(sightings, ["repo_id"], "_day", ["seen_at"], ["seen_at"])
    starts = F.when(F.col("prev_seen_at").isNull() | (F.col("seen_at") > F.col("prev_seen_at") + length), 1).otherwise(0)
    in_day = F.sum("starts").over(Window.partitionBy("repo_id", "_day").orderBy("seen_at"))
    with_stars = F.col("stars").isNotNull()
    pieces = steps.withColumn("starts", starts).withColumn("piece", in_day).groupBy("repo_id", "_day", "piece").agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"), F.count(F.lit(1)).alias("sightings"),
        F.max("starts").alias("starts"),
        F.min(F.when(with_stars, F.struct("seen_at", "stars"))).alias("first_stars"),
        F.max(F.when(with_stars, F.struct("seen_at", "stars"))).alias("last_stars"),
    )
    in_time = Window.partitionBy("repo_id").orderBy("first_seen")
    stays = pieces.withColumn("stay_no", F.sum("starts").over(in_time)).groupBy("repo_id", "stay_no").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings"),
        (F.max("last_stars")["stars"] - F.min("first_stars")["stars"]).alias("stars_gained"),
    )
    newest = sightings.agg(F.max("seen_at")).first()[0]
    away = F.unix_micros("first_seen") - F.unix_micros(F.lag("last_seen").over(in_time))
    return stays.select(
        "repo_id", "stay_no", "first_seen", "last_seen", "sightings", "stars_gained",
        F.floor(away / F.lit(1_000_000)).alias("away_seconds"),
        (F.col("last_seen") + length >= F.lit(newest).cast("timestamp")).alias("ongoing"),
    )
