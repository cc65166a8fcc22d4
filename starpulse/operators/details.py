"""Issue and pull-request payloads: items, their latest versions and daily metrics.

A detail record's payload is a JSON array of up to five items, the newest at
crawl time; the same item reappears in later polls with its state changed.
Items are exploded from the payload and keyed by (repo_id, data_type, id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starpulse.functions.columns import parse_iso_timestamp, utc_date_text
from starpulse.functions.json import is_single_json
from starpulse.schemas import DETAIL_ITEM

DETAIL_TYPES = ("issues", "pulls")


def payload_items(details: DataFrame) -> DataFrame:
    """One row per item of every usable detail record.

    Usable: repo_id and _insert_time present, data_type 'issues' or 'pulls',
    and a payload that is a JSON array and nothing else.  Elements that are no
    objects, and items without an id, are skipped.
    """
    parsed = details.filter(
        F.col("repo_id").isNotNull() & F.col("_insert_time").isNotNull()
        & F.col("data_type").isin(*DETAIL_TYPES)
        & F.col("payload").rlike(r"^\s*\[") & is_single_json(F.col("payload"))
    ).withColumn("_texts", F.from_json("payload", "array<string>"))
    return (
        parsed.select("record_id", "repo_id", "data_type", "_insert_time", F.explode("_texts").alias("_text"))
        .withColumn("item", F.from_json("_text", DETAIL_ITEM))
        .filter(F.col("item.id").isNotNull())
        .select(
            "record_id", "repo_id", "data_type", "_insert_time",
            F.col("item.id").alias("item_id"),
            F.col("item.number").alias("number"),
            F.col("item.state").alias("state"),
            F.col("item.user.login").alias("login"),
            F.col("item.created_at").alias("created_at"),
            F.col("item.closed_at").alias("closed_at"),
        )
    )


def _version():
    return F.struct(F.col("_insert_time"), F.col("record_id"))

_ITEM_FIELDS = ["number", "state", "login", "created_at", "closed_at"]


def latest_items(items: DataFrame) -> DataFrame:
    """Current version of every item, with first and last sighting.

    One aggregate per item key: the fields of the row with the greatest
    (_insert_time, record_id), and the least and greatest _insert_time.
    """
    per_item = items.groupBy("repo_id", "data_type", "item_id").agg(
        F.max_by(F.struct(*_ITEM_FIELDS), _version()).alias("_v"),
        F.min("_insert_time").alias("first_seen"),
        F.max("_insert_time").alias("last_seen"),
    )
    return per_item.select(
        "repo_id", "data_type", "item_id", *[F.col("_v")[c].alias(c) for c in _ITEM_FIELDS], "first_seen", "last_seen"
    )


def detail_metrics(items: DataFrame) -> DataFrame:
    """Per repository and ingest day: closed issues, distinct authors and mean hours to close.

    Each item counts once per day, in its latest version of that day.  The
    mean covers closed issues whose two times parse; NULL when there are none.
    """
    daily = items.withColumn("stat_date", utc_date_text(F.col("_insert_time"))).groupBy(
        "repo_id", "stat_date", "data_type", "item_id"
    ).agg(F.max_by(F.struct("state", "login", "created_at", "closed_at"), _version()).alias("_v"))
    created = parse_iso_timestamp(F.col("_v.created_at"))
    closed = parse_iso_timestamp(F.col("_v.closed_at"))
    is_closed_issue = (F.col("data_type") == "issues") & (F.col("_v.state") == "closed")
    hours = F.when(
        is_closed_issue & created.isNotNull() & closed.isNotNull(),
        (F.unix_micros(closed) - F.unix_micros(created)) / F.lit(3_600_000_000.0),
    )
    return daily.groupBy("repo_id", "stat_date").agg(
        F.count_if(is_closed_issue).cast("bigint").alias("closed_issues"),
        F.count_distinct(F.col("_v.login")).cast("bigint").alias("contributor_count"),
        F.avg(hours).alias("avg_response_hours"),
    )
