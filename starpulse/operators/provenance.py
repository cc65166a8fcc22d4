"""Provenance of derived tables, and taking faulty crawler runs back out of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starpulse.functions.columns import utc_date_text
from starpulse.functions.json import is_json_object, typed_members
from starpulse.operators.cleaning import tiebreak
from starpulse.operators.keyed import latest_per_key, ord_latest
from starpulse.operators.snapshot import SNAPSHOT_TIEBREAK, snapshot_rows
from starpulse.schemas import OBSERVATION_BODY
from starpulse.sources.messages import TRENDING_TOPIC


def trace_snapshot(messages: DataFrame, topic: str = TRENDING_TOPIC) -> DataFrame:
    """The daily snapshot from a message topic, each row with its batch, message position and untouched text.

    Days follow the message time.  Messages that are no JSON object or have no
    integer repo_id are skipped; members of another JSON type are NULL.
    """
    rows = messages.filter((F.col("topic") == topic) & is_json_object(F.col("value"))).select(
        typed_members(F.col("value"), OBSERVATION_BODY).alias("body"), "shard", "offset_no", "msg_time", "value"
    ).select(
        "body.repo_id", utc_date_text(F.col("msg_time")).alias("snapshot_date"), "body.repo_name", "body.stars", "body.record_id",
        F.col("body.crawl_batch").alias("source_batch"), "shard", "offset_no",
        F.col("value").alias("raw_json"), F.col("msg_time").alias("etl_time"),
    ).filter(F.col("repo_id").isNotNull())
    order = [*ord_latest("etl_time", "record_id"), F.col("shard").desc(), F.col("offset_no").desc()]
    return latest_per_key(rows, ["repo_id", "snapshot_date"], order)


def latest_with_batch(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Latest row per key, ties to the greatest crawl batch, which it names as ``source_batch``."""
    order = [*ord_latest(time, "_record_id"), F.col("crawl_batch").desc_nulls_last(), *tiebreak(
        [c for c in rows.columns if c not in (*keys, time, "_record_id", "crawl_batch")])]
    return latest_per_key(rows, keys, order).withColumnRenamed("crawl_batch", "source_batch")


def dedupe_with_batch(obs: DataFrame) -> DataFrame:
    """One row per record id, the earliest delivery; ties to more stars, then to the greatest crawl batch."""
    keyed = obs.filter(F.col("record_id").isNotNull() & F.col("repo_id").isNotNull() & F.col("_insert_time").isNotNull())
    return latest_per_key(keyed, ["record_id"], [
        F.col("_insert_time").asc(), F.col("stars").desc_nulls_last(), F.col("crawl_batch").desc_nulls_last()])


def batch_row_counts(derived: DataFrame, source: str, target: str) -> DataFrame:
    """How many rows of a derived table each source batch supplied; rows without a batch count under NULL."""
    return derived.groupBy(F.col("source_batch").alias("batch_id")).agg(F.count(F.lit(1)).alias("row_cnt")).select(
        F.lit(source).alias("source_table"), F.lit(target).alias("target_table"), F.lit("ETL").alias("relation"),
        "batch_id", "row_cnt",
    )


def crawler_run() -> Column:
    """The crawler run of a row: its batch id up to the first '_'."""
    return F.substring_index("crawl_batch", "_", 1)


def snapshot_by_stars(obs: DataFrame) -> DataFrame:
    """The daily snapshot, rows of equal time and record id settled by more stars."""
    order = [*ord_latest("etl_time", "_record_id"), F.col("stars").desc_nulls_last(), *tiebreak(SNAPSHOT_TIEBREAK)]
    return latest_per_key(snapshot_rows(obs), ["repo_id", "snapshot_date"], order)


def rows_of_touched_days(obs: DataFrame, retracted: DataFrame) -> DataFrame:
    """All observations of the repository-days that the retracted rows belong to."""
    def day(df: DataFrame) -> DataFrame:
        return df.withColumn("_day", utc_date_text(F.col("_insert_time")))

    return day(obs).join(day(retracted).select("repo_id", "_day").distinct(), ["repo_id", "_day"], "left_semi").drop("_day")


def retraction_effects(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stars of each touched repository-day with and without the retracted rows; ``removed`` when none is left."""
    left = after.select("repo_id", "snapshot_date", F.col("stars").alias("stars_after"), F.lit(False).alias("removed"))
    return before.select("repo_id", "snapshot_date", F.col("stars").alias("stars_before")).join(
        left, ["repo_id", "snapshot_date"], "left"
    ).select("repo_id", "snapshot_date", "stars_before", "stars_after", F.coalesce("removed", F.lit(True)).alias("removed"))
