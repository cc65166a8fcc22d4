"""Landed API responses shaped into observation and detail records.

The crawler's per-item logic runs here as Spark jobs over responses already
landed as files: search pages are flattened to observation records with the
crawler's defaults, ids and batch stamps, and successful issue and pull
responses become detail records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starpulse.functions.json import is_json_object
from starpulse.functions.columns import crawl_batch_stamp, iso_utc_text, md5_id

# Fields of a search item that must be present; an item lacking one is rejected.
REQUIRED_ITEM_FIELDS = ["id", "full_name", "html_url", "stargazers_count", "forks_count"]

SEARCH_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("html_url", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("forks_count", T.LongType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("owner", T.StructType([T.StructField("login", T.StringType())])),
    T.StructField("license", T.StructType([T.StructField("spdx_id", T.StringType())])),
    T.StructField("fork", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("open_issues_count", T.LongType()),
])


def stamp_envelope(df: DataFrame, id_cols: list[str], polled_at: str, started_at: dt.datetime) -> DataFrame:
    """Add the envelope every crawled record carries.

    ``event_time`` is the poll time as ISO-8601 text, ``record_id`` the MD5 of
    the ``id_cols`` and ``event_time`` joined by ':', ``crawl_batch`` the
    process start plus the poll's epoch milliseconds, and ``_insert_time``
    the poll time itself.
    """
    event_time = iso_utc_text(F.col(polled_at))
    return (
        df.withColumn("event_time", event_time)
        .withColumn("record_id", md5_id(*[F.col(c) for c in id_cols], F.col("event_time")))
        .withColumn("crawl_batch", crawl_batch_stamp(started_at, F.col(polled_at)))
        .withColumn("_insert_time", F.col(polled_at))
    )


def page_items(pages: DataFrame) -> DataFrame:
    """Items of successful search pages, each kept as JSON text with its key set.

    Keeping the item as text lets absent keys be told apart from explicit
    NULLs, which the crawler treats differently.
    """
    ok = pages.filter((F.col("http_status") == 200) & is_json_object(F.col("body"))).withColumn(
        "_items", F.from_json(F.col("body"), "struct<items: array<string>>")["items"]
    )
    return (
        ok.filter(F.col("_items").isNotNull())
        .select("page_id", "fetched_at", F.posexplode("_items").alias("item_no", "item_text"))
        .withColumn("_keys", F.json_object_keys("item_text"))
        .withColumn("item", F.from_json("item_text", SEARCH_ITEM))
    )


def _has(key: str):
    return F.coalesce(F.array_contains(F.col("_keys"), key), F.lit(False))


def normalize_search_pages(pages: DataFrame, started_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Flatten search pages into observation records; returns (records, rejects).

    Defaults apply to absent keys only; an explicit JSON null passes through.
    Items missing a required field, or with a null owner, are rejected with
    their page id and the failed rule.
    """
    items = page_items(pages)
    missing = [F.when(~_has(k), F.lit(f"missing {k}")) for k in REQUIRED_ITEM_FIELDS]
    owner_null = F.when(_has("owner") & F.col("item.owner").isNull(), F.lit("null owner"))
    not_object = F.when(F.col("_keys").isNull(), F.lit("item is not an object"))
    reason = F.coalesce(not_object, *missing, owner_null)
    items = items.withColumn("reason", reason)
    rejects = items.filter(F.col("reason").isNotNull()).select("page_id", "item_no", "item_text", "reason")
    good = stamp_envelope(
        items.filter(F.col("reason").isNull()).withColumn("_repo_id", F.col("item.id")),
        ["_repo_id"], "fetched_at", started_at,
    )
    i = F.col("item")
    records = good.select(
        "page_id",
        "record_id",
        i["id"].alias("repo_id"),
        i["full_name"].alias("repo_name"),
        F.when(_has("description"), i["description"]).otherwise(F.lit("")).alias("description"),
        i["html_url"].alias("url"),
        F.when(_has("language"), i["language"]).otherwise(F.lit("Unknown")).alias("language"),
        i["stargazers_count"].alias("stars"),
        i["forks_count"].alias("forks"),
        F.lit(0).cast("bigint").alias("daily_stars"),
        F.lit(0).cast("bigint").alias("stars_1d"),
        F.lit(0).cast("bigint").alias("stars_7d"),
        F.when(_has("topics"), i["topics"]).otherwise(F.array().cast("array<string>")).alias("topics"),
        F.when(_has("owner"), i["owner"]["login"]).otherwise(F.lit("")).alias("owner"),
        F.when(_has("license") & i["license"].isNotNull(), i["license"]["spdx_id"]).otherwise(F.lit("")).alias("license"),
        F.when(_has("fork"), i["fork"]).otherwise(F.lit(False)).alias("is_fork"),
        F.when(_has("created_at"), i["created_at"]).otherwise(F.lit("")).alias("created_at"),
        F.when(_has("open_issues_count"), i["open_issues_count"]).otherwise(F.lit(0).cast("bigint")).alias("open_issues"),
        "crawl_batch", "event_time", "_insert_time",
    )
    return records, rejects


def build_detail_records(responses: DataFrame, started_at: dt.datetime) -> DataFrame:
    """Successful issue and pull responses as detail records with deterministic ids."""
    ok = responses.filter((F.col("http_status") == 200) & F.col("data_type").isin("issues", "pulls"))
    stamped = stamp_envelope(ok, ["repo_id", "data_type"], "fetched_at", started_at)
    return stamped.select(
        "response_id", "record_id", "repo_id", "data_type", F.col("body").alias("payload"),
        "crawl_batch", "event_time", "_insert_time",
    )
