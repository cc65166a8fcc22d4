"""Landed crawler responses: the health of the requests, and the contributors they list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpulse.functions.json import array_elements, array_length, integer_member, is_json_object, text_member
from starpulse.operators.keyed import latest_per_key

RATE_LIMITED = 403


def crawl_health_hourly(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Per kind of request and UTC hour: how many responses were usable, rate-limited, failed or unreadable.

    ``items`` counts the array elements of the usable bodies, without
    exploding them.  Every response falls into exactly one of the four classes.
    """
    listed = F.when(is_json_object(F.col("body")), F.size(F.from_json("body", "items array<string>")["items"]))
    both = pages.select(F.lit("search").alias("endpoint"), "fetched_at", "http_status", listed.alias("n")).unionByName(
        responses.select(F.col("data_type").alias("endpoint"), "fetched_at", "http_status", array_length(F.col("body")).alias("n"))
    )
    answered = F.col("http_status") == 200
    usable = answered & F.col("n").isNotNull()
    limited = F.col("http_status") == RATE_LIMITED
    return both.groupBy("endpoint", F.date_trunc("hour", "fetched_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(usable).alias("usable"),
        F.count_if(limited).alias("rate_limited"),
        F.count_if(~answered & ~limited).alias("failed"),
        F.count_if(answered & F.col("n").isNull()).alias("unreadable"),
        F.coalesce(F.sum(F.when(usable, F.col("n"))), F.lit(0)).cast("bigint").alias("items"),
    ).withColumn("success_rate", F.col("usable") / F.col("requests"))


def repo_contributors_current(responses: DataFrame) -> DataFrame:
    """Contributors of each repository by its latest readable response, with their share of the contributions.

    A response replaces the whole list.  Failed and unreadable ones replace
    nothing, and elements without a text login or integer contributions are skipped.
    """
    readable = responses.filter(
        (F.col("data_type") == "contributors") & (F.col("http_status") == 200) & array_length(F.col("body")).isNotNull()
    )
    latest = latest_per_key(readable, ["repo_id"], [F.col("fetched_at").desc(), F.col("response_id").desc()])
    listed = latest.select("repo_id", "fetched_at", F.explode(array_elements(F.col("body"))).alias("person")).select(
        "repo_id", "fetched_at", text_member(F.col("person"), "login").alias("login"),
        integer_member(F.col("person"), "contributions").alias("contributions"),
    ).filter(F.col("login").isNotNull() & F.col("contributions").isNotNull())
    people = listed.groupBy("repo_id", "fetched_at", "login").agg(F.sum("contributions").alias("contributions"))
    repo = Window.partitionBy("repo_id")
    total = F.sum("contributions").over(repo)
    return people.select(
        "repo_id", "login", "contributions",
        F.when(total != 0, F.col("contributions") / total).alias("share"),
        F.row_number().over(repo.orderBy(F.col("contributions").desc(), "login")).cast("bigint").alias("rank_no"),
        F.count(F.lit(1)).over(repo).alias("contributor_count"),
        "fetched_at",
    )
