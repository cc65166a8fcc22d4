"""Communities of repositories that share contributors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpulse.operators.components import connected_components
from starpulse.session import materialize


def developer_communities(contributors: DataFrame) -> DataFrame:
    """One row per repository with the least ``repo_id`` reachable from it over shared logins.

    ``contributors`` has one row per ``repo_id`` and ``login``.  A login links
    each of its repositories to the least of them only, so one that is
    everywhere costs a row per repository and not a row per pair.  Rows without
    a repository or login are skipped.
    """
    pairs = materialize(contributors.select("repo_id", "login").dropna().distinct(), "contributors")
    logins = materialize(pairs.groupBy("login").agg(F.min("repo_id").alias("first_repo"), F.count("*").alias("repos")), "logins")
    linked = materialize(pairs.join(logins, "login"), "linked")
    found = connected_components(linked, "repo_id", "first_repo").withColumnRenamed("component", "community_id")
    repos = linked.groupBy("repo_id").agg(F.count_if(F.col("repos") > 1).alias("shared_cnt"))
    placed = materialize(
        repos.join(found.withColumnRenamed("node", "repo_id"), "repo_id", "left")
        .withColumn("community_id", F.coalesce("community_id", "repo_id")), "placed")
    people = logins.join(placed.select(F.col("repo_id").alias("first_repo"), "community_id"), "first_repo")
    sizes = placed.groupBy("community_id").agg(F.count("*").alias("repo_cnt")).join(
        people.groupBy("community_id").agg(F.count("*").alias("contributor_cnt")), "community_id")
    return placed.join(sizes, "community_id").select("repo_id", "community_id", "repo_cnt", "contributor_cnt", "shared_cnt")
