"""A word index over repository names, descriptions and topics, and ranked search in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starpulse.session import materialize
from starpulse.sources import lake

# How fast further occurrences of a word add less, and how much of that follows the text's length.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def words(text: Column) -> Column:
    """Runs of letters and numbers in lower case; none for NULL."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(runs, F.lower)


def write_index(repos: DataFrame, path: str) -> None:
    """Write the search tables of a repository dimension as new versions under ``path``.

    ``repositories`` has a row per repository with its number of words.
    ``postings`` has one per word and repository with the occurrences, sorted
    by word, so that a search reads only the row groups that can hold its words.
    """
    topics = F.flatten(F.transform(F.coalesce("topics", F.array().cast("array<string>")), words))
    texts = materialize(repos.select(
        "repo_id", "repo_name", F.concat(words(F.col("repo_name")), words(F.col("description")), topics).alias("words"),
    ).withColumn("length", F.size("words").cast("bigint")), "repo_words")
    postings = texts.select("repo_id", "length", F.explode("words").alias("word")).groupBy("word", "repo_id", "length").agg(
        F.count("*").alias("occurrences"))
    lake.write_version(postings.repartitionByRange("word", "repo_id").sortWithinPartitions("word", "repo_id"), f"{path}/postings")
    lake.write_version(texts.select("repo_id", "repo_name", "length"), f"{path}/repositories")


def search(spark: SparkSession, path: str, phrases: list[str], n: int = 20) -> DataFrame:
    """The ``n`` best repositories per phrase among those that hold any of its words.

    Rare words count more, repeated ones less and less, and long texts lower
    the score.  Phrases are few, so their words go to the scan as a filter.
    """
    repos = spark.read.parquet(lake.current_version(spark, f"{path}/repositories"))
    postings = spark.read.parquet(lake.current_version(spark, f"{path}/postings"))
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select(
        "phrase", F.explode(F.array_distinct(words(F.col("phrase")))).alias("word"))
    hits = postings.filter(F.col("word").isin([r.word for r in asked.select("word").distinct().collect()]))
    totals = repos.agg(F.count("*").alias("total"), F.avg("length").alias("mean_length")).first()
    holders = hits.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.lit(totals.total) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = (1 - LENGTH_SHARE) + LENGTH_SHARE * F.col("length") / F.lit(totals.mean_length)
    weight = rarity * F.col("occurrences") / (F.col("occurrences") + SATURATION * length)
    scored = hits.join(F.broadcast(asked.join(holders, "word")), "word").groupBy("phrase", "repo_id").agg(
        F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.col("score").desc(), "repo_id")
    top = scored.withColumn("rank_no", F.row_number().over(best)).filter(F.col("rank_no") <= n)
    return top.join(repos, "repo_id").select("phrase", F.col("rank_no").cast("bigint").alias("rank_no"), "repo_id", "repo_name", "score")
