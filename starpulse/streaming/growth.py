"""Growth tables kept current from a stream: hourly growth, star changes, five-minute movers.

The stream keeps a log of the observations it has seen, to which it only
appends.  After each micro-batch a growth table is recomputed from the first
day the batch touched onwards.  Rows from that day on, plus each repository's
last row before it, give every difference right, also where a late row changes
the next one.  All derived tables follow from the log and the batch, so a
replay after a crash at any point repairs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starpulse.functions.columns import utc_date_text
from starpulse.operators.cleaning import dedupe_records, read_clean, tiebreak
from starpulse.operators.keyed import latest_per_key, ord_latest
from starpulse.session import materialize
from starpulse.sources import lake

OBSERVATION = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("repo_id", T.LongType()),
    T.StructField("repo_name", T.StringType()), T.StructField("language", T.StringType()),
    T.StructField("stars", T.LongType()), T.StructField("forks", T.LongType()),
    T.StructField("_insert_time", T.TimestampType()), T.StructField("ingest_date", T.StringType()),
])
LOGGED = T.StructType([*OBSERVATION.fields[:-1], T.StructField("retracted", T.BooleanType()), OBSERVATION["ingest_date"]])


def add_to_log(spark: SparkSession, batch: DataFrame, path: str) -> str | None:
    """Append a batch's observations to the log; returns the first date whose growth they can change.

    Per record id the earliest delivery counts.  Where the log holds a later
    one, a retraction of it is appended beside it.  Appending a batch twice
    changes nothing.
    """
    fresh = read_clean(batch).filter(
        F.col("record_id").isNotNull() & F.col("repo_id").isNotNull() & F.col("_insert_time").isNotNull()
    ).withColumn("ingest_date", utc_date_text(F.col("_insert_time"))).select(*OBSERVATION.fieldNames())
    first = fresh.agg(F.min("ingest_date")).first()[0]
    if first is None:
        return None
    news = dedupe_records(fresh).withColumn("retracted", F.lit(False))
    log = lake.read_lake(spark, path, LOGGED)
    if log is not None:
        known = valid(log.join(news.select("record_id"), "record_id", "left_semi")).withColumn("retracted", F.lit(True))
        earliest = F.min("_insert_time").over(Window.partitionBy("record_id"))
        both = known.unionByName(news).withColumn("_later", F.col("_insert_time") > earliest)
        news = both.filter(F.col("_later") == F.col("retracted"))
    lake.append(news.select(*LOGGED.fieldNames()), path, ["ingest_date"])
    return first


def valid(log: DataFrame) -> DataFrame:
    """Logged observations without retracted ones; of deliveries at one time the one with more stars."""
    order = [F.col("retracted").desc(), F.col("stars").desc_nulls_last(), *tiebreak(["repo_id", "repo_name", "language", "forks"])]
    return latest_per_key(log, ["record_id", "_insert_time"], order).filter(~F.col("retracted")).select(*OBSERVATION.fieldNames())


def rows_since(spark: SparkSession, log_path: str, last_path: str, day: str, scratch: str) -> DataFrame:
    """Observations with stars from ``day`` on, and each of their repositories' last one before it.

    The latter come from a table with one row per repository and date, which is
    brought up to date here, so earlier days of the log are not read.  The
    observations are written once under ``scratch``, for all that reads them.
    """
    log = lake.read_or_empty(spark, log_path, LOGGED)
    later = materialize(valid(log.filter(F.col("ingest_date") >= day)).filter(F.col("stars").isNotNull()), "later", scratch)
    replace_since(spark, latest_per_key(later, ["repo_id", "ingest_date"], ord_latest()), last_path, "ingest_date", day)
    before = lake.read_or_empty(spark, last_path, OBSERVATION).filter((F.col("ingest_date") < day) & F.col("repo_id").isNotNull())
    seeds = latest_per_key(before.join(later.select("repo_id").distinct(), "repo_id", "left_semi"), ["repo_id"], ord_latest())
    return later.unionByName(seeds)


def replace_since(spark: SparkSession, rows: DataFrame, path: str, date_column: str, day: str) -> None:
    """Replace a table's date partitions from ``day`` on.

    An overwrite leaves a partition alone for which there are no rows.  So every
    replaced date also gets one row of nulls, without a ``repo_id``, which readers skip.
    """
    old = lake.read_lake(spark, path, rows.schema)
    dates = [] if old is None else lake.touched_values(old.filter(F.col(date_column) >= day), date_column)
    marks = spark.createDataFrame([(d,) for d in dates], f"{date_column} string")
    lake.replace_partitions(rows.unionByName(marks, allowMissingColumns=True), path, [date_column])


def five_minute_windows(changes: DataFrame) -> DataFrame:
    """Star gain per repository in tumbling five-minute windows on the change time."""
    return changes.groupBy(F.window("event_time", "5 minutes"), "repo_id").agg(
        F.sum("stars_delta").cast("bigint").alias("stars_gain")
    ).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "repo_id", "stars_gain"
    )


def rank_windows(windows: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` repositories of each window by gain, ties by repo_id."""
    w = Window.partitionBy("window_start").orderBy(F.col("stars_gain").desc(), F.col("repo_id").asc())
    return windows.withColumn("rank_no", F.row_number().over(w).cast("bigint")).filter(F.col("rank_no") <= n)
