"""Raw-log cleaning, deduplication and clock checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpulse.functions.columns import crawl_date, parse_iso_timestamp, utc_date_text
from starpulse.schemas import ODS_COLUMNS, RAW_COLUMNS
from starpulse.session import materialize


def clean_raw(decoded: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Raw-log cleaning: NULL language becomes 'Unknown', NULL license ''.

    Every row is kept, duplicates included; nothing is trimmed or case-folded.
    ``raw_json`` stays NULL unless ``keep_raw`` is set and a ``value`` column
    holds the original message text.  ``ingest_date`` is the UTC date of the
    transport time, the partition key of the raw log.
    """
    raw_json = F.col("value") if keep_raw and "value" in decoded.columns else F.lit(None).cast("string")
    out = (
        decoded.withColumn("language", F.coalesce(F.col("language"), F.lit("Unknown")))
        .withColumn("license", F.coalesce(F.col("license"), F.lit("")))
        .withColumn("raw_json", raw_json)
        .withColumn("ingest_date", utc_date_text(F.col("_insert_time")))
    )
    return out.select(*ODS_COLUMNS)


def read_clean(raw: DataFrame) -> DataFrame:
    """The raw columns with the language and license defaults, no other change."""
    return raw.select(
        *[
            F.coalesce(F.col(c), F.lit("Unknown")).alias(c) if c == "language"
            else F.coalesce(F.col(c), F.lit("")).alias(c) if c == "license"
            else F.col(c)
            for c in RAW_COLUMNS
        ]
    )


# Columns that settle the remaining ties between rows, so a pick is the same on every run.
ROW_TIEBREAK = [
    "record_id", "repo_id", "repo_name", "description", "url", "language", "stars", "forks",
    "daily_stars", "stars_1d", "stars_7d", "topics", "owner", "license", "is_fork", "created_at",
    "open_issues", "crawl_batch", "event_time",
]


def tiebreak(cols: list[str]) -> list:
    """Ascending, NULLs first, over ``cols``: a fixed order for otherwise equal rows."""
    return [F.col(c).asc_nulls_first() for c in cols]


def by_record(rows: DataFrame) -> DataFrame:
    """Bring the deliveries of each record together before they are ordered.

    Record ids hardly repeat, so a pick per file would leave nearly all rows,
    yet sort a whole file's rows in the memory of one task.  Dealt out first,
    a task sorts its share of the records.
    """
    return rows.repartition("record_id")


def dedupe_records(obs: DataFrame) -> DataFrame:
    """One row per ``record_id``: the earliest delivery, ties to more stars.

    Rows without ``record_id``, ``repo_id`` or ``_insert_time`` are dropped.
    The order uses only the two columns the rule names, so a query that needs
    a few columns reads and shuffles only those.
    """
    keyed = obs.filter(
        F.col("record_id").isNotNull() & F.col("repo_id").isNotNull() & F.col("_insert_time").isNotNull()
    )
    w = Window.partitionBy("record_id").orderBy(F.col("_insert_time").asc(), F.col("stars").desc_nulls_last())
    return by_record(keyed).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedupe_written(obs: DataFrame, max_repeated: int = 4_000_000, scratch: str | None = None) -> DataFrame:
    """The rows of ``dedupe_records``, for a written log that is to be written again whole.

    Few record ids repeat, so whole rows need not be shuffled to find that out.
    The ids' hashes are counted first, and only rows whose hash occurs more than
    once go through ``dedupe_records``; all others stay where they are.  The
    repeated hashes are sent to every task; beyond ``max_repeated`` of them all
    rows are shuffled instead.
    """
    keyed = obs.filter(
        F.col("record_id").isNotNull() & F.col("repo_id").isNotNull() & F.col("_insert_time").isNotNull()
    ).withColumn("_code", F.xxhash64("record_id"))
    repeated = materialize(
        keyed.groupBy("_code").count().filter(F.col("count") > 1).select("_code"), "repeated_ids", scratch
    )
    if repeated.count() > max_repeated:
        return dedupe_records(obs)
    once = keyed.join(F.broadcast(repeated), "_code", "left_anti")
    again = keyed.join(F.broadcast(repeated), "_code", "left_semi")
    return once.drop("_code").unionByName(dedupe_records(again.drop("_code")))


def dedupe_details(details: DataFrame) -> DataFrame:
    """One detail row per ``record_id``, the earliest delivery; payloads are untouched."""
    keyed = details.filter(
        F.col("record_id").isNotNull() & F.col("repo_id").isNotNull() & F.col("_insert_time").isNotNull()
    )
    w = Window.partitionBy("record_id").orderBy(
        F.col("_insert_time").asc(), *tiebreak(["crawl_batch", "repo_id", "data_type", "event_time", "payload"])
    )
    return by_record(keyed).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_deliveries(details: DataFrame) -> DataFrame:
    """Detail rows without redeliveries: per ``record_id`` all rows of the earliest delivery time.

    Rows without ``record_id`` all stay, and nothing else is filtered first: an
    earliest delivery that lacks other fields still makes later ones redeliveries.
    """
    earliest = F.rank().over(Window.partitionBy("record_id").orderBy(F.col("_insert_time").asc_nulls_last()))
    known = by_record(details.filter(F.col("record_id").isNotNull())).withColumn("_rank", earliest).filter(F.col("_rank") == 1).drop("_rank")
    return known.unionByName(details.filter(F.col("record_id").isNull()))


def stage_source(obs: DataFrame) -> DataFrame:
    """Staging input: rows with a crawl time, dated by crawl time.

    ``snapshot_date`` is NULL when the first ten characters are not a date;
    such rows are kept.  ``source_batch`` carries the poll as provenance.
    """
    return (
        obs.filter(F.col("event_time").isNotNull())
        .withColumn("snapshot_date", crawl_date(F.col("event_time")))
        .withColumn("source_batch", F.col("crawl_batch"))
    )


def clock_day_mismatch(obs: DataFrame) -> DataFrame:
    """Rows whose crawl date (from ``event_time``) and ingest date differ."""
    return (
        obs.select(
            "record_id", "repo_id", "event_time", "_insert_time",
            crawl_date(F.col("event_time")).alias("crawl_date"),
            F.to_date(F.col("_insert_time")).alias("ingest_date"),
        )
        .filter(F.col("crawl_date").isNotNull() & (F.col("crawl_date") != F.col("ingest_date")))
    )


def ingest_lag(obs: DataFrame, warn_seconds: float = 30.0, fail_seconds: float = 300.0) -> DataFrame:
    """Per crawl batch: rows, the largest ingest lag and its alert status.

    The lag is ingest time minus crawl time in seconds; rows with an
    unparseable crawl time count as rows but not towards the lag.
    """
    crawl_ts = parse_iso_timestamp(F.col("event_time"))
    lag = (F.unix_micros(F.col("_insert_time")) - F.unix_micros(crawl_ts)) / F.lit(1_000_000.0)
    per_batch = (
        obs.filter(F.col("crawl_batch").isNotNull())
        .groupBy("crawl_batch")
        .agg(F.count(F.lit(1)).alias("row_count"), F.max(lag).alias("max_lag_seconds"))
    )
    status = (
        F.when(F.col("max_lag_seconds").isNull(), F.lit(None).cast("string"))
        .when(F.col("max_lag_seconds") <= warn_seconds, F.lit("PASS"))
        .when(F.col("max_lag_seconds") <= fail_seconds, F.lit("WARN"))
        .otherwise(F.lit("FAIL"))
    )
    return per_batch.withColumn("status", status)
