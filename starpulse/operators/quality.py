"""Data-quality checks, the quality log, provenance and batch lineage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per row and failing column: ``column_name`` plus the ``carry`` columns."""
    parts = [
        df.filter(F.col(c).isNull()).select(F.lit(c).alias("column_name"), *carry) for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (all parts non-NULL) that occur more than once, with their counts."""
    keyed = df
    for k in keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def check_range(df: DataFrame, col: str, min_value=None, max_value=None) -> DataFrame:
    """Rows outside [min_value, max_value]; NULL passes."""
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (F.col(col) < min_value)
    if max_value is not None:
        cond = cond | (F.col(col) > max_value)
    return df.filter(cond)


def staging_unique_checks(staging: DataFrame) -> DataFrame:
    """The declared uniqueness test (repo_id alone) and the real key (repo_id, snapshot_date)."""
    by_repo = check_unique(staging, ["repo_id"]).select(
        F.lit("repo_id").alias("check_name"), "repo_id",
        F.lit(None).cast("date").alias("snapshot_date"), "occurrences",
    )
    by_key = check_unique(staging, ["repo_id", "snapshot_date"]).select(
        F.lit("repo_id,snapshot_date").alias("check_name"), "repo_id", "snapshot_date", "occurrences",
    )
    return by_repo.unionByName(by_key)


def staging_quality_report(staging: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One PASS/FAIL row per staging test with its violation count as JSON.

    All five counts come from one chain of aggregates: rows per
    (repo_id, snapshot_date), then per repo_id, then one final row, so the
    table is read once and each step combines on the map side.
    """
    pairs = staging.groupBy("repo_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("stars") < 0).alias("neg")
    )
    repos = pairs.groupBy("repo_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("snapshot_date").isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_dates"),
        F.count_if(F.col("snapshot_date").isNotNull() & (F.col("n") > 1)).alias("dup_pairs"),
        F.sum("neg").alias("neg"),
    )
    counts = repos.agg(
        F.coalesce(F.sum(F.when(F.col("repo_id").isNull(), F.col("rows"))), F.lit(0)).alias("not_null_repo_id"),
        F.coalesce(F.sum("null_dates"), F.lit(0)).alias("not_null_snapshot_date"),
        F.count_if(F.col("repo_id").isNotNull() & (F.col("rows") > 1)).alias("unique_repo_id"),
        F.coalesce(F.sum(F.when(F.col("repo_id").isNotNull(), F.col("dup_pairs"))), F.lit(0)).alias(
            "unique_repo_id_snapshot_date"
        ),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("range_stars_min_0"),
    )
    names = [
        "not_null_repo_id", "not_null_snapshot_date", "unique_repo_id",
        "unique_repo_id_snapshot_date", "range_stars_min_0",
    ]
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names])
        ).alias("c")
    ).select("c.check_name", "c.violations")
    return stacked.select(
        "check_name",
        F.when(F.col("violations") > 0, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
        F.to_json(F.struct(F.col("violations"))).alias("detail"),
        F.lit(as_of).cast("timestamp").alias("checked_at"),
    )


def trace_to_raw(derived: DataFrame, raw: DataFrame) -> DataFrame:
    """Row-level provenance: each derived row paired with the raw rows of its repository and batch.

    A derived row without any raw match appears once with NULL raw columns.
    NULL keys never match.
    """
    r = raw.select(
        F.col("repo_id").alias("_r_repo"), F.col("crawl_batch").alias("_r_batch"), "record_id", "_insert_time"
    )
    cond = (F.col("repo_id") == F.col("_r_repo")) & (F.col("source_batch") == F.col("_r_batch"))
    return derived.select("repo_id", "snapshot_date", "source_batch").join(r, cond, "left").select(
        "repo_id", "snapshot_date", "source_batch", "record_id", "_insert_time"
    )


def orphans(derived: DataFrame, raw: DataFrame) -> DataFrame:
    """Derived rows with no raw record behind them."""
    r = raw.select(F.col("repo_id").alias("_r_repo"), F.col("crawl_batch").alias("_r_batch"))
    cond = (F.col("repo_id") == F.col("_r_repo")) & (F.col("source_batch") == F.col("_r_batch"))
    return derived.join(r, cond, "left_anti").select("repo_id", "snapshot_date", "source_batch")


def batch_lineage(
    derived: DataFrame, source: str, target: str, as_of: dt.datetime, batch_col: str = "source_batch"
) -> DataFrame:
    """One audit row per source batch present in a derived table."""
    return (
        derived.select(F.col(batch_col).alias("batch_id"))
        .filter(F.col("batch_id").isNotNull())
        .distinct()
        .select(
            F.lit(source).alias("source_table"),
            F.lit(target).alias("target_table"),
            F.lit("ETL").alias("relation"),
            "batch_id",
            F.lit(as_of).cast("timestamp").alias("etl_time"),
        )
    )
