"""Serving-table rules: declared constraints, the hot retention window and tiered reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpulse.functions.columns import slot_start

# Declared limits of the hourly serving table: byte lengths in UTF-8.
SERVING_LIMITS = {"repo_name": 256, "hour_slot": 16, "language": 64}
SERVING_NOT_NULL = ["repo_id", "repo_name", "hour_slot"]
# Declared column defaults of the serving table, applied only to absent columns.
SERVING_DEFAULTS = {
    "current_stars": 0, "stars_increment": 0, "forks_increment": 0,
    "rank_by_stars": 999999, "rank_by_language": 999999,
}


def conform(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejects) by the serving table's NOT NULL and length rules.

    Columns absent from ``df`` take the declared defaults (``update_time``
    the load time); NULLs in present columns are not replaced.  Each reject
    carries the first rule it failed.
    """
    filled = df
    for c in columns:
        if c not in filled.columns:
            if c == "update_time":
                filled = filled.withColumn(c, F.current_timestamp())
            elif c in SERVING_DEFAULTS:
                filled = filled.withColumn(c, F.lit(SERVING_DEFAULTS[c]).cast("bigint"))
            else:
                filled = filled.withColumn(c, F.lit(None).cast("string"))
    rules = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in SERVING_NOT_NULL] + [
        F.when(F.octet_length(F.col(c)) > n, F.lit(f"{c} longer than {n} bytes")) for c, n in SERVING_LIMITS.items()
    ]
    checked = filled.withColumn("failed_rule", F.coalesce(*rules))
    valid = checked.filter(F.col("failed_rule").isNull()).select(*columns)
    rejects = checked.filter(F.col("failed_rule").isNotNull()).select(*columns, "failed_rule")
    return valid, rejects


def slot_month(col: str = "hour_slot"):
    """'yyyy-MM' month of an hour slot, the serving table's partition key."""
    return F.substring(F.col(col), 1, 7)


def hot_month_bounds(as_of: dt.datetime, back: int = 3, ahead: int = 1) -> tuple[str, str]:
    """First and last month ('yyyy-MM') kept: ``back`` months before ``as_of``'s month to ``ahead`` after."""
    def shift(y: int, m: int, k: int) -> tuple[int, int]:
        idx = y * 12 + (m - 1) + k
        return idx // 12, idx % 12 + 1

    lo = shift(as_of.year, as_of.month, -back)
    hi = shift(as_of.year, as_of.month, ahead)
    return f"{lo[0]:04d}-{lo[1]:02d}", f"{hi[0]:04d}-{hi[1]:02d}"


def retain_hot_months(hourly: DataFrame, as_of: dt.datetime, back: int = 3, ahead: int = 1) -> DataFrame:
    """Rows of whole months inside the retention window.

    The filter is on the month alone, so on a month-partitioned table it
    prunes whole partitions instead of reading them.
    """
    lo, hi = hot_month_bounds(as_of, back, ahead)
    month = F.col("slot_month") if "slot_month" in hourly.columns else slot_month()
    return hourly.filter((month >= F.lit(lo)) & (month <= F.lit(hi)))


def read_tiered(
    hot: DataFrame, cold: DataFrame, start: dt.datetime, end: dt.datetime, cutoff: dt.datetime
) -> DataFrame:
    """One time-range read over recent serving rows and older lake rows, without overlap.

    Slots from ``cutoff`` on come from ``hot``, earlier ones from ``cold``;
    each row is tagged with its tier.  Month bounds are added to each side so a
    month-partitioned table reads only the months in range.
    """
    def in_range(df: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
        s = slot_start(F.col("hour_slot"))
        out = df.filter((s >= F.lit(lo).cast("timestamp")) & (s < F.lit(hi).cast("timestamp")))
        if "slot_month" in df.columns:
            out = out.filter(
                (F.col("slot_month") >= F.lit(f"{lo:%Y-%m}")) & (F.col("slot_month") <= F.lit(f"{hi:%Y-%m}"))
            )
        return out

    hot_part = in_range(hot, max(start, cutoff), end) if cutoff < end else None
    cold_part = in_range(cold, start, min(end, cutoff)) if start < cutoff else None
    parts = []
    if cold_part is not None:
        parts.append(cold_part.withColumn("tier", F.lit("cold")))
    if hot_part is not None:
        parts.append(hot_part.withColumn("tier", F.lit("hot")))
    if not parts:
        return cold.filter(F.lit(False)).withColumn("tier", F.lit("cold"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared rules of the report tables, checked in this order: may the column be NULL, and its most UTF-8 bytes.
REPORT_RULES = {
    "ads_language_trend_1d": {"stat_date": (False, None), "language": (False, 64), "top_repo": (True, 256)},
    "ads_global_metrics_1d": {"stat_date": (False, None), "hottest_language": (True, 64), "fastest_growing_repo": (True, 256)},
}


def first_broken_rule(rules: dict[str, tuple[bool, int | None]]):
    """Name of the first column that breaks its declared rule, NULL when the row keeps them all."""
    def broken(column: str, nullable: bool, most_bytes: int | None):
        missing = F.lit(False) if nullable else F.col(column).isNull()
        long = F.lit(False) if most_bytes is None else F.coalesce(F.octet_length(column) > most_bytes, F.lit(False))
        return F.when(missing | long, F.lit(column))

    return F.coalesce(*[broken(column, *rule) for column, rule in rules.items()])
