"""Keyed-table helpers: latest row per key, skew-safe previous rows and ranks.

None of these put a whole key, or the whole table, into one task:

* ``latest_per_key`` is a ``row_number() == 1`` filter, which Spark plans as a
  partial per-key limit on the map side, so a hot key ships one row per input
  partition through the shuffle.
* ``with_previous`` finds each row's predecessor within a key by splitting the
  key's timeline into chunks (hour slots): a window over (key, chunk) and a
  window over the first and last rows of each key's chunks.
* ``distributed_row_number`` numbers rows 1..n in a total order, globally or
  per group, through a range-partitioned sort and per-partition offsets
  instead of a window with no partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starpulse.session import materialize


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first row under ``order`` (give descending orders for 'latest')."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def ord_latest(time_col: str = "_insert_time", id_col: str = "record_id") -> list[Column]:
    """Descending ORD: the greatest (time, id) first; a NULL id is the lowest."""
    return [F.col(time_col).desc_nulls_last(), F.col(id_col).desc_nulls_last()]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v``: the value of ``v`` on the previous row of the same key.

    ``chunk`` must never decrease along ``order`` (an hour slot of the order's
    time column, for instance).  Rows are windowed per (key, chunk).  The first
    row of a chunk takes the last row of the key's previous chunk, from a
    second window that brings only the first and last rows of a key's chunks
    together.  A key that holds a third of all rows is therefore spread over as
    many tasks as it has chunks.
    """
    wc = Window.partitionBy(*keys, chunk).orderBy(*order)
    marked = df.select(
        "*", (F.row_number().over(wc) == 1).alias("_is_first"), F.lead(F.lit(1)).over(wc).isNull().alias("_is_last"),
        *[F.lag(v).over(wc).alias(prefix + v) for v in values],
    ).withColumn("_inner_chunk", F.when(~F.col("_is_first") & ~F.col("_is_last"), F.col(chunk)))
    wk = Window.partitionBy(*keys, "_inner_chunk").orderBy(*order)
    return marked.withColumns({
        prefix + v: F.when(F.col("_is_first"), F.lag(v).over(wk)).otherwise(F.col(prefix + v)) for v in values
    }).drop("_is_first", "_is_last", "_inner_chunk")


def distributed_row_number(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "row_no",
    scratch: str | None = None,
) -> DataFrame:
    """Number rows 1..n by ``order`` (a total order), globally or within ``partition_by``.

    The rows are range-partitioned and sorted on (partition_by, order), which
    splits even a single hot group across tasks.  Each row's position inside
    its task comes from ``monotonically_increasing_id`` on the sorted data;
    the rows of a group in earlier tasks give its offset.  The offsets table
    has at most one row per (task, group) that occurs, so it is small.
    The numbered rows are written once to the shared lake folder, so both
    passes see the same positions even if an executor is lost.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    ranged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    mask = (1 << 33) - 1
    positioned = (
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_task", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(mask)))
        .drop("_mid")
    )
    positioned = materialize(positioned, "row_numbers", scratch)
    runs = positioned.groupBy("_task", *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first_local")
    )
    before = Window.partitionBy(*partition_by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col("_task").alias("_o_task"),
        *[F.col(c).alias("_o_" + c) for c in partition_by],
        "_offset",
        "_first_local",
    )
    if not partition_by:
        offsets = F.broadcast(offsets)
    cond = [F.col("_task") == F.col("_o_task")] + [F.col(c).eqNullSafe(F.col("_o_" + c)) for c in partition_by]
    joined = positioned.join(offsets, cond, "inner")
    number = (F.col("_offset") + F.col("_local") - F.col("_first_local") + 1).cast("bigint")
    return joined.select(*df.columns, number.alias(name))


def upsert_columns(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str
) -> DataFrame:
    """Insert new keys; for existing keys replace only ``cols`` with the latest update.

    Updates are applied in ``order``, so per key the greatest ``order`` wins.
    Columns outside ``cols`` keep their target value, and are NULL for
    inserted keys.
    """
    latest = latest_per_key(updates, keys, [F.col(order).desc_nulls_last()])
    upd = latest.select(*keys, *[F.col(c).alias("_new_" + c) for c in cols], F.lit(True).alias("_has_update"))
    merged = target.join(upd, list(keys), "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in cols:
            out.append(F.when(F.col("_has_update"), F.col("_new_" + c)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)
