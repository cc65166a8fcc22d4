"""Bounded slices of text columns and small table helpers shared by the operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpulse.llm.hashing import forget_powers
from starpulse.session import materialize

SLICE_CHARS = 1_000_000
BATCH_ROWS = 1000


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_CHARS, rows: int = 4096):
    """Yield ``(slice, texts)`` with at most ``limit`` characters and ``rows`` rows each, or one longer text alone.

    Working arrays are several times as large as the text, so strings and
    arrays are built per slice.  A null text becomes an empty one.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate([*sizes, limit]):
            if i > start and (held + size > limit or i - start == rows or i == len(sizes)):
                part = batch.slice(start, i - start)
                yield part, [t or "" for t in part.column(column).to_pylist()]
                start, held = i, 0
            held += size
    give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system, since Python workers live on idly after their tasks."""
    forget_powers()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def renamed(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named input columns, as ``new=old``; whatever else the table has cannot clash.

    Texts can be long, so the session hands Python at most ``BATCH_ROWS`` rows at once.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df.select(*[F.col(f"`{old}`").alias(new) for new, old in columns.items()])


FILTER_BITS = 1 << 23


def numbered(df: DataFrame) -> DataFrame:
    """The same columns as ``c0``, ``c1`` and so on, so that none can clash with a helper's own."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def sifted(df: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``ids`` and those whose key is certainly not.

    Only the first part has to be shuffled for a join with ``ids``, which saves
    moving the texts of a large table.  The hashed bitmap behind it has a fixed
    size, at most 256 rows of 4 KB; the more ids there are, the more rows are
    let through in vain.  A null key is certainly not in ``ids``.
    """
    def place(column: str):
        return F.pmod(F.xxhash64(F.col(f"`{column}`").cast("string")), F.lit(FILTER_BITS))

    held = ids.select(place(ids.columns[0]).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_bits"))
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)) & F.col(f"`{key}`").isNotNull()
    marked = df.withColumn("_bucket", F.bitmap_bucket_number(place(key))).join(
        F.broadcast(materialize(held, "key_filter")), "_bucket", "left").withColumn("_possible", possible)
    columns = [F.col(f"`{c}`") for c in df.columns]
    return marked.filter("_possible").select(*columns), marked.filter("not _possible").select(*columns)


def without_keys(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``key`` is not in the one column of ``ids``; rows with a null key stay."""
    plain, own = numbered(df), f"c{df.columns.index(key)}"
    ids = materialize(ids.toDF(own).distinct(), "dropped_keys")
    possible, others = sifted(plain, own, ids)
    return possible.join(ids, own, "left_anti").select(*plain.columns).union(others).toDF(*df.columns)
