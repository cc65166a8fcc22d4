"""Removal of lines that many sites share.

A line's spread is the number of distinct sites it occurs on, not its number of
occurrences, so a site that repeats its own footer does not make it boilerplate
elsewhere.  HyperLogLog sketches per line give the spread in one aggregation;
lines whose estimate is close to the threshold are counted exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starpulse.llm.batches import numbered, renamed, sifted
from starpulse.session import materialize

SKETCH_BITS = 12
SENT_LINES = 1_000_000  # hashes and first ids, about 16 MB
UNSURE = 0.1  # six standard errors of a sketch with 2**12 registers


def line_keys(text):
    """A hash for each line; null for a blank line."""
    return F.transform(F.split(text, "\n"), lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` and ``first_id`` of the lines on ``min_sites`` distinct sites or more, from rows (key, site, line).

    A null site counts as none, but its row can be the first one.
    """
    spread = materialize(
        lines.groupBy("line").agg(
            F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"), F.min("key").alias("first_id"),
        ).select("line", "first_id", F.hll_sketch_estimate("sketch").alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - UNSURE)), "line_spread")
    sure = spread.filter(F.col("sites") > min_sites * (1 + UNSURE)).select("line", "first_id")
    unsure = spread.filter(F.col("sites") <= min_sites * (1 + UNSURE)).select("line", "first_id")
    exact = lines.filter("site is not null").join(unsure, "line").select("line", "first_id", "site").distinct().groupBy("line", "first_id").count()
    return sure.union(exact.filter(F.col("count") >= min_sites).select("line", "first_id"))


def without_lines(df: DataFrame, key: str, text: str, shared: pa.Table) -> DataFrame:
    """Take lines out of each document by a table small enough for every task, so that no text is moved."""
    order = np.argsort(shared.column("line").to_numpy())
    known, firsts = shared.column("line").to_numpy()[order], shared.column("first_id").combine_chunks().take(pa.array(order))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("lines")
            lines, rows = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
            at = np.minimum(np.searchsorted(known, pc.fill_null(lines, 0).to_numpy()), max(0, len(known) - 1))
            hits = np.flatnonzero((known[at] == pc.fill_null(lines, 0).to_numpy()) & lines.is_valid().to_numpy(False)) if len(known) else at[:0]
            first = pc.equal(batch.column(key).take(pa.array(rows[hits])), firsts.take(pa.array(at[hits])))
            gone = hits[~pc.fill_null(first, True).to_numpy(False)]
            removed = np.bincount(rows[gone], minlength=batch.num_rows).astype(np.int32)
            columns = dict(zip(batch.schema.names, batch.columns))
            if len(gone):
                texts = batch.column(text).to_pylist()
                begin = np.searchsorted(rows, rows[gone])
                dropped = defaultdict(set)
                for row, place in zip(rows[gone].tolist(), (gone - begin).tolist()):
                    dropped[row].add(place)
                for row, places in dropped.items():
                    texts[row] = "\n".join(x for i, x in enumerate(texts[row].split("\n")) if i not in places)
                columns[text] = pa.array(texts, pa.string())
            columns["lines"] = pa.array(removed)
            yield pa.RecordBatch.from_arrays(list(columns.values()), [*columns][:-1] + ["removed_lines"])

    schema = StructType([*df.schema.fields, StructField("removed_lines", IntegerType())])
    return df.withColumn("lines", line_keys(F.col(text))).mapInArrow(clean, schema)


def without_joined_lines(df: DataFrame, key: str, text: str, lines: DataFrame, shared: DataFrame) -> DataFrame:
    """The same for any number of shared lines: the documents that have some are joined with theirs."""
    dropped = materialize(
        lines.join(shared, "line").filter("key != first_id").groupBy("key").agg(F.collect_set("line").alias("dropped")),
        "dropped_lines")
    touched, others = sifted(df, key, dropped.select("key"))
    joined = touched.join(dropped, F.col(key) == F.col("key"), "left")
    goes = F.transform(line_keys(F.col(text)), lambda k: F.coalesce(F.array_contains("dropped", k), F.lit(False)))
    kept = F.filter(F.arrays_zip(F.split(text, "\n").alias("line"), goes.alias("goes")), lambda x: ~x["goes"])["line"]
    cleaned = F.when(F.col("dropped").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    count = F.when(F.col("dropped").isNull(), 0).otherwise(F.size(F.filter(goes, lambda x: x)))
    return joined.select(
        *[(cleaned if c == text else F.col(c)).alias(c) for c in df.columns], count.alias("removed_lines"),
    ).union(others.withColumn("removed_lines", F.lit(0)))


def remove_shared_lines(
    df: DataFrame, min_sites: int = 10, key: str = "doc_id", text: str = "text", site: str = "source",
) -> DataFrame:
    """The same rows with shared lines taken out of ``text``, and ``removed_lines``, how many that were.

    A shared line stays in the document with the least id that has it, so no
    content is lost.  Lines are compared without outer spaces; blank lines are
    left alone.  A null site does not add to a line's spread, but shared lines
    leave its documents too.  Rows with a null id or text are kept as they are.
    All columns of the input are returned.

    Up to ``SENT_LINES`` shared lines go to every task.  Beyond that, documents
    are joined with their lines.
    """
    lines = renamed(df, key=key, text=text, site=site).select(
        "key", F.col("site").cast("string").alias("site"), F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line")
    ).filter("line is not null and key is not null")
    shared = materialize(shared_lines(lines, min_sites), "shared_lines")
    columns = [c for c in df.columns if c != "removed_lines"]
    plain = numbered(df.select(*[F.col(f"`{c}`") for c in columns]))
    own, content = f"c{columns.index(key)}", f"c{columns.index(text)}"
    if shared.count() <= SENT_LINES:
        cleaned = without_lines(plain, own, content, shared.toArrow())
    else:
        cleaned = without_joined_lines(plain, own, content, lines, shared)
    return cleaned.toDF(*columns, "removed_lines")
