"""Lake writers: appends, partition replacement, keyed upserts, versions and compaction.

Parquet has no MERGE, so a keyed upsert reads only the partitions that the new
rows touch, merges them with the new rows and writes them to a new folder that
readers switch to.  Other partitions' files are never rewritten.  The greatest
order value wins, so replaying a batch is harmless.  Writers only ever add
files under the paths they are given, except that ``replace_partitions``
overwrites the partitions it brings.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starpulse.operators.keyed import latest_per_key


def read_lake(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Read a lake table, or None when nothing has been written there yet."""
    try:
        reader = spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a lake table; one that nothing has been written to has no rows."""
    table = read_lake(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table


def gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring each partition value's rows together before a write, large values spread over several tasks.

    Otherwise every task would write a small file for every value it meets.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def append(df: DataFrame, path: str, partition_by: Sequence[str] = (), max_records_per_file: int | None = None) -> None:
    """Append rows; with ``partition_by`` one folder per partition value."""
    w = (gathered(df, partition_by) if partition_by else df).write.mode("append")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay untouched."""
    (
        gathered(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct partition values in a batch -- one per day or month, so a small list."""
    return [r[0] for r in df.select(col).distinct().collect()]


def upsert_latest(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    partition_col: str,
    schema: T.StructType,
) -> list:
    """Whole-row upsert into a keyed table: per key the row first under ``order`` wins, NULLs included.

    ``partition_col`` must be determined by ``keys``, so a key lives in one
    partition.  Only the partitions of ``updates`` are read and written; their
    rows go to a new folder that readers switch to, so a crash loses nothing.
    Returns these partitions.
    """
    updates = updates.select(*schema.fieldNames())
    stored = _stored_keyed(spark, path, schema, partition_col)
    if stored is None:
        append_keyed(latest_per_key(updates, keys, order), path, partition_col)
        return touched_values(updates, partition_col)
    touched = touched_values(updates, partition_col)
    if touched:
        merged = stored.filter(F.col(partition_col).isin(touched)).select(*schema.fieldNames()).unionByName(updates)
        _switch_folder(latest_per_key(merged, keys, order), path, partition_col, touched)
    return touched


FOLDS = "part string, folder string, folded_at timestamp"


def _folded(spark: SparkSession, path: str) -> dict[str, str]:
    """Of a keyed log's folded partitions, the folder with the current rows; one entry per date or month."""
    log = read_or_empty(spark, f"{path}/_folds", FOLDS)
    return {r["part"]: r["folder"] for r in log.groupBy("part").agg(F.max_by("folder", "folded_at").alias("folder")).collect()}


def _folder_of(folded: dict[str, str], partition_col: str) -> Column:
    known = [F.lit(x) for pair in folded.items() for x in pair]
    return F.coalesce(F.create_map(*known)[F.col(partition_col)], F.lit("first")) if known else F.lit("first")


def append_keyed(df: DataFrame, path: str, partition_col: str) -> None:
    """Append rows to a keyed log, whose readers take the first row per key.

    Each partition, such as a date, has one folder with its current rows.
    """
    folder = _folder_of(_folded(df.sparkSession, path), partition_col)
    append(df.withColumn("folder", folder), path, [partition_col, "folder"])


def _stored_keyed(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> DataFrame | None:
    folded = _folded(spark, path)
    places = ["*/folder=first", *[f"{partition_col}={part}/folder={folder}" for part, folder in folded.items()]]
    stored = T.StructType([*schema.fields, T.StructField("folder", T.StringType())])
    try:
        rows = spark.read.option("basePath", path).schema(stored).parquet(*[f"{path}/{place}" for place in places])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.filter(F.col("folder") == _folder_of(folded, partition_col))


def _switch_folder(rows: DataFrame, path: str, partition_col: str, parts: list[str]) -> None:
    """Write the rows of whole partitions to a new folder, then make it their current one with one small file."""
    folder = uuid.uuid4().hex[:12]
    append(rows.withColumn("folder", F.lit(folder)), path, [partition_col, "folder"])
    switch = rows.sparkSession.createDataFrame([(part, folder) for part in parts], "part string, folder string")
    append(switch.withColumn("folded_at", F.current_timestamp()).coalesce(1), f"{path}/_folds")


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """The current rows of a keyed log; folders that a fold left behind are not read."""
    rows = _stored_keyed(spark, path, schema, partition_col)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())


def fold_keyed(
    spark: SparkSession, path: str, schema: T.StructType, partition_col: str, keys: Sequence[str], order: Sequence[Column]
) -> list[str]:
    """Rewrite the partitions that got rows since their last fold with one row per key; returns them.

    So reading a keyed log follows its keys and not its appends.  The rows go
    to a new folder, and one small file then switches all readers and later
    appends to it.  A crash before that leaves the old folder in use.  Nothing
    is removed, since readers may still be on the old one.  One writer at a
    time may append or fold.
    """
    stored = _stored_keyed(spark, path, schema, partition_col)
    if stored is None:
        return []
    changed = stored.groupBy(partition_col).agg(F.max("_metadata.file_modification_time").alias("changed"))
    folds = read_or_empty(spark, f"{path}/_folds", FOLDS).groupBy(F.col("part").alias(partition_col)).agg(F.max("folded_at").alias("folded_at"))
    due = changed.join(folds, partition_col, "left").filter(F.col("folded_at").isNull() | (F.col("changed") > F.col("folded_at")))
    parts = touched_values(due, partition_col)
    if parts:
        rows = stored.filter(F.col(partition_col).isin(*parts)).select(*schema.fieldNames())
        _switch_folder(latest_per_key(rows, keys, order), path, partition_col, parts)
    return parts


def write_version(df: DataFrame, base: str, partition_by: Sequence[str] = ()) -> str:
    """Write a table to a fresh version folder under ``base`` and record it as current.

    Readers follow ``current_version``; earlier versions stay readable until
    an operator removes them.
    """
    version = f"{base.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    w = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(version)
    spark = df.sparkSession
    pointer = spark.createDataFrame(
        [(version,)], "version string"
    ).withColumn("switched_at", F.current_timestamp())
    pointer.coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/_versions")
    return version


def current_version(spark: SparkSession, base: str) -> str | None:
    """The version folder most recently switched to, or None."""
    log = read_lake(spark, f"{base.rstrip('/')}/_versions")
    if log is None:
        return None
    row = log.orderBy(F.col("switched_at").desc(), F.col("version").desc()).select("version").first()
    return row[0] if row else None


def compact(
    df: DataFrame,
    dest: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    max_records_per_file: int,
) -> None:
    """Rewrite rows into fewer, larger, sorted files at a separate destination.

    Range partitioning on (partition, sort keys) lets a large day span several
    tasks while every file stays sorted; AQE merges small ranges.  Rows are
    unchanged.
    """
    keys = [*partition_by, *sort_by]
    (
        df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(*partition_by)
        .parquet(dest)
    )


def write_monthly(df: DataFrame, path: str, month_col: str = "slot_month", spread_col: str = "repo_id") -> None:
    """One folder per month; rows of a month spread across files by hash of ``spread_col``."""
    (
        df.repartition(month_col, spread_col)
        .write.mode("errorifexists")
        .partitionBy(month_col)
        .parquet(path)
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000) -> None:
    """Append rows to a serving database in JDBC batches of ``batch_size`` rows.

    Spark's JDBC writer only inserts, so a keyed serving table is loaded into
    a staging table here and merged on the database side.  Needs the
    database's JDBC driver on the classpath.
    """
    (
        df.write.mode("append")
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties)
    )
