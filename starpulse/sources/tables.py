"""Reading the landed tables, as batches or as streams.

A table lives at ``<root>/<name>.parquet``: a single file or a folder of
part files.  Readers take the root as an argument; nothing here names a
particular data folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of a landed table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(root, name))


def read_table_stream(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming scan of an append-only table with a fixed schema.

    A file stream follows a folder.  A table that is one local file is
    followed through its folder with a file-name filter.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")  # a backfilled file may be old
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)
