"""Session settings and the shared output location.

Jobs never write to machine-local scratch space on a cluster.  Outputs go under
the folder the cluster names in ``spark.checkpoint.dir`` (or the explicit
``spark.starpulse.lake`` setting).  Only a local-mode session with neither
setting gets a fresh temporary folder, which is what tests need.
"""

from __future__ import annotations

import contextlib
import contextvars
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.starpulse.lake"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Many steps sort what a task reads before they shuffle it, so this bounds the memory of such tasks.
READ_BYTES = 16 << 20
_copies: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("copies", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "starpulse") -> SparkSession:
    """A session with the settings every job here expects: UTC and AQE."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All dates and hour slots are UTC; pin the session clock before planning.

    A task reads a bounded part of a table, and a shuffle starts with many
    parts, of which small ones are joined again, so no task's memory grows with
    the tables.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(READ_BYTES))
    parts = max(96, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Shared root under which jobs write their tables."""
    explicit = spark.conf.get(LAKE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = _checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (or spark.starpulse.lake) to a shared folder")
        root = tempfile.mkdtemp(prefix="starpulse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/") + "/starpulse"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, so reruns never overwrite each other."""
    return f"{lake_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "intermediate", scratch: str | None = None):
    """Write ``df`` once to a fresh folder and read it back.

    This cuts lineage like a checkpoint, but computes the plan only once, and
    the copy survives the loss of any executor.  The folder is under
    ``scratch`` when given (a folder the caller removes when done), otherwise
    under the shared lake root.
    """
    spark = df.sparkSession
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    path = f"{scratch.rstrip('/')}/{name}" if scratch else new_run_dir(spark, f"_materialized/{label}")
    made = _copies.get()
    if made is not None:
        made.append(path)
    write_new(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_new(df, path: str) -> None:
    """Write ``df`` to a new folder that can be read in small parts, and let its shuffle files go at once.

    Otherwise the shuffle files stay on the executors' disks until the driver happens to
    collect its garbage, so those of all steps of a long job add up.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("parquet.block.size", str(READ_BYTES)).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


@contextlib.contextmanager
def temporary_copies(spark: SparkSession):
    """Remove the copies that ``materialize`` writes inside the block when the block ends.

    What the block computes must be written, or read to the end, before that.
    """
    token = _copies.set([])
    try:
        yield
    finally:
        for path in _copies.get():
            remove_scratch(spark, path)
        _copies.reset(token)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this run created, through the Hadoop file system of its path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
