"""Physical plans have the properties the jobs rely on at scale."""

import pytest

from pyspark.sql import functions as F

from starpulse.jobs import JOBS
from starpulse.plans import landing
from starpulse.session import materialize, use_utc
from starpulse.streaming import stateful

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("job", [
    "dedupe_observations", "hourly_growth", "stars_changelog", "trailing_star_growth", "global_metrics_daily",
    "daily_range_agg", "snapshot_with_details", "detail_metrics_daily", "staging_repo_daily", "repo_ranking_board",
    "language_trend_daily", "approx_trending_repos_daily", "enrich_observations_with_dims", "quarantine_bad_messages",
])
def test_batch_jobs_stay_in_the_jvm(spark, root, job):
    text = plan(JOBS[job](spark, root))
    assert not any(node in text for node in PYTHON_NODES)


def test_dedup_limits_each_key_before_the_shuffle(spark, root):
    """One row per record is picked after the only shuffle and before any later one; no task sorts a whole file."""
    text = plan(JOBS["dedupe_observations"](spark, root))
    picked, read = text.split("Exchange hashpartitioning(record_id")
    assert "(_rn#" in picked and "Window [row_number()" in picked and "Sort [record_id" in picked
    assert "Sort" not in read and "Window" not in read and "Exchange" not in picked + read


@pytest.mark.parametrize("job,bound", [
    ("stars_trend_7d", "LessThan(_insert_time"),
    ("repo_detail_as_of", "LessThanOrEqual(_insert_time"),
])
def test_time_bounds_reach_the_scan(spark, root, job, bound):
    scans = [line for line in plan(JOBS[job](spark, root)).split("\n") if "FileScan" in line]
    assert any(bound in line for line in scans)


def test_scans_read_only_needed_columns(spark, root):
    scans = [line for line in plan(JOBS["hourly_growth"](spark, root)).split("\n") if "FileScan" in line]
    assert scans and all("description" not in line for line in scans)


@pytest.mark.parametrize("job", ["trailing_star_growth", "global_metrics_daily"])
def test_growth_jobs_read_the_log_once(spark, root, job):
    assert plan(JOBS[job](spark, root)).count("FileScan") == 1


def test_stream_dedupe_shuffles_whole_rows_once(spark, root):
    rows = spark.read.parquet(f"{root}/trending_observations.parquet")
    known = spark.createDataFrame([], stateful.KEPT)
    text = plan(stateful.first_deliveries_among(rows, known, F.expr("interval 10 minutes")))
    whole = [line for line in text.split("\n") if "FileScan" in line and "description" in line]
    assert len(whole) == 1
    assert text.count("Exchange rangepartitioning(_insert_time") == 1 and text.count("Exchange ") == 2


def test_leaderboards_deal_out_records_before_sorting(spark, root, tmp_path, monkeypatch):
    plans = {}

    def written(df, label, scratch):
        plans[label] = plan(df)
        return materialize(df, label, scratch)

    monkeypatch.setattr(landing, "materialize", written)
    landing.leaderboard_refresh(spark, root, out=str(tmp_path))
    assert "Sort" not in plans["dedup"].split("Exchange hashpartitioning(record_id")[1]


def test_rebuild_shuffles_only_repeated_records_and_growth_once(spark, root, monkeypatch):
    plans, write = {}, landing.lake.write_version

    def written(df, base, *args):
        plans[base.split("/")[-1]] = plan(df)
        return write(df, base, *args)

    monkeypatch.setattr(landing.lake, "write_version", written)
    landing.rebuild_from_raw_log(spark, root)
    _, moved = plans["dwd_observations_dedup"].split("Exchange hashpartitioning(record_id")
    assert "LeftSemi" in moved
    assert "Exchange" not in plans["dwd_repo_stars_changelog_di"]


def test_tasks_read_and_shuffle_bounded_parts(spark, tmp_path):
    """A copy in one large file is read by several tasks, and few configured shuffle parts do not make large ones."""
    use_utc(spark)
    numbers = spark.range(0, 3_000_000, 1, 1).select(F.xxhash64("id").alias("code"))
    copy = materialize(numbers, "numbers", str(tmp_path))
    parts = copy.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert parts < 2_500_000
    dealt = copy.repartition("code")
    assert "Exchange hashpartitioning(code" in plan(dealt) and ", 96)" in plan(dealt)
