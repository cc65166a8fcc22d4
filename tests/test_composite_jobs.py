"""Jobs with open-ended outputs agree with the single-purpose jobs they combine."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starpulse.operators.cleaning import read_clean
from starpulse.operators.snapshot import daily_agg, daily_snapshot, hourly_latest
from starpulse.plans import landing, nightly, raw, rollups, streams
from starpulse.sources import lake
from tests.helpers import assert_same_rows, copy_table, split_table

RAW = "trending_observations"


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_rebuild_matches_the_single_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = counts(landing.rebuild_from_raw_log(spark, root))
    assert got["ods_trending_raw"] == spark.read.parquet(f"{root}/{RAW}.parquet").count()
    assert got["dwd_observations_dedup"] == raw.dedupe_observations(spark, root).count()
    assert got["dim_repo"] == raw.repo_dim_current(spark, root).count()
    assert got["dws_repo_hourly_agg"] == rollups.hourly_growth(spark, root).count()
    assert got["dwd_repo_stars_changelog_di"] == rollups.stars_changelog(spark, root).count()
    assert got["stg_repo_daily"] == nightly.staging_repo_daily(spark, root).count()
    assert got["quality_check_log"] == 5


def test_nightly_run_writes_every_model(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = counts(nightly.nightly_models_and_checks(spark, root))
    assert got["stg_repo_daily"] == nightly.staging_repo_daily(spark, root).count()
    assert got["dim_repo"] == nightly.dim_repo_versions(spark, root).count()
    assert got["fact_repo_hourly"] == got["stg_repo_daily"]
    assert got["quality_check_log"] == 5
    assert got["ods_trending_raw_compacted"] == spark.read.parquet(f"{root}/{RAW}.parquet").count()


def test_lake_and_serving_stream_equals_batch_tables(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(src, root, RAW, 4, None, 0, 2)
    streams.stream_lake_and_serving(spark, root, out, max_files_per_trigger=1)
    split_table(src, root, RAW, 4, None, 2, 4)
    got = counts(streams.stream_lake_and_serving(spark, root, out, max_files_per_trigger=1))
    obs = read_clean(spark.read.parquet(f"{src}/{RAW}.parquet"))
    snap = daily_snapshot(obs)
    assert got["dwd_repo_snapshot_di"] == snap.count()
    assert got["dws_repo_daily_agg"] == daily_agg(snap).count()
    assert got["dws_repo_hourly_agg"] == hourly_latest(obs).count()


def test_second_runs_append_to_logs_and_replace_boards(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path)
    for job, runs_kept in [
        (nightly.staging_quality_report, 2), (nightly.batch_lineage_log, 2), (rollups.language_trend_daily, 1),
        (rollups.top_repos_today, 1), (rollups.top_repos_by_language_today, 1),
    ]:
        once = job(spark, root, out=out).count()
        assert once and job(spark, root, out=out).count() == runs_kept * once


def test_leaderboard_refresh_writes_the_single_boards(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path)
    for _ in range(2):
        got = {r.board: r.row_count for r in landing.leaderboard_refresh(spark, root, out=out).collect()}

    def board(name):
        return spark.read.parquet(lake.current_version(spark, f"{out}/{name}"))

    assert_same_rows(board("top_repos"), rollups.top_repos_today(spark, root))
    assert_same_rows(board("top_repos_by_language"), rollups.top_repos_by_language_today(spark, root))
    assert_same_rows(board("repo_detail"), raw.repo_detail_as_of(spark, root))
    assert board("five_minute_movers").count() == got["five_minute_movers"]


def test_crash_in_a_keyed_load_loses_nothing(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path), T.StructType.fromDDL("k long, day string, v long")
    write = lake.append

    def load(*rows):
        lake.upsert_latest(spark, path, spark.createDataFrame(rows, schema), ["k"], [F.desc("v")], "day", schema)

    def crash(df, where, *args):
        if where.endswith("_folds"):
            raise RuntimeError("lost before the switch")
        write(df, where, *args)

    def table():
        return sorted(tuple(r) for r in lake.read_keyed(spark, path, schema, "day").collect())

    load((1, "a", 1), (2, "a", 5), (3, "b", 1))
    with monkeypatch.context() as broken:
        broken.setattr(lake, "append", crash)
        with pytest.raises(RuntimeError, match="lost before the switch"):
            load((1, "a", 2), (2, "a", 3), (4, "c", 1))
    assert table() == [(1, "a", 1), (2, "a", 5), (3, "b", 1)]
    load((1, "a", 2), (2, "a", 3), (4, "c", 1))
    assert table() == [(1, "a", 2), (2, "a", 5), (3, "b", 1), (4, "c", 1)]


def test_crawl_landing_appends_records_rejects_and_details(spark, data_dir):
    root = f"{data_dir}/odd"
    got = counts(landing.ingest_search_and_details(spark, root))
    assert got["ods_trending_raw"] == landing.normalize_search_pages(spark, root).count()
    assert got["ods_github_api_raw"] == landing.shape_detail_records(spark, root).count()


def test_detail_messages_keep_payload_json(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    copy_table(src, root, "crawler_messages")
    got = streams.ingest_detail_messages(spark, root, out)
    msgs = pd.read_parquet(f"{src}/crawler_messages.parquet")
    msgs = msgs[msgs.topic == "repo_detail_obs"]
    want = []
    for v in msgs.value:
        try:
            body = json.loads(v)
        except (TypeError, ValueError):
            continue
        if isinstance(body, dict):
            want.append(body.get("payload", "<absent>"))
    have = []
    for r in got.select("payload").collect():
        have.append("<absent>" if r.payload is None else json.loads(r.payload))
    def key(x):
        return json.dumps(x, sort_keys=True)

    assert sorted(map(key, have)) == sorted(map(key, want))
    assert got.filter(F.col("_insert_time").isNull()).count() == 0
