"""Streams equal their batch definitions across micro-batches, restarts and replays."""

import datetime as dt
import json
import math

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starpulse.operators.cleaning import dedupe_records, read_clean
from starpulse.operators.growth import hourly_growth, stars_changelog
from starpulse.operators.snapshot import daily_snapshot, snapshot_order
from starpulse.sources.messages import decode_details
from starpulse.plans import streams
from starpulse.schemas import RAW_COLUMNS, RAW_OBSERVATIONS
from starpulse.sources import lake
from starpulse.streaming import stateful, upserts
from starpulse.streaming.growth import five_minute_windows, rank_windows
from tests.helpers import assert_same_rows, copy_table, split_table

RAW = "trending_observations"


@pytest.fixture
def src(data_dir):
    return f"{data_dir}/sf0.001"


def batch_input(spark, src_root):
    return read_clean(spark.read.parquet(f"{src_root}/{RAW}.parquet"))


def movers(dedup, n=3):
    return rank_windows(five_minute_windows(stars_changelog(dedup)), n)


GROWTH_STREAMS = [
    (streams.stream_stars_changelog, stars_changelog, {}),
    (streams.stream_hourly_growth, hourly_growth, {}),
    (streams.five_minute_movers, movers, {"n": 3}),
]


@pytest.mark.parametrize("stream, batch, params", GROWTH_STREAMS)
def test_growth_streams_equal_batch_for_shuffled_rows_across_restart(spark, src, tmp_path, stream, batch, params):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(src, root, RAW, 4, None, 0, 2)
    stream(spark, root, out, max_files_per_trigger=1, **params)
    split_table(src, root, RAW, 4, None, 2, 4)
    got = stream(spark, root, out, max_files_per_trigger=1, **params)
    assert_same_rows(got, batch(dedupe_records(batch_input(spark, src))))


def land(spark, folder, rows):
    """Append made-up observations of one repository: (record id, ingest time, stars)."""
    known = spark.createDataFrame([(r, 1, dt.datetime.fromisoformat(t + "+00:00"), s) for r, t, s in rows],
                                  "record_id string, repo_id long, _insert_time timestamp, stars long")
    empty = spark.createDataFrame([], RAW_OBSERVATIONS)
    empty.unionByName(known, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("stream, batch, params", GROWTH_STREAMS)
def test_growth_streams_mend_a_crash_and_a_day_that_becomes_empty(spark, tmp_path, monkeypatch, stream, batch, params):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    folder = f"{root}/{RAW}.parquet"
    # The redelivery of "b" arrives before its original, which lies on an earlier day.
    land(spark, folder, [("a", "2026-02-02T01:00:00", 5), ("b", "2026-02-04T01:00:00", 9)])
    stream(spark, root, out, **params)
    land(spark, folder, [("b", "2026-02-02T23:59:00", 9), ("c", "2026-02-05T00:01:00", 7)])

    def crash(*args):
        raise RuntimeError("lost after the log was written")

    with monkeypatch.context() as broken:
        broken.setattr(streams.sgrowth, "replace_since", crash)
        with pytest.raises(Exception, match="lost after the log was written"):
            stream(spark, root, out, **params)
    got = stream(spark, root, out, **params)
    assert got.count() > 0
    assert_same_rows(got, batch(dedupe_records(read_clean(spark.read.parquet(folder)))))


def test_snapshot_upsert_is_order_free_and_replay_safe(spark, src, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(src, root, RAW, 4, None)
    first = streams.snapshot_daily_upsert(spark, root, out, max_files_per_trigger=1)
    want = daily_snapshot(batch_input(spark, src))
    assert_same_rows(first, want)
    # Replaying every batch against the same table (fresh checkpoint) changes nothing.
    import shutil

    shutil.rmtree(f"{out}/_checkpoints")
    again = streams.snapshot_daily_upsert(spark, root, out, max_files_per_trigger=2)
    assert_same_rows(again, want)


def test_folding_keeps_every_row_and_survives_a_crash(spark, src, tmp_path, monkeypatch):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    monkeypatch.setattr(upserts, "FOLD_EVERY", 2)
    split_table(src, root, RAW, 5, None, 0, 1)
    streams.snapshot_daily_upsert(spark, root, out)
    split_table(src, root, RAW, 5, None, 1, 3)
    write = lake.append

    def crash(df, path, *args):
        if path.endswith("_folds"):
            raise RuntimeError("lost before the switch")
        write(df, path, *args)

    with monkeypatch.context() as broken:
        broken.setattr(lake, "append", crash)
        with pytest.raises(Exception, match="lost before the switch"):
            streams.snapshot_daily_upsert(spark, root, out, max_files_per_trigger=1)
    got = streams.snapshot_daily_upsert(spark, root, out, max_files_per_trigger=1)
    seen = spark.read.parquet(f"{root}/{RAW}.parquet")
    assert_same_rows(got, daily_snapshot(read_clean(seen)))
    split_table(src, root, RAW, 5, None, 3, 5)
    assert_same_rows(streams.snapshot_daily_upsert(spark, root, out, max_files_per_trigger=1), daily_snapshot(batch_input(spark, src)))
    # After a fold the table holds one row per key, and a second fold finds nothing to do.
    path, keys = f"{out}/dwd_repo_snapshot_di", ["repo_id", "snapshot_date"]
    fold = (spark, path, upserts.snapshot_schema(), "snapshot_date", keys, snapshot_order())
    lake.fold_keyed(*fold)
    assert lake.fold_keyed(*fold) == []
    rows = lake.read_keyed(spark, path, upserts.snapshot_schema(), "snapshot_date")
    assert rows.count() == rows.select(*keys).distinct().count() == daily_snapshot(batch_input(spark, src)).count()


def brute_force_dedupe(pdf: pd.DataFrame, horizon_s: float) -> pd.DataFrame:
    pdf = pdf[pdf.record_id.notna()].copy()
    pdf["_t"] = pdf["_insert_time"].astype("datetime64[ns, UTC]").astype("int64")
    pdf = pdf.sort_values(["_t", "stars"], ascending=[True, False], na_position="last", kind="mergesort")
    kept, last = [], {}
    for i, (rid, t) in enumerate(zip(pdf.record_id, pdf._t)):
        prev = last.get(rid)
        if prev is None or (t - prev) / 1e9 > horizon_s:
            kept.append(i)
            last[rid] = t
    return pdf.iloc[kept].drop(columns=["_t"])


@pytest.mark.parametrize("tables", ["src", "odd_without_ties"])
def test_stream_dedupe_matches_brute_force(spark, request, tmp_path, tables):
    src = request.getfixturevalue(tables)
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    split_table(src, root, RAW, 3, "_insert_time")
    got = streams.stream_dedupe_records(spark, root, out, max_files_per_trigger=1, horizon="10 minutes")
    pdf = pd.read_parquet(f"{src}/{RAW}.parquet", dtype_backend="pyarrow")
    kept = brute_force_dedupe(pdf, 600.0)[RAW_COLUMNS]
    want = spark.createDataFrame(pa.Table.from_pandas(kept, preserve_index=False))
    assert_same_rows(got.select(*RAW_COLUMNS), want)


def test_stream_dedupe_keeps_late_rows_and_survives_replays(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    folder = f"{root}/{RAW}.parquet"
    land(spark, folder, [("a", "2026-02-02T12:00:00", 5), ("b", "2026-02-02T23:55:00", 1), ("b", "2026-02-02T23:55:00", 2)])
    streams.stream_dedupe_records(spark, root, out)
    # A late row of "a"; redeliveries of "b" past midnight, nine and eleven minutes after the kept row.
    land(spark, folder, [("a", "2026-02-02T10:00:00", 4), ("b", "2026-02-03T00:04:00", 3), ("b", "2026-02-03T00:06:00", 4),
                         ("b", "2026-02-03T00:15:00", 5), (None, "2026-02-03T00:15:00", 6)])
    streams.stream_dedupe_records(spark, root, out)
    want = [("a", 4), ("a", 5), ("b", 2), ("b", 4)]
    assert sorted((r.record_id, r.stars) for r in streams.stream_dedupe_records(spark, root, out).collect()) == want
    stateful.keep_first_deliveries(spark, spark.read.parquet(folder), f"{out}/ods_trending_dedup", "10 minutes")
    assert sorted((r.record_id, r.stars) for r in streams.stream_dedupe_records(spark, root, out).collect()) == want


def test_consumer_progress_counts_every_message_once_across_restarts(spark, src, tmp_path):
    root, out, name = str(tmp_path / "in"), str(tmp_path / "out"), "crawler_messages"
    began = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    split_table(src, root, name, 4, None, 0, 2)
    streams.stream_consumer_progress(spark, root, out, max_files_per_trigger=1)
    split_table(src, root, name, 4, None, 2, 4)
    got = streams.stream_consumer_progress(spark, root, out, max_files_per_trigger=1).toPandas()
    messages = spark.read.parquet(f"{src}/{name}.parquet").toPandas()
    want = messages.groupby(["topic", "shard"], as_index=False).agg(
        message_cnt=("value", "size"), last_offset=("offset_no", "max"), last_msg_time=("msg_time", "max"))
    got = got.sort_values(["topic", "shard"], ignore_index=True)
    assert got[want.columns].values.tolist() == want.values.tolist()
    assert got.proc_time.between(began, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).all()
    assert (got.lag_seconds == (got.proc_time - got.last_msg_time).dt.total_seconds() // 1).all()


def test_five_minute_movers_match_brute_force(spark, src, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    copy_table(src, root, RAW)
    got = streams.five_minute_movers(spark, root, out, n=3).toPandas()
    changes = stars_changelog(dedupe_records(batch_input(spark, src))).toPandas()
    changes["window_start"] = changes["event_time"].dt.floor("5min")
    gains = changes.groupby(["window_start", "repo_id"], as_index=False)["stars_delta"].sum()
    gains = gains.sort_values(["window_start", "stars_delta", "repo_id"], ascending=[True, False, True])
    gains["rank_no"] = gains.groupby("window_start").cumcount() + 1
    top = gains[gains.rank_no <= 3].rename(columns={"stars_delta": "stars_gain"})
    columns = ["window_start", "repo_id", "stars_gain", "rank_no"]
    got = got.sort_values(["window_start", "rank_no"])[columns]
    assert got.values.tolist() == top[columns].values.tolist()


TYPES = {
    "record_id": str, "repo_id": int, "repo_name": str, "description": str, "url": str, "language": str,
    "stars": int, "forks": int, "daily_stars": int, "stars_1d": int, "stars_7d": int, "topics": list,
    "owner": str, "license": str, "is_fork": bool, "created_at": str, "open_issues": int,
    "crawl_batch": str, "event_time": str,
}


def decode_by_hand(value):
    """The landing rules written out in plain Python: None when the message is rejected."""
    try:
        body = json.loads(value)
    except (TypeError, ValueError):
        return None
    if not isinstance(body, dict):
        return None
    row = {}
    for name, kind in TYPES.items():
        v = body.get(name)
        if kind is int:
            ok = isinstance(v, int) and not isinstance(v, bool)
        elif kind is list:
            ok = isinstance(v, list) and all(isinstance(x, str) or x is None for x in v)
        else:
            ok = isinstance(v, kind)
        row[name] = v if ok else None
    row["language"] = row["language"] if row["language"] is not None else "Unknown"
    row["license"] = row["license"] if row["license"] is not None else ""
    return row


def test_ingest_trending_matches_hand_decoding(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    copy_table(src, root, "crawler_messages")
    got = streams.ingest_trending_messages(spark, root, out)
    msgs = pd.read_parquet(f"{src}/crawler_messages.parquet")
    msgs = msgs[msgs.topic == "repo_trending_obs"]
    expected = []
    for value, ts in zip(msgs.value, msgs.msg_time):
        row = decode_by_hand(value)
        if row is not None:
            expected.append(row)
    assert got.count() == len(expected)
    got_ids = sorted((r.record_id or "", r.stars if r.stars is not None else -1, r.language) for r in
                     got.select("record_id", "stars", "language").collect())
    want_ids = sorted((r["record_id"] or "", r["stars"] if r["stars"] is not None else -1, r["language"])
                      for r in expected)
    assert got_ids == want_ids
    bad = spark.read.parquet(f"{out}/quarantine").count()
    assert bad == len(msgs) - len(expected)
    assert got.filter(F.col("raw_json").isNotNull()).count() == 0
    assert not math.isnan(got.count())


def test_message_members_of_another_type_are_null(spark):
    values = [  # made-up bodies with mistyped, repeated and nested members
        '{"record_id": 12, "repo_id": 1, "data_type": "issues", "payload": [{"id": 1, "title": "é"}]}',
        '{"record_id": {"a": 1}, "repo_id": 2, "data_type": "x", "data_type": "pulls", "payload": []}',
        '{"record_id": "r3", "repo_id": "3", "crawl_batch": true}',
    ]
    messages = spark.createDataFrame([("repo_detail_obs", v) for v in values], "topic string, value string").withColumn(
        "msg_time", F.lit("2026-02-02").cast("timestamp"))
    got = decode_details(messages).select("record_id", "repo_id", "data_type", "payload", "crawl_batch").collect()
    assert [tuple(r) for r in got] == [
        (None, 1, "issues", '[{"id":1,"title":"é"}]', None), (None, 2, "pulls", "[]", None), ("r3", None, None, None, None)]
