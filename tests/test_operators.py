"""Operators checked against brute-force versions, round trips and invariants on small built rows."""

import datetime as dt
import glob
import hashlib
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starpulse.functions.columns import iso_utc_text, md5_id
from starpulse.functions.json import is_json_object, json_reject_reason
from starpulse.operators.cleaning import dedupe_records, dedupe_written, read_clean
from starpulse.operators.details import payload_items
from starpulse.operators.growth import (
    changes_of_steps, hourly_slots, observation_steps, slots_of_steps, stars_changelog,
)
from starpulse.operators.keyed import distributed_row_number, upsert_columns, with_previous
from starpulse.operators.reports import approx_distinct_repos
from starpulse.operators.serving import conform
from starpulse.plans import nightly, raw, rollups
from starpulse.plans.landing import normalize_search_pages
from starpulse.schemas import HOURLY_COLUMNS, RAW_COLUMNS, RAW_OBSERVATIONS
from starpulse.sources.messages import encode_observations
from tests.helpers import assert_same_rows

UTC = dt.timezone.utc


def skewed_rows(spark, n=3000):
    """Built rows where one key holds a third of everything, with NULL values and repeated values."""
    data = []
    for i in range(n):
        key = 0 if i % 3 == 0 else i % 37
        value = None if i % 101 == 0 else (i * 7919) % 50
        data.append((key, f"g{i % 4 if key else 'hot'}", value, i))
    return spark.createDataFrame(data, "key long, grp string, value long, id long")


def test_distributed_row_number_equals_plain_window(spark):
    df = skewed_rows(spark)
    order = [F.col("value").desc_nulls_last(), F.col("id").asc()]
    got = distributed_row_number(df, order, (), "rn")
    want = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert_same_rows(got, want)
    got_g = distributed_row_number(df, order, ("grp",), "rn")
    want_g = df.withColumn("rn", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("bigint"))
    assert_same_rows(got_g, want_g)


def test_with_previous_equals_lag_over_whole_key(spark):
    df = skewed_rows(spark).withColumn("chunk", (F.col("id") / 97).cast("long"))
    got = with_previous(df, ["key"], "chunk", ["id"], ["value"])
    want = df.withColumn("prev_value", F.lag("value").over(Window.partitionBy("key").orderBy("id")))
    assert_same_rows(got.select(*want.columns), want)


@pytest.fixture(scope="module")
def dedup(spark, data_dir):
    return dedupe_records(read_clean(spark.read.parquet(f"{data_dir}/odd/trending_observations.parquet")))


def test_hourly_increments_add_up_to_last_minus_first(spark, dedup):
    slots = hourly_slots(dedup).groupBy("repo_id").agg(F.sum("stars_increment").alias("inc"))
    w = Window.partitionBy("repo_id").orderBy("_insert_time", "record_id")
    ends = dedup.filter(F.col("stars").isNotNull()).select(
        "repo_id", F.first("stars").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("f"),
        F.last("stars").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("l"),
    ).distinct()
    bad = slots.join(ends, "repo_id").filter(F.col("inc") != F.col("l") - F.col("f"))
    assert bad.count() == 0


def test_changelog_deltas_add_up(spark, dedup):
    ch = stars_changelog(dedup)
    assert ch.filter(F.col("stars_delta") != F.col("stars_after") - F.col("stars_before")).count() == 0
    assert ch.filter(F.col("stars_delta") == 0).count() == 0
    assert ch.groupBy("repo_id", "event_time").count().filter("count > 1").count() == 0


def test_shared_steps_give_both_growth_tables(spark):
    """Also with several observations at one instant, absent fork counts and days without any."""
    start = dt.datetime(2026, 2, 1, 22, 0, tzinfo=UTC)
    rows = spark.createDataFrame([
        (f"r{i * 7 % 600:03}", i % 5, f"o/r{i % 5}{i % 3}", "Go", None if i % 11 == 0 else i * i % 17,
         None if i % 6 == 0 else i * 3 % 19, start + dt.timedelta(minutes=i // 12 * 25 + (i // 200) * 3000))
        for i in range(600)
    ], "record_id string, repo_id long, repo_name string, language string, stars long, forks long, _insert_time timestamp")
    steps, slots = observation_steps(rows), hourly_slots(rows)
    assert_same_rows(slots_of_steps(steps).select(*slots.columns), slots)
    assert_same_rows(changes_of_steps(steps), stars_changelog(rows))


def test_dedupe_of_a_written_log_equals_the_plain_one(spark):
    """Records delivered once or again, rows without a key, and more repeated records than may be sent to every task."""
    start = dt.datetime(2026, 2, 1, tzinfo=UTC)
    log = spark.createDataFrame([
        (None if i % 50 == 0 else f"r{i % 240}", None if i % 70 == 0 else i % 9, i // 2 % 13, start + dt.timedelta(minutes=i * 37 % 400))
        for i in range(400)
    ], "record_id string, repo_id long, stars long, _insert_time timestamp")
    want = dedupe_records(log)
    assert_same_rows(dedupe_written(log), want)
    assert_same_rows(dedupe_written(log, max_repeated=0), want)


def test_dedupe_keeps_an_earliest_delivery_with_most_stars(spark, data_dir):
    raw = read_clean(spark.read.parquet(f"{data_dir}/odd/trending_observations.parquet"))
    got = dedupe_records(raw)
    assert got.groupBy("record_id").count().filter("count > 1").count() == 0
    keyed = raw.filter("record_id is not null and repo_id is not null and _insert_time is not null")
    best = keyed.groupBy("record_id").agg(F.min("_insert_time").alias("t"))
    top = keyed.join(best, "record_id").filter(F.col("_insert_time") == F.col("t")).groupBy("record_id").agg(
        F.max("stars").alias("s")
    )
    check = got.join(top, "record_id").filter(
        ~F.col("stars").eqNullSafe(F.col("s")) & ~(F.col("stars").isNull() & F.col("s").isNull())
    )
    assert check.count() == 0
    assert got.count() == keyed.select("record_id").distinct().count()


def test_encode_round_trip(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/trending_observations.parquet")
    text = encode_observations(raw)
    back = text.select(F.from_json("value", RAW_OBSERVATIONS, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r")).select("r.*")
    assert_same_rows(back.select(*RAW_COLUMNS), raw.select(*RAW_COLUMNS))
    sample = text.first()["value"]
    assert set(json.loads(sample)) == set(RAW_COLUMNS)


def test_json_object_check_and_reasons(spark):
    # Message bodies made up for the test: valid, broken and non-object JSON.
    rows = [("{}", True), ('  {"a": 1}\n', True), ("", False), ("null", False), ("[]", False), ("12", False),
            ('"x"', False), ('{"a": ', False), ('{"a":1} tail', False), (None, False), ('{"é": "ü"}', True)]
    df = spark.createDataFrame(rows, "v string, ok boolean")
    out = df.select("ok", F.coalesce(is_json_object(F.col("v")), F.lit(False)).alias("got"),
                    json_reject_reason(F.col("v")).alias("why")).collect()
    for r in out:
        assert r.got == r.ok
        assert (r.why is None) == r.ok


def test_event_time_text_and_record_id_match_python(spark):
    times = [dt.datetime(2026, 3, 1, 10, 0, 0, tzinfo=UTC), dt.datetime(2026, 3, 1, 10, 0, 0, 123456, tzinfo=UTC),
             dt.datetime(2026, 2, 28, 23, 59, 59, 100, tzinfo=UTC)]
    df = spark.createDataFrame([(7, t) for t in times], "repo_id long, ts timestamp")
    got = df.select(iso_utc_text(F.col("ts")).alias("e"), md5_id(F.col("repo_id"), iso_utc_text(F.col("ts"))).alias("id")).collect()
    for t, r in zip(times, got):
        assert r.e == t.isoformat()
        assert r.id == hashlib.md5(f"7:{t.isoformat()}".encode()).hexdigest()


def test_upsert_columns_matches_keys_exactly(spark):
    target = spark.createDataFrame([("a", "1", "first", dt.datetime(2026, 1, 1)), ("b", "2", "second", dt.datetime(2026, 1, 1))],
                                   "config_key string, config_value string, description string, updated_at timestamp")
    updates = spark.createDataFrame([("a", "9", dt.datetime(2026, 2, 2)), ("a", "8", dt.datetime(2026, 2, 1)),
                                     ("A", "7", dt.datetime(2026, 2, 3)), (" b", None, dt.datetime(2026, 2, 4))],
                                    "config_key string, config_value string, updated_at timestamp")
    got = {r.config_key: r for r in upsert_columns(target, updates, ["config_key"], ["config_value", "updated_at"], "updated_at").collect()}
    assert got["a"].config_value == "9" and got["a"].description == "first"
    assert got["b"].config_value == "2"
    assert got["A"].description is None and got[" b"].config_value is None
    assert len(got) == 4


def test_conform_rejects_with_rule(spark):
    rows = [(1, "o/r", "Python", "2026-03-01/10"), (2, "x" * 300, "Go", "2026-03-01/10"), (3, None, "Go", "2026-03-01/10"),
            (4, "o/é" * 90, "Go", "2026-03-01/10"), (5, "o/r", "L" * 70, "2026-03-01/10")]
    df = spark.createDataFrame(rows, "repo_id long, repo_name string, language string, hour_slot string")
    valid, rejects = conform(df, HOURLY_COLUMNS)
    assert [r.repo_id for r in valid.collect()] == [1]
    rules = {r.repo_id: r.failed_rule for r in rejects.collect()}
    assert rules[2].startswith("repo_name longer") and rules[3] == "repo_name is null"
    assert rules[4].startswith("repo_name longer") and rules[5].startswith("language longer")
    assert valid.first().rank_by_stars == 999999


def test_approx_distinct_is_close_and_exact_when_small(spark, dedup):
    got = {(r.stat_date, r.language): r.repos for r in approx_distinct_repos(dedup).collect()}
    exact = dedup.groupBy(F.date_format("_insert_time", "yyyy-MM-dd").alias("d"), "language").agg(
        F.count_distinct("repo_id").alias("n")
    ).collect()
    assert len(exact) == len(got)
    for r in exact:
        est = got[(r.d, r.language)]
        if r.n < 100:
            assert est == r.n
        else:
            assert abs(est - r.n) <= 0.05 * r.n


def test_search_pages_match_hand_flattening(spark, data_dir):
    src = f"{data_dir}/odd"
    got = normalize_search_pages(spark, src).collect()
    pages = pq.read_table(f"{src}/search_pages.parquet").to_pylist()
    want = []
    for p in pages:
        if p["http_status"] != 200:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("items"), list):
            continue
        for it in body["items"]:
            if not isinstance(it, dict):
                continue
            if any(k not in it for k in ("id", "full_name", "html_url", "stargazers_count", "forks_count")):
                continue
            if "owner" in it and it["owner"] is None:
                continue
            lic = it.get("license")
            want.append((p["page_id"], it["id"], it.get("language", "Unknown"), it.get("description", ""),
                         (lic or {}).get("spdx_id", "") if lic is not None else "",
                         (it["owner"] or {}).get("login") if "owner" in it else ""))
    def key(row):
        return tuple(str(v) for v in row)

    have = [(r.page_id, r.repo_id, r.language, r.description, r.license, r.owner) for r in got]
    assert sorted(have, key=key) == sorted(want, key=key)


def test_tiered_read_keeps_every_slot_after_an_early_cutoff(spark, data_dir):
    day = lambda month, d: dt.datetime(2026, month, d, tzinfo=dt.timezone.utc)
    root = f"{data_dir}/sf0.001"
    got = rollups.read_tiered_hourly(spark, root, day(1, 1), day(5, 1), day(1, 15))
    assert got.count() == rollups.hourly_growth(spark, root).count() and got.filter("tier = 'cold'").isEmpty()


def test_json_is_read_to_the_end_of_the_text(spark):
    texts = ['{"a":1}', ' {"a":1,"a":2} ', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}], [{"b":2}', "[1]", "null", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in rows.filter(is_json_object(F.col("t"))).orderBy("i").collect()] == [0, 1]
    now = dt.datetime(2026, 2, 3)
    payloads = ['[1,{"id":3}]', '[{"id":1}] junk', '{"id":5}', '[{"id":7},null]']
    details = spark.createDataFrame(
        [(str(i), 1, "issues", p, now) for i, p in enumerate(payloads)],
        "record_id string, repo_id bigint, data_type string, payload string, _insert_time timestamp")
    assert sorted(r.item_id for r in payload_items(details).collect()) == [3, 7]


def test_detail_lookup_of_no_ids_is_empty(spark, data_dir):
    assert raw.repo_detail_as_of(spark, f"{data_dir}/sf0.001", ids=[]).isEmpty()


def test_replace_daily_partitions_leaves_other_days_alone(spark, data_dir, tmp_path, monkeypatch):
    """File times are taken between the first load and the second."""
    spark.conf.set("spark.starpulse.lake", str(tmp_path))
    load, between = rollups.lake.upsert_latest, []

    def times():
        table = str(tmp_path / "replace_daily_partitions" / "*" / "dwd_repo_snapshot_di" / "snapshot_date=*" / "*" / "*.parquet")
        return {p: os.stat(p).st_mtime_ns for p in glob.glob(table)}

    def timed_load(*args, **kwargs):
        between.append(times())
        return load(*args, **kwargs)

    monkeypatch.setattr(rollups.lake, "upsert_latest", timed_load)
    try:
        got = rollups.replace_daily_partitions(spark, f"{data_dir}/sf0.001")
        assert got.groupBy("repo_id", "snapshot_date").count().filter("count > 1").count() == 0
        first, after = between[1], times()
        early = {p: t for p, t in first.items() if "snapshot_date=2026-02-0" in p}
        assert early and not between[0] and set(after) - set(first)
        assert early == {p: t for p, t in after.items() if "snapshot_date=2026-02-0" in p}
    finally:
        spark.conf.unset("spark.starpulse.lake")


def test_monthly_layout_and_compaction(spark, data_dir, tmp_path):
    spark.conf.set("spark.starpulse.lake", str(tmp_path))
    try:
        monthly = rollups.write_hourly_monthly(spark, f"{data_dir}/sf0.001")
        months = sorted(os.path.basename(p) for p in glob.glob(str(tmp_path / "write_hourly_monthly" / "*" / "dws_repo_hourly_agg" / "slot_month=*")))
        assert months == sorted(f"slot_month={m}" for m in {r.slot_month for r in monthly.select("slot_month").distinct().collect()})
        compacted = nightly.compact_raw_log(spark, f"{data_dir}/sf0.001", max_records_per_file=100)
        raw = spark.read.parquet(f"{data_dir}/sf0.001/trending_observations.parquet")
        assert_same_rows(compacted, raw)
        files = glob.glob(str(tmp_path / "compact_raw_log" / "*" / "ods_trending_raw_compacted" / "ingest_date=*" / "*.parquet"))
        for f in files:
            t = pq.read_table(f, columns=["repo_id", "_insert_time"]).to_pylist()
            assert len(t) <= 100
            keys = [((r["repo_id"] is not None, r["repo_id"] or 0), r["_insert_time"]) for r in t]
            assert keys == sorted(keys)
    finally:
        spark.conf.unset("spark.starpulse.lake")


def test_large_slots_rank_the_same_as_small_ones(spark, dedup):
    from starpulse.operators.growth import rank_in_slots

    slots = hourly_slots(dedup)
    assert_same_rows(rank_in_slots(slots, max_slot_rows=3), rank_in_slots(slots))


def test_language_dim_merge_keeps_the_earlier_first_date(spark):
    from starpulse.operators.dims import merge_language_dim

    cols = "language_id long, language_name string, category string, is_mainstream boolean, first_seen_date string, etl_time timestamp"
    t = dt.datetime(2026, 3, 4)
    old = spark.createDataFrame([(1, "Go", "Systems", True, "2026-02-02", t), (2, "Zig", "Other", False, "2026-02-05", t)], cols)
    new = spark.createDataFrame([(1, "Go", "Systems", True, "2026-02-10", t), (3, "Lua", "Other", False, "2026-02-11", t)], cols)
    got = {r.language_name: r.first_seen_date for r in merge_language_dim(old, new).collect()}
    assert got == {"Go": "2026-02-02", "Zig": "2026-02-05", "Lua": "2026-02-11"}


def test_processing_time_column_is_added(spark):
    from starpulse.streaming.ingest import with_processing_time

    df = with_processing_time(spark.range(3))
    assert df.columns == ["id", "proc_time"] and df.filter("proc_time is null").count() == 0
