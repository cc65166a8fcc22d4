"""Jobs over crawled data on small built rows: JSON types, retractions, report rules, earliest deliveries."""

import datetime as dt
import json

import pytest

from starpulse.operators.cleaning import first_deliveries
from starpulse.operators.details import latest_items, payload_items
from starpulse.operators.histories import detail_item_state_changes
from starpulse.operators.responses import repo_contributors_current
from starpulse.operators.serving import REPORT_RULES, first_broken_rule
from starpulse.plans import nightly, provenance
from starpulse.schemas import RAW_DETAILS, RAW_OBSERVATIONS
from starpulse.sources import lake
from tests.helpers import assert_same_rows, rows


def at(text):
    return dt.datetime.fromisoformat(text + "+00:00")


def details(spark, records):
    """Made-up detail rows: (record id, repository, payload, crawl time); the ingest time is one minute later."""
    data = [(r, repo, "issues", p, None, t + "+00:00", at(t) + dt.timedelta(minutes=1)) for r, repo, p, t in records]
    return spark.createDataFrame(data, RAW_DETAILS)


def test_state_changes_take_only_real_items(spark):
    def one(state, number=7):
        return json.dumps([{"id": number, "state": state}])

    got = detail_item_state_changes(details(spark, [
        ("a", 1, one("open"), "2026-02-01T00:00:00"),
        ("b", 1, one("closed"), "2026-02-03T00:00:00"),
        ("b", 1, one("closed"), "2026-02-03T00:00:00"),
        ("c", 1, one("open"), "2026-02-04T00:00:00"),
        # No items: a quoted id, a state that is no text, text that holds an object, single quotes, a broken array.
        ("d", 1, one("closed", "7"), "2026-02-05T00:00:00"),
        ("e", 1, one(5), "2026-02-05T01:00:00"),
        ("f", 1, json.dumps([json.dumps({"id": 7, "state": "closed"})]), "2026-02-05T02:00:00"),
        ("g", 1, "[{'id': 7, 'state': 'closed'}]", "2026-02-05T03:00:00"),
        ("h", 1, one("closed") + "]", "2026-02-05T04:00:00"),
    ]))
    assert [(r.item_id, r.state_before, r.state_after) for r in got.orderBy("seen_after").collect()] == [
        (7, "open", "closed"), (7, "closed", "open")]


def test_contributors_are_replaced_as_a_whole(spark):
    def people(**counts):
        return json.dumps([{"login": k, "contributions": v} for k, v in counts.items()])

    data = [
        (1, 1, "contributors", 200, people(old=9), at("2026-02-01T00:00:00")),
        (2, 1, "contributors", 200, people(a=3, b=1, c="5", d=None), at("2026-02-02T00:00:00")),
        (3, 1, "contributors", 403, people(late=1), at("2026-02-03T00:00:00")),
        (4, 1, "contributors", 200, "{}", at("2026-02-04T00:00:00")),
        (5, 2, "contributors", 200, people(a=1), at("2026-02-01T00:00:00")),
        (6, 2, "contributors", 200, "[]", at("2026-02-02T00:00:00")),
        (7, 3, "contributors", 200, people(a=0), at("2026-02-01T00:00:00")),
    ]
    got = repo_contributors_current(spark.createDataFrame(
        data, "response_id long, repo_id long, data_type string, http_status int, body string, fetched_at timestamp"))
    assert [tuple(r)[:6] for r in got.orderBy("repo_id", "rank_no").collect()] == [
        (1, "a", 3, 0.75, 1, 2), (1, "b", 1, 0.25, 2, 2), (3, "a", 0, None, 1, 1)]


def test_earliest_delivery_decides_even_without_a_repository(spark):
    def item(number):
        return json.dumps([{"id": number, "state": "open"}])

    got = latest_items(payload_items(first_deliveries(details(spark, [
        ("a", None, item(1), "2026-02-01T00:00:00"), ("a", 5, item(1), "2026-02-02T00:00:00"),
        ("b", 5, item(2), "2026-02-01T00:00:00"), ("b", 5, item(3), "2026-02-01T00:00:00"), ("b", 5, item(4), "2026-02-01T00:00:01"),
        (None, 5, item(6), "2026-02-01T00:00:00"), (None, 5, item(6), "2026-02-03T00:00:00"),
    ]))))
    assert sorted(r.item_id for r in got.collect()) == [2, 3, 6]


@pytest.fixture
def crawled(spark, tmp_path):
    """Made-up observations of two crawler runs, r1 and r2, and one row without a batch."""
    known = spark.createDataFrame([
        ("a", 1, "x/a", 5, "r1_1", at("2026-02-01T00:00:00")), ("b", 1, "x/a", 9, "r2_1", at("2026-02-01T01:00:00")),
        ("c", 2, "x/b", 4, "r2_1", at("2026-02-02T01:00:00")), ("d", 3, "x/c", 1, None, at("2026-02-02T01:00:00")),
    ], "record_id string, repo_id long, repo_name string, stars long, crawl_batch string, _insert_time timestamp")
    rows_ = spark.createDataFrame([], RAW_OBSERVATIONS).unionByName(known, allowMissingColumns=True)
    rows_.coalesce(1).write.parquet(f"{tmp_path}/in/trending_observations.parquet")
    return f"{tmp_path}/in", f"{tmp_path}/out"


@pytest.mark.parametrize("times", [1, 2])
def test_retracted_run_leaves_log_and_snapshot(spark, crawled, times):
    root, out = crawled
    for _ in range(times):
        got = provenance.retract_crawler_run(spark, root, out=out)
    assert rows(got) == sorted([(1, "2026-02-01", 9, 5, False), (2, "2026-02-02", 4, None, True)], key=repr)
    log = spark.read.parquet(lake.current_version(spark, f"{out}/ods_trending_raw"))
    assert sorted(r.record_id for r in log.collect()) == ["a", "d"]
    assert sorted(r.record_id for r in spark.read.parquet(f"{out}/ods_trending_raw_retracted").collect()) == ["b", "c"]
    left = spark.read.parquet(f"{out}/dwd_repo_snapshot_di").filter("repo_id IS NOT NULL")
    assert sorted((r.repo_id, r.stars) for r in left.collect()) == [(1, 5), (3, 1)]


@pytest.mark.parametrize("runs", [[], ["r"], ["r3", "R2"]])
def test_unknown_runs_retract_nothing(spark, crawled, runs):
    assert provenance.retract_crawler_run(spark, crawled[0], runs, crawled[1]).count() == 0


def test_report_load_twice_changes_nothing_and_tells_rejects(spark, data_dir, tmp_path, monkeypatch):
    root, out = f"{data_dir}/sf0.001", str(tmp_path)
    monkeypatch.setitem(REPORT_RULES["ads_language_trend_1d"], "top_repo", (True, 12))

    def tables():
        return [spark.read.parquet(lake.current_version(spark, f"{out}/{name}")) for name in REPORT_RULES]

    first = provenance.publish_report_tables(spark, root, out)
    before = tables()
    again = provenance.publish_report_tables(spark, root, out)
    assert_same_rows(first, again)
    for old, new in zip(before, tables()):
        assert_same_rows(old, new)
    fates = first.filter("report_table = 'ads_language_trend_1d'").collect()
    long = [r for r in fates if len((r.top_repo or "").encode()) > 12]
    assert long and all(not r.loaded and r.failed_column == "top_repo" for r in long)
    assert before[0].count() == len(fates) - len(long) == sum(r.loaded for r in fates)


def test_first_broken_rule_counts_bytes(spark):
    df = spark.createDataFrame([(None, "x"), ("ok", "é" * 33), ("ok", None), ("ok", "é" * 32)], "a string, b string")
    broken = df.select(first_broken_rule({"a": (False, None), "b": (True, 64)}).alias("c")).collect()
    assert [r.c for r in broken] == ["a", "b", None, None]


def test_restated_days_replace_only_their_dates(spark, tmp_path):
    # Made-up observations: the second row of 1 February arrives after the nightly run has published that day.
    data = [("a", 1, 5, "2026-02-01T10:00:00+00:00", at("2026-02-01T10:01:00")), ("b", 1, 8, "2026-02-01T23:59:00+00:00", at("2026-02-02T00:30:00")),
            ("c", 1, 9, "2026-02-02T10:00:00+00:00", at("2026-02-02T10:01:00")), ("d", 2, 3, "2026-02-03T10:00:00+00:00", at("2026-02-05T00:00:00"))]
    known = spark.createDataFrame(data, "record_id string, repo_id long, stars long, event_time string, _insert_time timestamp")
    spark.createDataFrame([], RAW_OBSERVATIONS).unionByName(known, allowMissingColumns=True).write.parquet(f"{tmp_path}/in/trending_observations.parquet")
    out = f"{tmp_path}/out"
    for _ in range(2):
        got = nightly.nightly_restatements(spark, f"{tmp_path}/in", out)
    assert [(str(r.snapshot_date), r.missing, r.stars_published, r.stars_final) for r in got.orderBy("snapshot_date").collect()] == [
        ("2026-02-01", False, 5, 8), ("2026-02-03", True, None, 3)]
    table = spark.read.parquet(f"{out}/stg_repo_daily").orderBy("snapshot_date").collect()
    assert [(str(r.snapshot_date), r.stars) for r in table] == [("2026-02-01", 8), ("2026-02-02", 9), ("2026-02-03", 3)]
