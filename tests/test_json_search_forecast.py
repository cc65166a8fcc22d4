"""Undeclared JSON, pseudonyms, communities, text search and star forecasts."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from starpulse.functions import json_trees
from starpulse.operators import communities, json_logs, text_search
from starpulse.plans import insights, raw
from starpulse.plans.common import FORECAST_AS_OF, deduped
from starpulse.sources import lake
from tests.helpers import assert_same_rows, rows


def test_field_profile_counts_each_message_once(spark):
    first, last = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 3, 0, 0, 0, 123456)
    # Made-up messages: nested arrays, a repeated name, broken text, an array, an empty object, text after the object.
    texts = ['{"a": [[1, null], [2.5]], "b": {"c": true}}', '{"a": 1, "a": "x"}', '{"a": ', "[1]", None, "{}", "{} {}", '{"a": NaN}', "{'a': 1}"]
    data = [("t", text, last if i == 1 else first) for i, text in enumerate(texts)] + [(None, '{"é.x": 1}', None)]
    got = json_logs.field_profile(spark.createDataFrame(data, "topic string, value string, msg_time timestamp"))
    assert rows(got) == sorted([
        ("t", "a", "array", 1, 0.333333, first, first), ("t", "a[]", "array", 1, 0.333333, first, first),
        ("t", "a[][]", "number", 1, 0.333333, first, first), ("t", "a[][]", "null", 1, 0.333333, first, first),
        ("t", "b", "object", 1, 0.333333, first, first), ("t", "b.c", "boolean", 1, 0.333333, first, first),
        ("t", "a", "string", 1, 0.333333, last, last), (None, "é.x", "number", 1, 1.0, None, None),
    ], key=lambda row: tuple((x is None, repr(x)) for x in row))


def test_json_text_keeps_numbers_and_structure():
    text = r'[1.0, 1e400, 12345678901234567890123, "1", {"x": [], "y": {}, "z": "\ud800\n"}, null, true, [[2]]]'
    again = json_trees.to_text(json_trees.parse(text))
    assert again.replace(" ", "") == text.replace(" ", "")


def test_logins_become_stable_pseudonyms(spark, data_dir, tmp_path):
    def name(login):
        return hashlib.sha256(("s" + login).encode()).hexdigest()

    # Made-up payloads: logins at several depths, of other types, and in text that is no array.
    texts = ['[{"login": "ann", "user": {"login": "bob", "Login": "ann"}, "n": 1.50}, [{"login": "ann"}]]',
             '[{"login": 5}, {"login": null}, {"login": {"login": "é"}}]', '{"login": "ann"}', '[{"login": "ann"}', None, "[]"]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, payload string")
    got = [(r.payload and json.loads(r.payload), r.logins_replaced) for r in json_logs.anonymize_logins(df, "s").orderBy("id").collect()]
    assert got == [
        ([{"login": name("ann"), "user": {"login": name("bob"), "Login": "ann"}, "n": 1.5}, [{"login": name("ann")}]], 3),
        ([{"login": 5}, {"login": None}, {"login": {"login": name("é")}}], 1), (None, 0), (None, 0), (None, 0), ([], 0)]
    log = spark.read.parquet(f"{data_dir}/odd/api_raw_details.parquet")
    shared = raw.anonymize_detail_log(spark, f"{data_dir}/odd", out=str(tmp_path))
    assert_same_rows(log.drop("payload"), shared.drop("payload", "logins_replaced"))
    assert_same_rows(shared, spark.read.parquet(lake.current_version(spark, f"{tmp_path}/api_raw_details_shared")))


def test_communities_follow_chains_and_one_login_everywhere(spark):
    chain = [(i + shift, f"c{i}") for i in range(40) for shift in (0, 1)]
    everywhere = [(100 + i, "bot") for i in range(300)]
    data = chain + everywhere + [(50, "solo"), (50, "solo"), (None, "bot"), (51, None)]
    got = {r.repo_id: tuple(r)[1:] for r in communities.developer_communities(
        spark.createDataFrame(data, "repo_id long, login string")).collect()}
    assert len(got) == 41 + 300 + 1
    assert got[50] == (50, 1, 1, 0) and got[399] == (100, 300, 1, 1)
    assert got[0] == (0, 41, 40, 1) and got[20] == (0, 41, 40, 2)
    assert communities.developer_communities(spark.createDataFrame([], "repo_id long, login string")).count() == 0


def test_search_answers_later_phrases_from_the_index(spark, tmp_path):
    repos = spark.createDataFrame([
        (1, "x/Fast-Parser", "A FAST parser, fast!", ["parser", None]), (2, "x/other", None, None), (3, None, None, None),
        (4, "y/parser", "", []),
    ], "repo_id long, repo_name string, description string, topics array<string>")
    text_search.write_index(repos, str(tmp_path))
    got = text_search.search(spark, str(tmp_path), ["fast", "FAST", "parser y", "...", "absent"])
    found = {}
    for r in got.orderBy("phrase", "rank_no").collect():
        found.setdefault(r.phrase, []).append((r.repo_id, r.score))
    assert [i for i, _ in found["parser y"]] == [4, 1]
    assert found["fast"] == found["FAST"] and set(found) == {"fast", "FAST", "parser y"}
    assert text_search.search(spark, str(tmp_path), ["parser"], n=1).count() == 1


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_forecast_beats_expecting_no_growth(spark, data_dir, tmp_path, size):
    root, out = f"{data_dir}/{size}", str(tmp_path)
    got = insights.forecast_stars_7d(spark, root, out=out)
    assert got.filter("forecast_stars IS NULL OR forecast_stars < 0").count() == 0
    seen = deduped(spark, root).filter(F.col("stars").isNotNull())
    assert got.count() == seen.filter(F.col("_insert_time") <= F.lit(FORECAST_AS_OF)).select("repo_id").distinct().count()
    if size == "sf0.01":
        end = FORECAST_AS_OF + dt.timedelta(days=7)
        last_day = seen.filter((F.col("_insert_time") > F.lit(end - dt.timedelta(days=1))) & (F.col("_insert_time") <= F.lit(end)))
        actual = last_day.groupBy("repo_id").agg(F.max_by("stars", F.struct("_insert_time", "record_id")).alias("actual"))
        error, still = got.join(actual, "repo_id").agg(
            F.sum(F.abs(F.expr("forecast_stars - actual"))), F.sum(F.abs(F.expr("current_stars - actual")))).first()
        assert error <= still / 4
    assert_same_rows(got, insights.forecast_stars_7d(spark, root, out=out))
    assert spark.read.parquet(f"{out}/errors").count() == 1


def test_forecast_ignores_later_rows(spark, data_dir, tmp_path):
    table = spark.read.parquet(f"{data_dir}/sf0.001/trending_observations.parquet")
    table.filter(F.col("_insert_time") <= F.lit(FORECAST_AS_OF)).write.parquet(f"{tmp_path}/trending_observations.parquet")
    assert_same_rows(insights.forecast_stars_7d(spark, f"{data_dir}/sf0.001"), insights.forecast_stars_7d(spark, str(tmp_path)))
