"""Column lists and schemas of the layered tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 body fields of an observation message, in message order.
OBSERVATION_FIELDS = [
    "record_id", "repo_id", "repo_name", "description", "url", "language",
    "stars", "forks", "daily_stars", "stars_1d", "stars_7d", "topics",
    "owner", "license", "is_fork", "created_at", "open_issues",
    "crawl_batch", "event_time",
]

OBSERVATION_BODY = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stars", T.LongType()),
    T.StructField("forks", T.LongType()),
    T.StructField("daily_stars", T.LongType()),
    T.StructField("stars_1d", T.LongType()),
    T.StructField("stars_7d", T.LongType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("owner", T.StringType()),
    T.StructField("license", T.StringType()),
    T.StructField("is_fork", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("open_issues", T.LongType()),
    T.StructField("crawl_batch", T.StringType()),
    T.StructField("event_time", T.StringType()),
])

# Raw observation log as landed: the body fields plus the transport time.
RAW_OBSERVATIONS = T.StructType(OBSERVATION_BODY.fields + [T.StructField("_insert_time", T.TimestampType())])
RAW_COLUMNS = OBSERVATION_FIELDS + ["_insert_time"]

# Cleaned raw-log rows as written to the ODS layer.
ODS_COLUMNS = OBSERVATION_FIELDS + ["raw_json", "_insert_time", "ingest_date"]
ODS_RAW = T.StructType(
    OBSERVATION_BODY.fields
    + [
        T.StructField("raw_json", T.StringType()),
        T.StructField("_insert_time", T.TimestampType()),
        T.StructField("ingest_date", T.StringType()),
    ]
)

DETAIL_BODY = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("crawl_batch", T.StringType()),
    T.StructField("event_time", T.StringType()),
])
DETAIL_COLUMNS = ["record_id", "repo_id", "data_type", "payload", "crawl_batch", "event_time", "_insert_time"]

RAW_DETAILS = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("crawl_batch", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("_insert_time", T.TimestampType()),
])
# The detail raw log as landed, partitioned by ingest date.
DETAIL_LOG_SCHEMA = T.StructType(RAW_DETAILS.fields + [T.StructField("ingest_date", T.StringType())])

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("offset_no", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Items of an issue or pull-request payload, as far as the metrics need them.
DETAIL_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("login", T.StringType())])),
    T.StructField("created_at", T.StringType()),
    T.StructField("closed_at", T.StringType()),
])

SNAPSHOT_COLUMNS = [
    "repo_id", "repo_name", "description", "url", "primary_language", "stars", "forks",
    "daily_stars", "stars_1d", "stars_7d", "topics", "open_issues", "closed_issues",
    "contributor_count", "snapshot_date", "etl_time",
]

DAILY_AGG_COLUMNS = [
    "repo_id", "repo_name", "language", "total_stars", "daily_stars_delta", "total_forks",
    "daily_forks_delta", "open_issues_cnt", "avg_response_hours", "contributor_cnt",
    "stat_date", "etl_time",
]

HOURLY_COLUMNS = [
    "repo_id", "repo_name", "language", "hour_slot", "current_stars", "stars_increment",
    "forks_increment", "rank_by_stars", "rank_by_language", "update_time",
]

STAGING_COLUMNS = [
    "repo_id", "repo_name", "language", "stars", "forks", "topics", "description", "url",
    "owner", "license", "is_fork", "source_batch", "snapshot_date",
]

CHANGELOG_COLUMNS = [
    "repo_id", "repo_name", "language", "stars_before", "stars_after", "stars_delta",
    "snapshot_date", "event_time",
]

REPO_DIM_COLUMNS = [
    "repo_id", "repo_name", "owner", "full_name", "description", "url", "topics", "license",
    "is_archived", "is_fork", "created_at", "first_trending_date", "etl_time",
]
