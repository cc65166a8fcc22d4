"""Jobs that say where derived rows come from, take faulty runs back, and load declared report tables.

``out`` names the folder that holds a job's tables.  A second run with the same
folder and input leaves them as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpulse.operators import growth, provenance, reports, serving, snapshot
from starpulse.operators.cleaning import dedupe_records
from starpulse.operators.dims import repo_dim_scd1
from starpulse.plans.common import NIGHTLY_AS_OF, observations
from starpulse.session import materialize, new_run_dir, use_utc
from starpulse.sources import lake
from starpulse.sources.tables import read_table

RAW_LAYER = "ods_trending_raw"


def trace_snapshot_to_messages(spark: SparkSession, root: str) -> DataFrame:
    """The daily snapshot from the message topic, with each row's source batch, message position and raw text."""
    use_utc(spark)
    return provenance.trace_snapshot(read_table(spark, root, "crawler_messages"))


def lineage_all_layers(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.datetime = NIGHTLY_AS_OF
) -> DataFrame:
    """Writes the snapshot, hourly and repository tables with each row's source batch, and logs the rows per batch.

    The log gets one partition per target table, which a rerun replaces.
    """
    out = out or new_run_dir(spark, "lineage_all_layers")
    obs = observations(spark, root)
    tables = {
        "dwd_repo_snapshot_di": provenance.latest_with_batch(
            snapshot.snapshot_rows(obs, "crawl_batch"), ["repo_id", "snapshot_date"], "etl_time"),
        "dws_repo_hourly_agg": provenance.latest_with_batch(
            snapshot.hourly_rows(obs, "crawl_batch"), ["repo_id", "hour_slot"], "update_time"),
        "dim_repo": repo_dim_scd1(provenance.dedupe_with_batch(obs), as_of, "crawl_batch").withColumnRenamed("crawl_batch", "source_batch"),
    }
    counts = []
    for name, table in tables.items():
        version = lake.write_version(table.drop("_record_id"), f"{out}/{name}")
        counts.append(provenance.batch_row_counts(spark.read.parquet(version), RAW_LAYER, name))
    log = counts[0].unionByName(counts[1]).unionByName(counts[2])
    path = f"{out}/table_lineage"
    lake.replace_partitions(log, path, ["target_table"])
    return spark.read.schema(log.schema).parquet(path).select(*log.columns)


def retract_crawler_run(
    spark: SparkSession, root: str, runs: Sequence[str] | None = None, out: str | None = None
) -> DataFrame:
    """Takes faulty crawler runs out of the raw log and the daily snapshot; lists the repository-days they touched.

    Without ``runs`` the greatest run in the log goes.  The kept rows become a
    new version of the raw log, the others go to a quarantine table.  The
    snapshot then takes the next-best row for the touched repository-days, and
    only the dates of these are written again.
    """
    out = out or new_run_dir(spark, "retract_crawler_run")
    obs = observations(spark, root)
    run = provenance.crawler_run()
    if runs is None:
        newest = obs.agg(F.max(run)).first()[0]
        runs = [] if newest is None else [newest]
    gone = F.coalesce(run.isin(*runs), F.lit(False)) if runs else F.lit(False)
    lake.write_version(obs.filter(~gone), f"{out}/{RAW_LAYER}")
    lake.replace_partitions(obs.filter(gone).withColumn("crawler_run", run), f"{out}/{RAW_LAYER}_retracted", ["crawler_run"])

    path = f"{out}/dwd_repo_snapshot_di"
    if lake.read_lake(spark, path) is None:
        lake.replace_partitions(provenance.snapshot_by_stars(obs), path, ["snapshot_date"])
    touched = provenance.rows_of_touched_days(obs, obs.filter(gone))
    before = materialize(provenance.snapshot_by_stars(touched), "before_retraction")
    after = materialize(provenance.snapshot_by_stars(touched.filter(~gone)), "after_retraction")
    dates = before.select("snapshot_date").distinct()
    others = spark.read.schema(before.schema).parquet(path).join(F.broadcast(dates), "snapshot_date", "left_semi").join(
        before.select("repo_id", "snapshot_date"), ["repo_id", "snapshot_date"], "left_anti")
    # An overwrite leaves dates alone that have no rows, so each one gets a row of NULLs, which readers skip.
    days = others.unionByName(after).unionByName(dates, allowMissingColumns=True)
    lake.replace_partitions(materialize(days, "days_without_run"), path, ["snapshot_date"])
    return provenance.retraction_effects(before, after)


def publish_report_tables(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.datetime = NIGHTLY_AS_OF
) -> DataFrame:
    """Builds both daily reports, loads the rows that keep the declared rules, and says what became of each row.

    Each load writes a new version of the report table: the recomputed dates
    replace the loaded ones, other dates stay.  Rows that break a rule go to a
    rejects table with the column that failed.
    """
    out = out or new_run_dir(spark, "publish_report_tables")
    dedup = dedupe_records(observations(spark, root))
    built = {
        "ads_language_trend_1d": reports.language_trend(snapshot.daily_range(dedup), as_of),
        "ads_global_metrics_1d": reports.global_metrics(growth.hourly_slots(dedup), as_of),
    }
    columns = {
        "ads_language_trend_1d": ("language", "repo_cnt", "total_stars", "top_repo"),
        "ads_global_metrics_1d": ("hottest_language", "total_trending_repos", "total_stars_added", "fastest_growing_repo"),
    }
    fates = []
    for name, report in built.items():
        rules = serving.REPORT_RULES[name]
        checked = materialize(report.withColumn("failed_column", serving.first_broken_rule(rules)), name)
        load_report(spark, checked, report.columns, f"{out}/{name}")
        language, repos, stars, top_repo = columns[name]
        common = F.create_map(*[F.lit(x) for pair in ((language, "language"), (top_repo, "top_repo"), ("stat_date", "stat_date")) for x in pair])
        fates.append(checked.select(
            F.lit(name).alias("report_table"), "stat_date", F.col(language).alias("language"), F.col(repos).alias("repos"),
            F.col(stars).alias("stars"), F.col(top_repo).alias("top_repo"), F.col("failed_column").isNull().alias("loaded"),
            common[F.col("failed_column")].alias("failed_column"),
        ))
    return fates[0].unionByName(fates[1])


def load_report(spark: SparkSession, checked: DataFrame, columns: list[str], path: str) -> None:
    """Switch a report table to a version in which the dates of ``checked`` hold its valid rows only."""
    rows = checked.filter(F.col("failed_column").isNull()).select(*columns)
    current = lake.current_version(spark, path)
    if current is not None:
        dates = checked.select("stat_date").distinct()
        rows = spark.read.schema(rows.schema).parquet(current).join(dates, "stat_date", "left_anti").select(*columns).unionByName(rows)
    lake.write_version(rows, path)
    lake.write_version(checked.filter(F.col("failed_column").isNotNull()), f"{path}_rejects")
