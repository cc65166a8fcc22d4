"""Registry of runnable jobs and a small command line.

    python -m starpulse.jobs <job> <root> [--show N]

runs one job over the landed tables under ``<root>`` and prints its rows.
"""

from __future__ import annotations

import argparse

from starpulse.plans import insights, landing, nightly, provenance, raw, rollups, streams

JOBS = {
    # nightly models and checks (crawl-time dates)
    "stage_source_rows": nightly.stage_source_rows,
    "staging_repo_daily": nightly.staging_repo_daily,
    "best_row_per_day": nightly.best_row_per_day,
    "dim_repo_versions": nightly.dim_repo_versions,
    "fact_repo_hourly_model": nightly.fact_repo_hourly_model,
    "rank_stars_overall": nightly.rank_stars_overall,
    "rank_stars_within_language": nightly.rank_stars_within_language,
    "check_not_null_keys": nightly.check_not_null_keys,
    "check_unique_keys": nightly.check_unique_keys,
    "check_star_range": nightly.check_star_range,
    "staging_quality_report": nightly.staging_quality_report,
    "trace_to_raw": nightly.trace_to_raw,
    "batch_lineage_log": nightly.batch_lineage_log,
    "nightly_restatements": nightly.nightly_restatements,
    "compact_raw_log": nightly.compact_raw_log,
    "nightly_models_and_checks": nightly.nightly_models_and_checks,
    # raw log, dedup and dimensions
    "clean_raw_observations": raw.clean_raw_observations,
    "dedupe_observations": raw.dedupe_observations,
    "clock_day_mismatch": raw.clock_day_mismatch,
    "ingest_lag_check": raw.ingest_lag_check,
    "encode_observation_messages": raw.encode_observation_messages,
    "trending_candidates": raw.trending_candidates,
    "detail_targets": raw.detail_targets,
    "repo_detail_as_of": raw.repo_detail_as_of,
    "approx_trending_repos_daily": raw.approx_trending_repos_daily,
    "enrich_observations_with_dims": raw.enrich_observations_with_dims,
    "language_dim": raw.language_dim,
    "language_dim_incremental_merge": raw.language_dim_incremental_merge,
    "repo_dim_current": raw.repo_dim_current,
    "repo_dim_incremental_merge": raw.repo_dim_incremental_merge,
    "quarantine_bad_messages": raw.quarantine_bad_messages,
    "message_field_profile": raw.message_field_profile,
    "anonymize_detail_log": raw.anonymize_detail_log,
    "upsert_config_columns": raw.upsert_config_columns,
    # ingest-time rollups, growth and reports
    "daily_range_agg": rollups.daily_range_agg,
    "hourly_growth": rollups.hourly_growth,
    "global_metrics_daily": rollups.global_metrics_daily,
    "total_stars_added": rollups.total_stars_added,
    "avg_daily_stars_gauge": rollups.avg_daily_stars_gauge,
    "stars_trend_7d": rollups.stars_trend_7d,
    "repo_ranking_board": rollups.repo_ranking_board,
    "write_hourly_monthly": rollups.write_hourly_monthly,
    "retain_hot_months": rollups.retain_hot_months,
    "read_tiered_hourly": rollups.read_tiered_hourly,
    "stars_changelog": rollups.stars_changelog,
    "top_repos_today": rollups.top_repos_today,
    "top_repos_by_language_today": rollups.top_repos_by_language_today,
    "trailing_star_growth": rollups.trailing_star_growth,
    "language_trend_daily": rollups.language_trend_daily,
    "language_distribution": rollups.language_distribution,
    "snapshot_with_details": rollups.snapshot_with_details,
    "conform_serving_rows": rollups.conform_serving_rows,
    "replace_daily_partitions": rollups.replace_daily_partitions,
    "dedupe_detail_records": rollups.dedupe_detail_records,
    "detail_metrics_daily": rollups.detail_metrics_daily,
    "latest_detail_items": rollups.latest_detail_items,
    "repo_growth_streaks": rollups.repo_growth_streaks,
    "language_share_shift": rollups.language_share_shift,
    "repo_churn_daily": rollups.repo_churn_daily,
    # landing, refresh and rebuild
    "normalize_search_pages": landing.normalize_search_pages,
    "shape_detail_records": landing.shape_detail_records,
    "ingest_search_and_details": landing.ingest_search_and_details,
    "leaderboard_refresh": landing.leaderboard_refresh,
    "rebuild_from_raw_log": landing.rebuild_from_raw_log,
    # news in the crawled data
    "star_surges": insights.star_surges,
    "rising_topics": insights.rising_topics,
    "repo_renames": insights.repo_renames,
    "trending_stays": insights.trending_stays,
    "detail_item_state_changes": insights.detail_item_state_changes,
    "crawl_health_hourly": insights.crawl_health_hourly,
    "repo_contributors_current": insights.repo_contributors_current,
    "developer_communities": insights.developer_communities,
    "repo_text_search": insights.repo_text_search,
    "forecast_stars_7d": insights.forecast_stars_7d,
    # provenance, retraction and report loads
    "trace_snapshot_to_messages": provenance.trace_snapshot_to_messages,
    "lineage_all_layers": provenance.lineage_all_layers,
    "retract_crawler_run": provenance.retract_crawler_run,
    "publish_report_tables": provenance.publish_report_tables,
    # streams
    "ingest_trending_messages": streams.ingest_trending_messages,
    "ingest_detail_messages": streams.ingest_detail_messages,
    "snapshot_daily_upsert": streams.snapshot_daily_upsert,
    "daily_agg_upsert": streams.daily_agg_upsert,
    "hourly_serving_upsert": streams.hourly_serving_upsert,
    "stream_lake_and_serving": streams.stream_lake_and_serving,
    "stream_hourly_growth": streams.stream_hourly_growth,
    "stream_stars_changelog": streams.stream_stars_changelog,
    "stream_dedupe_records": streams.stream_dedupe_records,
    "stream_consumer_progress": streams.stream_consumer_progress,
    "five_minute_movers": streams.five_minute_movers,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one starpulse job over a folder of landed tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    from starpulse.session import build_session

    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.root)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
