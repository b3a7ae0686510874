"""Compare Spark queries with their reference SQL in DuckDB, on sample and edge-case rows."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import append_rows, assert_same_rows, run_sql
from topicpulse.plans import (
    audits,
    audits_sql,
    dashboards,
    dashboards_sql,
    feed,
    feed_sql,
    insights,
    insights_sql,
    posts,
    posts_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
)
from topicpulse.sources.schemas import SCHEMAS

SQL_BY_QUERY = {
    feed.parse_post_json: feed_sql.PARSED_POSTS_SQL,
    feed.project_post_fields: feed_sql.POST_FIELDS_SQL,
    feed.drop_malformed: feed_sql.REJECTED_MESSAGES_SQL,
    feed.language_filter: feed_sql.ENGLISH_POSTS_SQL,
    feed.track_filter: feed_sql.TRACKED_POSTS_SQL,
    feed.write_post_lines: feed_sql.ARCHIVE_LINES_SQL,
    feed.extract_region_tag: feed_sql.REGION_TAGS_SQL,
    feed.feed_funnel: feed_sql.FEED_FUNNEL_SQL,
    posts.clean_text: posts_sql.CLEANED_TEXTS_SQL,
    posts.tokenize: posts_sql.TOKENS_SQL,
    posts.keyword_filter: posts_sql.KEYWORD_POSTS_SQL,
    posts.assign_topic: posts_sql.ASSIGNED_TOPICS_SQL,
    posts.assign_topic_corrected: posts_sql.CORRECTED_TOPICS_SQL,
    posts.normalize_location: posts_sql.NORMALIZED_LOCATIONS_SQL,
    posts.location_gate: posts_sql.GATED_LOCATIONS_SQL,
    posts.resolve_region: posts_sql.RESOLVED_REGIONS_SQL,
    posts.resolve_region_corrected: posts_sql.CORRECTED_REGIONS_SQL,
    posts.located_filter: posts_sql.LOCATED_POSTS_SQL,
    posts.composite_key: posts_sql.COMPOSITE_KEYS_SQL,
    posts.lexicon_sentiment: posts_sql.LEXICON_SCORES_SQL,
    posts.polarity_label: posts_sql.POLARITIES_SQL,
    posts.score_posts: posts_sql.SCORED_POSTS_SQL,
    summaries.topic_sentiment: summaries_sql.TOPIC_SENTIMENT_SQL,
    summaries.fill_topics: summaries_sql.FILLED_TOPICS_SQL,
    summaries.sorted_snapshot: summaries_sql.SORTED_MEANS_SQL,
    summaries.region_topic_sentiment: summaries_sql.CELL_SENTIMENT_SQL,
    summaries.region_topic_grid: summaries_sql.GRID_SQL,
    summaries.region_names: summaries_sql.NAMED_REGIONS_SQL,
    summaries.region_slice: summaries_sql.REGION_SLICE_SQL,
    summaries.region_leader: summaries_sql.REGION_LEADERS_SQL,
    summaries.snapshot_sql_view: summaries_sql.KEYED_MEANS_SQL,
    summaries.lookup_sentiment: summaries_sql.LOOKED_UP_MEANS_SQL,
    summaries.snapshot_preview: summaries_sql.PREVIEW_SQL,
    summaries.topic_trend: summaries_sql.TOPIC_TREND_SQL,
    summaries.region_trend: summaries_sql.REGION_TREND_SQL,
    summaries.leader_changes: summaries_sql.LEADER_CHANGES_SQL,
    summaries.tick_label: summaries_sql.TICK_LABELS_SQL,
    dashboards.decode_snapshots: dashboards_sql.DECODED_SNAPSHOTS_SQL,
    dashboards.national_dashboard_job: dashboards_sql.NATIONAL_CHARTS_SQL,
    dashboards.regional_dashboard_job: dashboards_sql.REGIONAL_CHARTS_SQL,
    dashboards.leader_map_job: dashboards_sql.LEADER_MAPS_SQL,
    dashboards.dashboard_outages: dashboards_sql.OUTAGES_SQL,
    streams.national_ingest_job: streams_sql.NATIONAL_LINES_SQL,
    streams.regional_ingest_job: streams_sql.REGIONAL_LINES_SQL,
    streams.national_sentiment_job: streams_sql.NATIONAL_FROM_LINES_SQL,
    streams.regional_sentiment_job: streams_sql.REGIONAL_FROM_LINES_SQL,
    streams.line_stream_source: streams_sql.NATIONAL_FROM_FEED_SQL,
    streams.national_end_to_end: streams_sql.NATIONAL_FROM_FEED_SQL,
    streams.regional_end_to_end: streams_sql.REGIONAL_FROM_FEED_SQL,
    streams.stream_topic_sentiment: streams_sql.NATIONAL_FROM_POSTS_SQL,
    streams.stream_region_sentiment: streams_sql.REGIONAL_FROM_POSTS_SQL,
    streams.stream_both_variants: streams_sql.BOTH_SNAPSHOTS_SQL,
    streams.latest_snapshot: streams_sql.LATEST_SNAPSHOTS_SQL,
    streams.live_dashboard_job: streams_sql.LIVE_CHARTS_SQL,
    streams.stream_delete_notices: streams_sql.TOTALS_AFTER_DELETIONS_SQL,
    streams.stream_score_posts: streams_sql.APPENDED_POSTS_SQL,
    streams.stream_sliding_sentiment: streams_sql.SLIDING_TOTALS_SQL,
    streams.stream_distinct_sentiment: streams_sql.DISTINCT_TOTALS_SQL,
    streams.stream_author_bursts: streams_sql.AUTHOR_BURSTS_SQL,
    streams.stream_trending_hashtags: streams_sql.TRENDING_HASHTAGS_SQL,
    streams.stream_checkpoint_resume: streams_sql.RESUMED_TOTALS_SQL,
    streams.snapshot_sink: streams_sql.SNAPSHOT_HISTORY_SQL,
    streams.backfill_then_stream: streams_sql.BACKFILLED_TOTALS_SQL,
    streams.merge_daily_totals: streams_sql.DAILY_TOTALS_SQL,
    audits.keyword_usage: audits_sql.KEYWORD_USAGE_SQL,
    audits.topic_overlap: audits_sql.TOPIC_OVERLAP_SQL,
    audits.keyword_candidates: audits_sql.KEYWORD_CANDIDATES_SQL,
    audits.hashtag_topic_propagation: audits_sql.HASHTAG_AFFINITIES_SQL,
    audits.alias_usage: audits_sql.ALIAS_USAGE_SQL,
    audits.unresolved_locations: audits_sql.UNRESOLVED_LOCATIONS_SQL,
    audits.corrected_rules_impact: audits_sql.CORRECTED_RULES_IMPACT_SQL,
    audits.region_tag_loss: audits_sql.REGION_TAG_LOSS_SQL,
    audits.load_lexicon_file: audits_sql.MERGED_LEXICON_SQL,
    audits.lexicon_revision_rescore: audits_sql.POLARITY_CHANGES_SQL,
    audits.scorer_agreement: audits_sql.CONFUSION_TABLE_SQL,
    audits.threshold_sweep: audits_sql.THRESHOLD_SWEEP_SQL,
    audits.threshold_calibration: audits_sql.CALIBRATED_THRESHOLDS_SQL,
    insights.polarity_breakdown: insights_sql.POLARITY_BREAKDOWN_SQL,
    insights.regional_national_gap: insights_sql.NATIONAL_GAP_SQL,
    insights.hourly_share_of_voice: insights_sql.SHARE_OF_VOICE_SQL,
    insights.sentiment_shift_alerts: insights_sql.SHIFT_ALERTS_SQL,
    insights.author_weighted_sentiment: insights_sql.AUTHOR_WEIGHTED_SQL,
    insights.original_post_sentiment: insights_sql.WITHOUT_REPEATS_SQL,
    insights.top_hashtags: insights_sql.TOP_HASHTAGS_SQL,
    insights.sentiment_drivers: insights_sql.WORD_CONTRIBUTIONS_SQL,
    insights.strongest_posts: insights_sql.STRONGEST_POSTS_SQL,
    insights.thread_topic_inheritance: insights_sql.INHERITED_TOPICS_SQL,
    insights.cascade_sentiment: insights_sql.CASCADES_SQL,
    insights.author_switching: insights_sql.AUTHOR_SWITCHES_SQL,
}


@pytest.fixture(scope="module")
def data_dir(sample_data, tmp_path_factory) -> str:
    root_dir = tmp_path_factory.mktemp("tables")
    append_rows(root_dir, **{name: EDGE_CASE_ROWS.get(name, []) for name in SCHEMAS})
    for table_dir in root_dir.iterdir():
        shutil.copyfile(
            sample_data / "sf0.01" / table_dir.name, table_dir / "sample.parquet"
        )
    return str(root_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a mapping from each selected query to a future for its result.

    Queries run concurrently because a single small query cannot keep all cores busy.
    """

    def run_query(query):
        return query(spark.newSession(), data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    queries = [test.callspec.params["query"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected)
