"""Compare every job that has an exact result with its reference SQL query in DuckDB."""

import pytest

from playtally.analytics import jobs as analytics
from playtally.analytics import sql as analytics_sql
from playtally.graphs import jobs as graphs
from playtally.graphs import sql as graphs_sql
from playtally.plans import jobs as plans
from playtally.plans import sql as plans_sql
from playtally.quality import jobs as quality
from playtally.quality import sql as quality_sql
from playtally.reports import jobs as reports
from playtally.reports import sql as reports_sql
from playtally.streaming import jobs as streaming
from playtally.streaming import sql as streaming_sql
from playtally.summaries import jobs as summaries
from playtally.summaries import sql as summaries_sql
from tests.odd_rows import generate_edge_case_tables
from tests.support import assert_matches_sql, get_sample_data_dir, write_source

STATEMENTS = {
    reports.top_artists: reports_sql.TOP_ARTISTS,
    reports.user_listening_patterns: reports_sql.USER_LISTENING_PATTERNS,
    reports.playlist_analytics: reports_sql.PLAYLIST_ANALYTICS,
    reports.genre_popularity: reports_sql.GENRE_POPULARITY,
    reports.user_favorite_genres: reports_sql.USER_FAVORITE_GENRES,
    reports.top_artists_first_page: reports_sql.TOP_ARTISTS_FIRST_PAGE,
    reports.report_csv_round_trip: reports_sql.TOP_ARTISTS_FROM_CSV,
    reports.publish_report_files: reports_sql.PUBLISHED_REPORT_ROWS,
    reports.report_row_counts: reports_sql.REPORT_ROW_COUNTS,
    reports.artist_song_catalog: reports_sql.ARTIST_SONG_CATALOG,
    summaries.load_artist_summary: summaries_sql.LOADED_ARTIST_SUMMARY,
    summaries.load_artist_summary_folded: summaries_sql.LOADED_NORMALIZED_ARTIST_SUMMARY,
    summaries.load_listening_summary: summaries_sql.LOADED_LISTENING_SUMMARY,
    summaries.load_playlist_summary: summaries_sql.LOADED_PLAYLIST_SUMMARY,
    summaries.load_genre_summary: summaries_sql.LOADED_GENRE_SUMMARY,
    summaries.load_user_genre_summary: summaries_sql.LOADED_USER_GENRE_SUMMARY,
    plans.full_refresh: plans_sql.REFRESHED_ROWS,
    plans.refresh_folded_keys: plans_sql.ROWS_REFRESHED_WITH_NORMALIZED_KEYS,
    plans.refresh_new_target: plans_sql.NEW_TARGET_MERGE_COUNTS,
    plans.load_from_report_files: plans_sql.ROWS_LOADED_FROM_FILES,
    plans.refresh_to_database: plans_sql.REFRESHED_DATABASE_ROWS,
    plans.refresh_restart: plans_sql.RESTART_CONTROL_TOTALS,
    plans.ingest_and_refresh: plans_sql.INGEST_AND_REFRESH_OUTCOME,
    plans.refresh_skipping_bad_rows: plans_sql.LENIENT_REFRESH_ROWS,
    plans.refresh_quarantine: plans_sql.QUARANTINED_ROWS,
    plans.ingest_users: plans_sql.INGESTED_USERS,
    plans.ingest_artists: plans_sql.INGESTED_ARTISTS,
    plans.ingest_songs: plans_sql.INGESTED_SONGS,
    plans.ingest_playlists: plans_sql.INGESTED_PLAYLISTS,
    plans.ingest_albums: plans_sql.INGESTED_ALBUMS,
    plans.genre_play_table: plans_sql.PLAY_FACTS,
    plans.incremental_daily_listening: plans_sql.DAILY_LISTENING,
    plans.favorite_genre_history: plans_sql.FAVORITE_GENRE_VERSIONS,
    plans.erase_closed_accounts: plans_sql.ACTIVE_ACCOUNT_ROWS,
    quality.source_column_profile: quality_sql.COLUMN_PROFILE,
    quality.number_cleaning_audit: quality_sql.CLEANING_AUDIT,
    quality.misread_durations: quality_sql.MISPARSED_DURATIONS,
    quality.conflicting_records: quality_sql.CONFLICTS,
    quality.feed_novelty_audit: quality_sql.FEED_RECORD_CLASSIFICATION,
    quality.stored_summary_audit: quality_sql.TABLE_HEALTH,
    quality.play_delivery_audit: quality_sql.DELIVERY_AUDIT,
    quality.summary_key_collisions: quality_sql.KEY_COLLISIONS,
    quality.unmatched_references: quality_sql.UNMATCHED_NAMES,
    quality.ambiguous_song_titles: quality_sql.AMBIGUOUS_TITLES,
    quality.play_count_reconciliation: quality_sql.PLAY_RECONCILIATION,
    quality.user_genre_orphans: quality_sql.ORPHAN_PAIRS,
    quality.summary_limit_violations: quality_sql.LIMIT_VIOLATIONS,
    quality.summary_change_preview: quality_sql.CHANGE_PREVIEW,
    analytics.fair_share_genre_plays: analytics_sql.FAIR_SHARE_PLAYS,
    analytics.top_genres_per_user: analytics_sql.TOP_GENRES_PER_USER,
    analytics.top_songs_per_genre: analytics_sql.TOP_SONGS_PER_GENRE,
    analytics.genre_tag_popularity: analytics_sql.TAG_POPULARITY,
    analytics.genre_country_totals: analytics_sql.GENRE_COUNTRY_TOTALS,
    analytics.artist_audience: analytics_sql.ARTIST_AUDIENCES,
    analytics.album_listening_report: analytics_sql.ALBUM_AUDIENCES,
    analytics.artist_payout_shares: analytics_sql.PAYOUT_SHARES,
    analytics.signup_cohort_activity: analytics_sql.SIGNUP_COHORTS,
    analytics.listener_profile: analytics_sql.ACCOUNT_PROFILES,
    analytics.artist_rank_changes: analytics_sql.ARTIST_RANK_CHANGES,
    analytics.weekly_song_chart: analytics_sql.WEEKLY_CHART,
    analytics.listening_sessions: analytics_sql.SESSIONS,
    analytics.next_song_transitions: analytics_sql.LIKELY_NEXT_TITLES,
    analytics.listener_retention: analytics_sql.RETENTION,
    analytics.rolling_active_listeners: analytics_sql.ROLLING_LISTENERS,
    graphs.similar_artists: graphs_sql.SIMILAR_ARTISTS,
    graphs.similar_listeners: graphs_sql.SIMILAR_LISTENERS,
    graphs.shared_title_clusters: graphs_sql.TITLE_CLUSTERS,
    graphs.resolve_artist_names: graphs_sql.CANONICAL_NAMES,
    graphs.propagate_missing_genres: graphs_sql.INFERRED_GENRES,
    streaming.stream_feed_ingest: streaming_sql.LINES_PER_FILE,
    streaming.stream_listening_patterns: reports_sql.USER_LISTENING_PATTERNS,
    streaming.stream_user_favorite_genres: reports_sql.USER_FAVORITE_GENRES,
    streaming.stream_genre_popularity: reports_sql.GENRE_POPULARITY,
    streaming.stream_dedup_plays: streaming_sql.UNIQUE_PLAYS,
    streaming.stream_hourly_genre_plays: streaming_sql.HOURLY_GENRE_PLAYS,
    streaming.stream_listening_sessions: streaming_sql.ON_TIME_SESSIONS,
    streaming.stream_trending_songs: streaming_sql.TRENDING_SONGS,
}


def get_jobs_in_modules(*modules):
    return [
        job
        for job in STATEMENTS
        if job.__module__ in {module.__name__ for module in modules}
    ]


@pytest.fixture(scope="module")
def odd_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_sql_on_edge_cases(spark, odd_source, job):
    assert_matches_sql(job(spark, odd_source), odd_source, STATEMENTS[job])


@pytest.mark.parametrize(
    "job",
    [
        *get_jobs_in_modules(reports, graphs),
        plans.full_refresh,
        plans.refresh_skipping_bad_rows,
    ],
)
def test_job_matches_sql_on_sample_data_without_broadcast(spark, no_broadcast, job):
    source_dir = get_sample_data_dir("sf0.01")
    assert_matches_sql(job(spark, source_dir), source_dir, STATEMENTS[job])


@pytest.mark.parametrize(
    "job",
    [
        *get_jobs_in_modules(graphs),
        plans.ingest_and_refresh,
        plans.incremental_daily_listening,
        plans.erase_closed_accounts,
        quality.source_column_profile,
        streaming.stream_genre_popularity,
    ],
)
def test_job_matches_sql_on_empty_tables(spark, tmp_path, job):
    source_dir = write_source(tmp_path)
    assert_matches_sql(job(spark, source_dir), source_dir, STATEMENTS[job])
