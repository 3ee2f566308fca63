"""Compare approximate aggregations with exact results on sample and edge-case data."""

import math

import pytest

from playtally.analytics import jobs
from playtally.analytics.sketches import find_frequent_songs
from playtally.reports.sql import CLEAN_PLAYS, TITLE_GENRES, USER_LISTENING_PATTERNS
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    get_sample_data_dir,
    create_df,
    collect_rows,
    run_sql,
    write_source,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def source(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_data_dir("sf0.1")
    return write_source(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


def assert_close_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(
        error <= max(0.2 * count, 5) and (count or not error) for error, count in errors
    )
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_listening_patterns_approximates_only_distinct_song_count(spark, source):
    result = jobs.approx_listening_patterns(spark, source).toArrow()
    exact = run_sql(source, USER_LISTENING_PATTERNS)
    assert_rows_equal(
        result.drop_columns("approx_unique_songs"),
        collect_rows(exact.drop_columns("unique_songs")),
    )
    assert_close_counts(
        *({row[0]: row[2] for row in collect_rows(table)} for table in (result, exact))
    )


def test_genre_reach_deduplicates_listeners_across_days(spark, source):
    exact_sql = f"""
        SELECT genre, period, count(DISTINCT user_email) FROM (
            SELECT genre, user_email, unnest([strftime(played_at, '%Y-%m'), 'all']) AS period
            FROM ({CLEAN_PLAYS}) JOIN ({TITLE_GENRES}) USING (song_title)
            WHERE genre IS NOT NULL AND user_email IS NOT NULL AND played_at IS NOT NULL
        ) GROUP BY ALL"""
    results = jobs.approx_genre_reach(spark, source), run_sql(source, exact_sql)
    assert_close_counts(
        *({row[:2]: row[2] for row in collect_rows(result)} for result in results)
    )


def test_percentiles_are_within_rank_error_tolerance(spark, source):
    exact_sql = f"""
        SELECT genre, list(duration ORDER BY duration) FROM ({CLEAN_PLAYS}) JOIN ({TITLE_GENRES}) USING (song_title)
        WHERE duration IS NOT NULL GROUP BY ALL"""
    durations = dict(collect_rows(run_sql(source, exact_sql)))
    result = collect_rows(jobs.approx_duration_quantiles(spark, source))
    assert {row[0]: row[1] for row in result} == {
        genre: len(values) for genre, values in durations.items()
    }
    for genre, count, *percentiles in result:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert value in durations[genre][max(min_rank - 1, 0) : max_rank]


def test_finds_all_frequent_songs_with_counts_within_tolerance(spark, source):
    exact_sql = "SELECT song_title, count(*) FROM user_replays WHERE song_title IS NOT NULL GROUP BY ALL"
    play_counts = dict(collect_rows(run_sql(source, exact_sql)))
    total = sum(play_counts.values())
    hits = collect_rows(jobs.approx_hit_songs(spark, source))
    assert {title for title, _, _ in hits} >= {
        title for title in play_counts if play_counts[title] >= 0.001 * total
    }
    for title, estimate, reported_total in hits:
        assert reported_total == total
        assert (
            abs(estimate - play_counts[title]) <= 0.0005 * total <= play_counts[title]
        )


def test_frequent_songs_is_empty_when_all_titles_are_null(spark):
    assert_rows_equal(
        find_frequent_songs(create_df(spark, [("u", None)], "user_replays")), []
    )
