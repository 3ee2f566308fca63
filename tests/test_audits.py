"""Tests for data quality audits, using synthetic tables small enough to verify by hand."""

import json

from playtally.quality.jobs import (
    conflicting_records,
    feed_novelty_audit,
    misread_durations,
    stored_summary_audit,
)
from tests.support import assert_rows_equal, at, write_source


def test_duration_audit_lists_only_listeners_with_misparsed_durations(spark, tmp_path):
    plays = [
        ("u", "Sol", "3:45"),
        ("u", "Sol", "0.25 min."),
        ("u", "Sol", None),
        ("v", "Sol", "20 sec"),
    ]
    assert_rows_equal(
        misread_durations(spark, write_source(tmp_path, user_replays=plays)),
        [("u", 3, 2, 345, 120)],
    )


def test_conflict_audit_ignores_missing_values_duplicates_and_null_keys(
    spark, tmp_path
):
    artists = [
        ("Ana", "rock", "5"),
        ("Ana", "rock", ""),
        ("Ana", "pop", None),
        (None, "a", "1"),
        (None, "b", "2"),
    ]
    conflicts_df = conflicting_records(spark, write_source(tmp_path, artists=artists))
    assert_rows_equal(conflicts_df, [("artists", ["Ana"], "genres", 2, 3, "rock", 2)])


def test_feed_audit_classifies_records_as_duplicate_updated_or_new(spark, tmp_path):
    records = [
        ("Ana", "pop"),
        ("Ana", "rock"),
        ("Ana", "rock"),
        ("Bo", "pop"),
        ("Bo", "dub"),
        ("Bo", "dub"),
    ]
    lines = [
        json.dumps({"artist_name": name, "genres": genres}) for name, genres in records
    ] + ["error 502"]
    feed_lines = [
        (line_id, "artists", "1.json", line) for line_id, line in enumerate(lines)
    ]
    source_dir = write_source(
        tmp_path, artists=[("Ana", "pop", None)] * 2, feed_lines=feed_lines
    )
    empty_feed_rows = [
        (feed, 0, 0, 0, 0) for feed in ("users", "playlists", "songs", "albums")
    ]
    assert_rows_equal(
        feed_novelty_audit(spark, source_dir),
        [("artists", 1, 2, 3, 1), *empty_feed_rows],
    )


def test_row_missing_both_parents_counts_as_one_orphan(spark, tmp_path):
    earlier_ts = at("2023-10-01T00:00")
    later_ts = at("2023-12-01T00:00")
    source_dir = write_source(
        tmp_path,
        prior_listening_summary=[("u", 1, 1, 1.0, later_ts)],
        prior_genre_summary=[("pop", 1, 1, 1.0, 1.0, later_ts)],
        prior_user_genre_summary=[
            ("u", "pop", None, 1.0, later_ts),
            ("v", "g" * 256, 1, 1.0, earlier_ts),
        ],
    )
    audit_df = stored_summary_audit(spark, source_dir).filter(
        "summary_table = 'user_favorite_genres_summary'"
    )
    assert_rows_equal(
        audit_df.drop("summary_table"), [(2, 1, 1, 1, earlier_ts, later_ts)]
    )
