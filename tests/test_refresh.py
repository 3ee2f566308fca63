"""End-to-end refresh tests using the library API and the CLI."""

import json

import pytest
from playtally.plans import jobs as plans
from playtally.summaries import jobs as loads
from playtally.summaries.snapshots import restore_target
from playtally.summaries.tables import ARTIST
from tests.support import assert_rows_equal, at, create_df, write_source

NOW = at("2024-07-15T00:00")


def read_run_records(folder):
    return [json.loads(path.read_text()) for path in sorted(folder.glob("runs/*.json"))]


def test_restore_casts_snapshot_to_target_schema(spark, tmp_path):
    wide_schema = "artist_name string, popularity_score double, total_songs bigint, total_albums int, last_updated timestamp"
    create_df(spark, [("Ana", 1.5, 2, 1, NOW)], wide_schema).write.parquet(
        f"{tmp_path}/prior_artist_summary"
    )
    assert_rows_equal(
        restore_target(spark, str(tmp_path), [ARTIST]).read()[ARTIST],
        [("Ana", 1.5, 2, 1, NOW)],
    )


PRIOR_TABLES = {
    "prior_artist_summary": [("Old", 1.0, 2, 3, None)],
    "prior_listening_summary": [("old", 4, 5, 6.0, None)],
    "prior_playlist_summary": [("old", 7, 8.0, 9, None)],
    "prior_genre_summary": [("dub", 10, 11, 12.0, 13.0, None)],
    "prior_user_genre_summary": [("old", "dub", 14, 15.0, None)],
}
PRIOR_LISTING = [
    ("artist_summary", "Old", None, 1, 2, 3, None, None),
    ("user_listening_summary", "old", None, 4, 5, 6, None, None),
    ("playlist_summary", "old", None, 7, 8, 9, None, None),
    ("genre_popularity_summary", "dub", None, 10, 11, 12, 13, None),
    ("user_favorite_genres_summary", "old", "dub", 14, 15, None, None, None),
]
EXPECTED_AFTER_REJECTION = {
    plans.full_refresh: PRIOR_LISTING,
    plans.refresh_folded_keys: PRIOR_LISTING,
    plans.refresh_to_database: PRIOR_LISTING,
    plans.refresh_skipping_bad_rows: PRIOR_LISTING,
    plans.load_from_report_files: PRIOR_LISTING,
    plans.refresh_restart: [
        (phase, row[0], 1, 0, total)
        for phase in ("stopped", "restarted", "repeated")
        for row, total in zip(PRIOR_LISTING, (2, 4, 7, 10, 14))
    ],
    plans.refresh_new_target: [
        (row[0], 1, 0, 0, retained, retained)
        for row, retained in zip(PRIOR_LISTING, (1, 0, 0, 0, 0))
    ],
    loads.load_artist_summary: PRIOR_TABLES["prior_artist_summary"],
    loads.load_artist_summary_folded: PRIOR_TABLES["prior_artist_summary"],
    loads.load_listening_summary: PRIOR_TABLES["prior_listening_summary"],
    loads.load_playlist_summary: PRIOR_TABLES["prior_playlist_summary"],
    loads.load_genre_summary: PRIOR_TABLES["prior_genre_summary"],
    loads.load_user_genre_summary: PRIOR_TABLES["prior_user_genre_summary"],
}


@pytest.mark.parametrize("job", EXPECTED_AFTER_REJECTION)
def test_oversized_keys_leave_all_tables_unchanged(spark, tmp_path, job):
    long_key = "n" * 256
    catalog = {
        "songs": [("Sol", long_key, "Uno", "9")],
        "artists": [(long_key, long_key, "9")],
    }
    activity = {
        "user_replays": [(long_key, "Sol", "9")],
        "playlists": [(long_key, "Gym", "9", "9")],
    }
    assert_rows_equal(
        job(spark, write_source(tmp_path, **catalog, **activity, **PRIOR_TABLES)),
        EXPECTED_AFTER_REJECTION[job],
    )


def test_normalized_keys_match_parent_rows_ignoring_case_and_accents(spark, tmp_path):
    catalog = {"songs": [("Sol", "ÓLD", "Uno", "9")], "artists": [("ÓLD", "Düb", "8")]}
    plays = [("OLD", "Sol", "30"), ("New", "Sol", "10"), ("néw", "Sol", "20")]
    listing = plans.refresh_folded_keys(
        spark, write_source(tmp_path, user_replays=plays, **catalog, **PRIOR_TABLES)
    )
    assert_rows_equal(
        listing.filter("last_updated IS NOT NULL").select("key_1", "key_2", "m1", "m2"),
        [
            ("Old", None, 9, 1),
            ("old", None, 1, 1),
            ("New", None, 1, 1),
            ("dub", None, 1, 1),
        ]
        + [("old", "dub", 1, 30), ("New", "Düb", 1, 20)],
    )


def test_oversized_key_variant_rejects_normalized_load_even_if_not_stored(
    spark, tmp_path
):
    songs = [("Sol", "e" * 200, "Uno", "9"), ("Sol", "e\u0301" * 200, "Uno", "1")]
    assert_rows_equal(
        plans.refresh_folded_keys(
            spark, write_source(tmp_path, songs=songs, **PRIOR_TABLES)
        ),
        PRIOR_LISTING,
    )
