"""Test jobs on synthetic tables against hand-calculated results."""

import json
from datetime import date, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playtally.analytics.jobs import (
    artist_payout_shares,
    signup_cohort_activity,
    weekly_song_chart,
)
from playtally.graphs.jobs import song_flow_rank
from playtally.plans.erasure import erase_accounts
from playtally.plans.jobs import erase_closed_accounts, favorite_genre_history
from playtally.quality.jobs import play_delivery_audit
from playtally.sinks.table_set import TableSet
from tests.support import assert_rows_equal, at, create_df, collect_rows, write_source

MONDAY = at("2024-01-01T00:00")


def offset_from_monday(**offset):
    return MONDAY + timedelta(**offset)


def test_song_flow_rank_is_highest_for_title_with_incoming_transitions(spark, tmp_path):
    events = [
        ("u", "A", 0),
        ("u", "A", 0),
        ("u", "C", 30),
        ("u", "D", 61),
        ("v", "B", 0),
        ("v", "C", 1),
        ("v", "C", 2),
    ]
    plays = [
        (user, title, "9", offset_from_monday(minutes=minute))
        for user, title, minute in events
    ]
    scores = dict(
        collect_rows(song_flow_rank(spark, write_source(tmp_path, user_replays=plays)))
    )
    # PageRank teleportation gives every title the same base score; C also gets 0.85 of the scores of A and B.
    assert scores == pytest.approx(
        {"A": 1 / 5.7, "B": 1 / 5.7, "C": 2.7 / 5.7, "D": 1 / 5.7}, rel=0.001
    )


def test_title_reentering_top_fifty_has_null_previous_rank(spark, tmp_path):
    recurring_titles = [f"title {number:02d}" for number in range(55)]
    titles_by_week = [
        recurring_titles + ["zed"] * 2,
        recurring_titles + ["zed"],
        recurring_titles + ["zed"] * 3,
    ]
    plays = [
        ("u", title, "9", offset_from_monday(weeks=week))
        for week, titles in enumerate(titles_by_week)
        for title in titles
    ]
    chart = weekly_song_chart(spark, write_source(tmp_path, user_replays=plays))
    chart_subset = chart.filter("song_title >= 'title 48'")
    assert chart.count() == 150
    assert_rows_equal(
        chart_subset.select(
            F.day("week_start"),
            "song_title",
            "place",
            "previous_place",
            "weeks_on_chart",
        ),
        [(1, "zed", 1, None, 1), (1, "title 48", 50, None, 1)]
        + [(8, "title 48", 49, 50, 2), (8, "title 49", 50, None, 1)]
        + [(15, "zed", 1, None, 2), (15, "title 48", 50, 49, 3)],
    )


def test_high_volume_account_affects_pro_rata_share_more_than_user_centric_share(
    spark, tmp_path
):
    songs = [("Solo", "Ana"), ("Solo", "Ana"), ("Duet", "Ana"), ("Duet", "Bo")]
    plays = [
        ("bar", "Solo", "60", offset_from_monday(hours=hour)) for hour in (0, 1, 2, 2)
    ]
    plays += [
        ("fan", "Duet", "30", MONDAY),
        ("fan", "Solo", "29", MONDAY),
        ("fan", "Unknown", "90", MONDAY),
    ]
    shares = artist_payout_shares(
        spark, write_source(tmp_path, songs=songs, user_replays=plays)
    )
    assert_rows_equal(shares, [("Ana", 3.5, 0.875, 0.75), ("Bo", 0.5, 0.125, 0.25)])


def test_cohort_uses_earliest_valid_signup_date(spark, tmp_path):
    signups = [
        ("a", "2023-05-20"),
        ("a", "31/03/2023"),
        ("b", "2023-03-01"),
        ("c", "0000-00-00"),
        (None, "2023-03-02"),
    ]
    source = write_source(
        tmp_path,
        users=[(email, "name", "XA", signup_date) for email, signup_date in signups],
        user_replays=[("a",), ("a",), ("stranger",)],
        playlists=[("b",), ("b",), ("c",)],
    )
    assert_rows_equal(
        signup_cohort_activity(spark, source),
        [(date(2023, 3, 1), 2, 1, 1, 2), (None, 1, 0, 1, 0)],
    )


def test_duplicate_play_is_attributed_to_later_arrival_date(spark, tmp_path):
    timestamps = [
        (MONDAY, offset_from_monday(minutes=1)),
        (MONDAY, offset_from_monday(days=2)),
        (None, offset_from_monday(days=2)),
        (offset_from_monday(hours=1), None),
    ]
    audit = play_delivery_audit(
        spark,
        write_source(
            tmp_path, user_replays=[("u", "A", "9", *pair) for pair in timestamps]
        ),
    )
    assert_rows_equal(
        audit,
        [
            (date(2024, 1, 1), 1, 0, 0, 60, 0),
            (date(2024, 1, 3), 2, 1, 2, 172_800, 1),
            (None, 1, 0, 1, None, 0),
        ],
    )


def test_favorite_genre_history_adds_version_only_on_change(spark, tmp_path):
    title_by_week = {0: "r", 1: "r", 2: "j", 5: "j", 6: "r"}
    source = write_source(
        tmp_path / "source",
        user_replays=[
            ("u", title, "9", None, offset_from_monday(weeks=week))
            for week, title in title_by_week.items()
        ]
        + [("u", "j")],
        songs=[("r", "Ana"), ("j", "Bo")],
        artists=[("Ana", "rock"), ("Bo", "jazz"), ("Bo", None)],
    )
    effective_dates = [date(2024, 1, 8), date(2024, 2, 12), date(2024, 2, 19), None]
    for _ in range(2):
        assert_rows_equal(
            favorite_genre_history(spark, source, f"{tmp_path}/history"),
            [
                ("u", 1, "rock", 1, *effective_dates[:2]),
                ("u", 2, "jazz", 2, *effective_dates[1:3]),
                ("u", 3, "rock", 3, *effective_dates[2:]),
            ],
        )


def test_erasure_retains_email_variants_and_anonymous_rows_and_records_only_counts(
    spark, tmp_path
):
    source = write_source(
        tmp_path / "source",
        users=[(" Ana@example.com",), (None,)],
        user_replays=zip(
            ["ana@example.com "] * 2 + ["gone@example.com"] * 3 + [None, "", "0", " 0"]
        ),
        prior_user_genre_summary=[
            ("gone@example.com", "pop"),
            ("ANA@example.com", "pop", 1, 1.0, MONDAY),
        ],
    )
    retained_counts = {"ana@example.com ": 2, None: 1, "": 1, "0": 1}
    expected_plays = [
        ("user_replays", email, row_count, None)
        for email, row_count in retained_counts.items()
    ]
    retained_df = erase_closed_accounts(spark, source, f"{tmp_path}/erased")
    assert_rows_equal(
        retained_df,
        [
            *expected_plays,
            ("user_favorite_genres_summary", "ANA@example.com", 1, MONDAY),
        ],
    )
    (manifest,) = (
        path.read_text() for path in tmp_path.glob("erased/_manifests/*.json")
    )
    assert list(json.loads(manifest)["notes"]["erased_rows"].values()) == [
        4,
        0,
        0,
        0,
        1,
    ]
    assert "@" not in manifest


def test_erasure_commits_nothing_when_one_table_fails(spark, tmp_path):
    df = create_df(spark, [("a@example.com",)], "user_email string")
    destination = TableSet(spark, str(tmp_path))
    failing_df = df.withColumn("x", F.raise_error("disk gone").cast("int"))
    with pytest.raises((Py4JJavaError, PySparkException)):
        erase_accounts(df, {"user_replays": df, "playlists": failing_df}, destination)
    assert destination.latest().number == 0
