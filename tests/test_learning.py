"""Tests for ML models: accuracy on holdout sample data, data leakage, and edge-case or empty input."""

import json
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playtally.analytics.genres import compute_genre_mix
from playtally.learning.anomalies import compute_suspicion_scores
from playtally.learning.churn import predict_churn
from playtally.learning.popularity import predict_popularity
from playtally.learning.segments import cluster_listeners
from playtally.learning.skips import predict_skips
from playtally.reports.sql import USER_FAVORITE_GENRES
from playtally.sources.tables import PLAYS_AND_CATALOG, read_table, read_tables
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    at,
    get_sample_data_dir,
    create_df,
    collect_rows,
    run_sql,
    write_source,
)

EDGE_CASE_CUTOFF = at("2024-02-08T00:00")


@pytest.fixture(scope="module")
def sample():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


def read_run_record(run_dir):
    (path,) = run_dir.glob("*.json")
    return json.loads(path.read_text())


def area_under_roc(scores, labels):
    ranks = scores.rank()[labels]
    positives = labels.sum()
    return (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def check_and_get_centroid_distances(source_dir, result):
    """Validate play totals and distances, then return listener-to-centroid distances and genre profiles."""
    report = run_sql(source_dir, USER_FAVORITE_GENRES).to_pandas()
    counts = report.pivot_table("play_count", "user_email", "genre", "sum", 0)
    assert sorted(result.user_email) == list(counts.index)
    counts = counts.loc[result.user_email].to_numpy()
    profiles = counts / counts.sum(axis=1, keepdims=True)
    labels = result.segment.to_numpy()
    distances = pd.DataFrame(
        {
            label: np.linalg.norm(
                profiles - profiles[labels == label].mean(axis=0), axis=1
            )
            for label in set(labels)
        }
    )
    assert list(result.genre_plays) == list(counts.sum(axis=1))
    assert list(result.distance) == pytest.approx(
        [distances.at[cell] for cell in enumerate(labels)], abs=1e-6
    )
    return distances, profiles


def test_clustering_converges_with_thousands_of_genres(spark, tmp_path):
    rng, num_genres = random.Random(0), 4200
    plays = [(f"u{i % 300}", f"t{i}", "1") for i in range(num_genres)]
    plays += [
        (f"u{user}", f"t{num_genres - 1 - rng.randrange(20)}", "1")
        for user in range(300)
        for _ in range(9)
    ]
    songs = [(f"t{i}", f"a{i}") for i in range(num_genres)]
    artists = [(f"a{i}", f"g{i}") for i in range(num_genres)]
    source_dir = write_source(
        tmp_path, user_replays=plays, songs=songs, artists=artists
    )
    result = (
        cluster_listeners(
            compute_genre_mix(**read_tables(spark, source_dir, *PLAYS_AND_CATALOG))
        )
        .toArrow()
        .to_pandas()
    )
    distances, profiles = check_and_get_centroid_distances(source_dir, result)
    assert profiles.shape == (300, num_genres)
    assert (distances.idxmin(axis=1) == result.segment).mean() >= 0.98


def test_song_popularity_does_not_leak_into_its_own_prediction(spark, odd):
    tables = read_tables(spark, odd, *PLAYS_AND_CATALOG)
    rows = []
    for popularities in (["3", "4.1%", "1,234"], ["n/a"]):
        new_songs_df = create_df(
            spark,
            [("title 11", "Bo", "One", popularity) for popularity in popularities],
            "songs",
        )
        predictions_df = predict_popularity(
            **{**tables, "songs": tables["songs"].union(new_songs_df)}
        )
        rows += collect_rows(predictions_df.where(F.col("song_title") == "title 11"))
    assert [row[2] for row in rows] == [3.55, None]
    assert rows[0][3] == pytest.approx(rows[1][3], abs=1e-9)


def test_plays_after_cutoff_do_not_leak_into_churn_scores(spark, odd):
    plays_df = read_table(spark, odd, "user_replays")
    pre_cutoff_df = plays_df.where(F.col("played_at") < EDGE_CASE_CUTOFF)
    full_scores_df, pre_cutoff_scores_df = (
        predict_churn(df, EDGE_CASE_CUTOFF, horizon_days=4).drop("churned")
        for df in (plays_df, pre_cutoff_df)
    )
    assert_rows_equal(full_scores_df, collect_rows(pre_cutoff_scores_df))
    assert full_scores_df.select("churn_score").distinct().count() > 1


def test_durations_after_cutoff_do_not_leak_into_skip_scores(spark, odd):
    plays_df, songs_df = read_tables(spark, odd, "user_replays", "songs").values()
    results = []
    for holdout_duration in ("29.9", "30"):
        duration = F.when(
            F.col("played_at") >= EDGE_CASE_CUTOFF, holdout_duration
        ).otherwise(F.col("replay_duration"))
        results.append(
            predict_skips(
                plays_df.withColumn("replay_duration", duration),
                songs_df,
                EDGE_CASE_CUTOFF,
                timedelta(days=5),
            )
        )
    assert_rows_equal(
        results[0], collect_rows(results[1].withColumn("skipped", ~F.col("skipped")))
    )
    assert results[0].select("skip_score").distinct().count() > 1


def test_injected_anomalies_have_highest_suspicion_scores(spark):
    def generate_plays(email, num_plays, interval_seconds, num_titles):
        start = at("2024-01-01T00:00")
        return [
            (
                email,
                f"t{n % num_titles}",
                "200",
                start + timedelta(seconds=n * interval_seconds),
            )
            for n in range(num_plays)
        ]

    normal_plays = [
        play
        for n in range(40)
        for play in generate_plays(f"person {n}", 8 + n % 9, 220 + n, 7 + n)
    ]
    anomalous_plays = (
        generate_plays("shared", 60, 50, 60)
        + generate_plays("looping", 14, 240, 1)
        + generate_plays("sleepless", 24, 3600, 24)
    )
    plays_df = create_df(
        spark,
        [*normal_plays, *anomalous_plays, ("undated", None), (None, "t1")],
        "user_replays",
    )
    users_df = create_df(spark, [(f"person {n}",) for n in range(40)] * 2, "users")
    scores_df = compute_suspicion_scores(
        plays_df, users_df, create_df(spark, [], "playlists")
    )
    ranked = collect_rows(
        scores_df.orderBy(F.desc("suspicion_score")).select("user_email", "reasons")
    )
    assert dict(ranked[:3]) == {
        "shared": ["heavy_days", "parallel_streams"],
        "looping": ["looping_titles"],
        "sleepless": ["round_the_clock"],
    }
    assert [reasons for _, reasons in ranked[3:]] == [[]] * 41
