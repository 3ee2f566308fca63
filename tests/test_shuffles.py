"""Shuffle volume tests for the more expensive jobs, using synthetic data."""

import re

from pyspark.sql import functions as F
from playtally.graphs.similarity import find_similar_artists
from playtally.learning.recommendations import Recommender
from playtally.learning.segments import cluster_listeners
from playtally.operators.identifiers import build_key_encoder
from playtally.operators.pagerank import pagerank
from playtally.operators.prefilter import apply_bloom_filter
from playtally.plans.daily_listening import apply_delivery, read_daily_listening
from playtally.reports.definitions import user_listening_patterns
from playtally.sinks.table_set import TableSet
from playtally.streaming.dedup import PlayDeduplication
from playtally.summaries.batches import prepare_batch
from playtally.summaries.tables import NORMALIZED_ARTIST
from tests.support import assert_rows_equal, create_df, collect_rows, settings
from tests.traffic import (
    NAME_BYTES,
    generate_long_name,
    generate_random_plays,
    shuffled,
)


def test_listening_report_shuffles_each_play_once(spark):
    with shuffled(spark) as metrics:
        report = user_listening_patterns(
            generate_random_plays(spark, 4_000, listeners=400, titles=4_000)
        ).collect()
    assert [row.total_plays for row in report] == [10] * 400
    assert metrics.rows == 4_000


def test_recommendations_shuffle_at_most_one_name_per_play(spark, no_broadcast):
    plays = generate_random_plays(spark, 40_000, listeners=100, titles=400)
    with shuffled(spark) as metrics:
        recommendations = (
            Recommender(
                plays, create_df(spark, [], "songs"), create_df(spark, [], "artists")
            )
            .recommend()
            .collect()
        )
    assert len(recommendations) == 1_000
    assert metrics.bytes < 40_000 * NAME_BYTES


def test_chunked_ranking_returns_same_recommendations(spark, monkeypatch):
    tables = (
        generate_random_plays(spark, 200, listeners=8, titles=60),
        create_df(spark, [], "songs"),
        create_df(spark, [], "artists"),
    )
    expected = collect_rows(Recommender(*tables).recommend())
    monkeypatch.setattr("playtally.learning.recommendations._PLAYS_PER_PIECE", 7)
    assert_rows_equal(Recommender(*tables).recommend(), expected)


def test_key_encoder_assigns_distinct_codes_on_hash_collision(spark, monkeypatch):
    names = create_df(spark, zip(["ab", "cd", "cd", "efg"]), "name string")
    monkeypatch.setattr(F, "xxhash64", F.length)
    assert names.select(build_key_encoder(names)("name")).distinct().count() == 3


def test_pagerank_shuffle_volume_is_bounded_with_many_partitions(spark):
    nodes = spark.range(0, 60, numPartitions=1).toDF("node")
    edges = nodes.select(
        "node",
        F.explode(F.sequence(F.lit(0), F.lit(59))).alias("target"),
        F.lit(1).alias("weight"),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}), shuffled(
        spark
    ) as metrics:
        assert_rows_equal(
            pagerank(nodes, edges), [(node, 1 / 60) for node in range(60)]
        )
    assert metrics.rows < 3 * 60 * 60


def test_listener_clustering_shuffles_genre_shares_once(spark):
    listener = (F.col("id") % 100).cast("string")
    genre = F.floor(F.col("id") / 100).cast("string")
    high_share_flag = F.pmod(
        F.xxhash64(listener, F.floor(F.col("id") / 200)) % 2
        + F.floor(F.col("id") / 100),
        F.lit(2),
    )
    genre_shares = spark.range(10_000).select(
        listener, genre, F.lit(200), (1 + 2 * high_share_flag) / 200
    )
    with shuffled(spark) as metrics:
        assert (
            len(
                cluster_listeners(
                    genre_shares.toDF("user_email", "genre", "genre_plays", "share")
                ).collect()
            )
            == 100
        )
    assert metrics.rows < 2 * 10_000


def test_normalized_batch_is_not_recomputed_for_each_action(spark):
    report = create_df(
        spark,
        [("Ána", 9.0, 1, 1), ("ana", 5.0, 2, 2), (None, 1.0, 3, 3)],
        NORMALIZED_ARTIST.report.schema,
    )
    with shuffled(spark) as metrics:
        batch = prepare_batch(report, NORMALIZED_ARTIST)
        for measure in ("total_songs", "total_albums"):
            assert_rows_equal(
                batch.select("artist_name", measure), [("Ána", 2), ("0", 3)]
            )
    assert metrics.rows == 3


def test_small_late_delivery_does_not_shuffle_full_day_of_titles(
    spark, no_broadcast, tmp_path
):
    tables = TableSet(spark, str(tmp_path))
    apply_delivery(
        tables, "first", generate_random_plays(spark, 5_000, listeners=10, titles=10**9)
    )
    with shuffled(spark) as metrics:
        apply_delivery(
            tables, "late", generate_random_plays(spark, 20, listeners=10, titles=10**9)
        )
    assert_rows_equal(
        read_daily_listening(tables).select(
            "total_plays", "unique_songs", "deliveries"
        ),
        [(502, 500, 2)] * 10,
    )
    assert metrics.rows < 500


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(2_000).select(F.nullif("id", F.lit(0)).alias("key"))
    lookup_keys = df.filter(F.isnull("key") | (F.col("key") % 50 == 0))
    assert (
        set(collect_rows(lookup_keys))
        < set(collect_rows(apply_bloom_filter(df, lookup_keys, ["key"], words=2)))
        < set(collect_rows(df))
    )


def test_small_batch_of_late_duplicates_does_not_shuffle_full_day_of_plays(
    spark, no_broadcast, tmp_path
):
    plays = generate_random_plays(spark, 5_000, listeners=10, titles=100)
    job = PlayDeduplication(plays, str(tmp_path))
    job.handle_batch(plays, 0)
    with shuffled(spark) as metrics:
        job.handle_batch(generate_random_plays(spark, 20, listeners=10, titles=100), 1)
    assert job.result().count() == 5_000
    assert metrics.rows < 500


def test_artist_similarity_does_not_shuffle_an_email_per_play(spark, no_broadcast):
    title = F.floor(F.col("id") / 1_000).cast("string")
    plays = spark.range(0, 20_000, numPartitions=1).select(
        generate_long_name(F.col("id") % 1_000), title
    )
    songs = create_df(
        spark, [(str(number), f"artist {number}") for number in range(20)], "songs"
    )
    with shuffled(spark) as metrics:
        similar_artists = find_similar_artists(
            plays.toDF("user_email", "song_title"), songs
        )
        assert_rows_equal(
            similar_artists.select("shared_listeners", "similarity"),
            [(1_000, 1.0)] * 200,
        )
    assert metrics.bytes < 20_000 * NAME_BYTES / 2
