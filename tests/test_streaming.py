"""Test streaming jobs with failures and out-of-order data. Final results are compared with SQL elsewhere."""

import os
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from playtally.sinks.table_set import TableSetVersion
from playtally.streaming.genres import LiveGenrePopularity
from playtally.streaming.live import create_live_job
from playtally.streaming.replay import Replay, split_by_arrival_time, run_replays
from playtally.streaming.reports import LiveFavoriteGenres, LiveListeningPatterns
from playtally.streaming.sessions import CLOSED_SESSIONS, LiveSessions
from playtally.streaming.windows import HourlyGenrePlays, TrendingSongs
from tests.small_catalog import TABLES
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    at,
    create_df,
    collect_rows,
    settings,
    write_source,
)

NOON = at("2024-03-01T12:00")
MINUTES_PER_DAY = 24 * 60


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def make_play(start, title="Sol", delay=5, duration="10"):
    return (
        "u",
        title,
        duration,
        minutes_after_noon(start),
        minutes_after_noon(start + delay),
    )


def create_replay(spark, *deliveries, table="user_replays"):
    return Replay(
        table, [create_df(spark, rows, table).coalesce(1) for rows in deliveries]
    )


@pytest.mark.parametrize(
    "step", ["apply", "handle_batch"], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(spark, tmp_path, step):
    def run_step_then_fail(self, *args):
        getattr(LiveListeningPatterns, step)(self, *args)
        raise RuntimeError("power cut")

    plays = create_replay(
        spark,
        [make_play(0), make_play(1), make_play(2, "Mar")],
        [make_play(3, "Mar", duration="50")],
    )
    plays.deliver_next()
    with pytest.raises(StreamingQueryException, match="power cut"):
        type("Crashing", (LiveListeningPatterns,), {step: run_step_then_fail})(
            plays.stream, str(tmp_path)
        ).catch_up()
    assert_rows_equal(
        run_replays(LiveListeningPatterns(plays.stream, str(tmp_path)), plays),
        [("u", 4, 2, 20)],
    )


def test_late_play_merges_closed_sessions(spark, tmp_path):
    plays = create_replay(
        spark,
        [
            make_play(0),
            make_play(60),
            make_play(120),
            make_play(10, delay=MINUTES_PER_DAY + 1),
        ],
        [make_play(30, delay=MINUTES_PER_DAY), make_play(9 * MINUTES_PER_DAY)],
        [make_play(90)],
    )
    job = LiveSessions(plays.stream, str(tmp_path))
    last_session = (9 * MINUTES_PER_DAY, 9 * MINUTES_PER_DAY, 1)
    for sessions, closed_count in [
        ([(0, 0, 1), (60, 60, 1), (120, 120, 1)], 0),
        ([(0, 60, 3), (120, 120, 1), last_session], 2),
        ([(0, 120, 5), last_session], 1),
    ]:
        plays.deliver_next()
        job.catch_up()
        assert_rows_equal(
            job.result(),
            [
                ("u", minutes_after_noon(start), minutes_after_noon(end), count)
                for start, end, count in sessions
            ],
        )
        assert job.tables.read(CLOSED_SESSIONS).count() == closed_count
    assert_rows_equal(job.untimely_plays(), [make_play(10, delay=MINUTES_PER_DAY + 1)])


def test_very_late_file_is_counted_after_restart(spark, tmp_path):
    deliveries = [
        [make_play(0)],
        [make_play(30 * MINUTES_PER_DAY)],
        [make_play(60 * MINUTES_PER_DAY)],
        [make_play(1, "Mar", duration="40")] * 2,
    ]
    plays = create_replay(spark, *deliveries)
    catalog = [
        create_df(spark, TABLES[name], name)
        for name in ("songs", "artists", "user_replays")
    ]
    for _ in deliveries:
        plays.deliver_next()
        trending = TrendingSongs(plays.stream, f"{tmp_path}/trending", places=1)
        hourly = HourlyGenrePlays(plays.stream, *catalog, f"{tmp_path}/hourly")
        trending.catch_up()
        hourly.catch_up()
    assert_rows_equal(
        trending.result().drop("window_start"),
        [(1, "Mar", 2)] * 4 + [(1, "Sol", 1)] * 8,
    )
    assert_rows_equal(
        hourly.result(),
        [
            (NOON, "pop", 5, 22),
            *(
                (minutes_after_noon(days * MINUTES_PER_DAY), "pop", 3, 10)
                for days in (30, 60)
            ),
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "listening_patterns",
        "favorite_genres",
        "genre_popularity",
        "hourly_genre_plays",
        "trending_songs",
    ],
)
def test_batches_write_constant_row_count_without_reading_stored_tables(
    spark, tmp_path, monkeypatch, name
):
    num_batches = 20
    tables = {
        "user_replays": [
            (
                f"u{n}",
                f"t{n}",
                "10",
                minutes_after_noon(n * MINUTES_PER_DAY),
                minutes_after_noon(n * MINUTES_PER_DAY),
            )
            for n in range(num_batches)
        ],
        "songs": [(f"t{n}", f"a{n}", "Uno", "5") for n in range(num_batches)],
        "artists": [(f"a{n}", f"g{n}", "7") for n in range(num_batches)],
    }
    for table, rows in tables.items():
        (tmp_path / table).mkdir()
        for index, row in enumerate(rows):
            pq.write_table(
                create_arrow_table([row], table), tmp_path / table / f"{index}.parquet"
            )
            os.utime(tmp_path / table / f"{index}.parquet", (1e9 + index, 1e9 + index))
    source = write_source(tmp_path / "source", **tables)
    job = create_live_job(
        spark, name, str(tmp_path), f"{tmp_path}/job", source, batch_bytes=1
    )
    with monkeypatch.context() as patch, settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        patch.delattr(TableSetVersion, "read")
        job.catch_up()

    rows_per_batch = Counter()
    for path in tmp_path.glob("job/0*/*.parquet"):
        rows_per_batch[path.parent.name.partition("-")[0]] += pq.read_metadata(
            path
        ).num_rows
    assert len(rows_per_batch) == num_batches and len(set(rows_per_batch.values())) == 1

    rows_before_compaction = collect_rows(job.result())
    job.compact()
    assert_rows_equal(job.result(), rows_before_compaction)
    assert (
        len(rows_before_compaction) == rows_per_batch.total()
        and len(job.result().inputFiles()) == 1
    )


def test_long_running_job_stops_all_queries_when_one_fails(spark, tmp_path):
    def failing_apply(*_):
        raise RuntimeError("power cut")

    plays = create_replay(spark, [make_play(0)])
    plays.deliver_next()
    with pytest.raises(StreamingQueryException, match="power cut"):
        type("Crashing", (TrendingSongs,), {"apply": failing_apply})(
            plays.stream, str(tmp_path)
        ).keep_running("1 second")
    assert spark.streams.active == []


def test_songs_join_late_arriving_artists(spark, tmp_path):
    artists = create_replay(
        spark, [], TABLES["artists"][:3], TABLES["artists"][3:], table="artists"
    )
    songs = create_replay(spark, TABLES["songs"], table="songs")
    assert_rows_equal(
        run_replays(
            LiveGenrePopularity(artists.stream, songs.stream, str(tmp_path)),
            artists,
            songs,
        ),
        [
            ("pop", 2, 2, 200 / 3, 72.5),
            ("rock, indie", 1, 1, 55.5, 65),
            (None, 1, 1, None, None),
        ],
    )


def test_stream_supports_salted_join_with_large_catalog(spark, no_broadcast, tmp_path):
    rows = [make_play(start, duration=str(start)) for start in range(21)] + [
        make_play(0, "Luz")
    ]
    plays = create_replay(spark, rows)
    catalog = [create_df(spark, TABLES[name], name) for name in ("songs", "artists")]
    job = LiveFavoriteGenres(
        plays.stream, *catalog, create_df(spark, rows, "user_replays"), str(tmp_path)
    )
    assert_rows_equal(
        run_replays(job, plays), [("u", "pop", 63, 10), ("u", "rock, indie", 2, 10)]
    )


@pytest.mark.parametrize("starts", [range(30), [0] * 5, []])
def test_split_by_arrival_time_returns_each_play_once_in_order(spark, starts):
    rows = [make_play(start) for start in starts] + [("u", "Sol", "10", NOON, None)]
    assert [
        row
        for delivery in split_by_arrival_time(create_df(spark, rows, "user_replays"))
        for row in collect_rows(delivery)
    ] == rows
