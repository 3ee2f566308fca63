"""Tests for physical query plans: scans, shuffles and avoiding Python UDFs."""

import re

import pytest

from playtally.analytics import jobs as analytics
from playtally.analytics.genres import compute_genre_mix
from playtally.operators.skew import skew_join
from playtally.plans.daily_listening import backfill_by_month
from playtally.reports.definitions import (
    REPORT_SOURCES,
    REPORTS,
    USER_FAVORITE_GENRES,
    USER_LISTENING_PATTERNS,
)
from playtally.reports.jobs import top_artists_first_page
from playtally.sinks.table_set import TableSet
from playtally.sources.tables import PLAYS_AND_CATALOG, read_table, read_tables
from tests.support import get_sample_data_dir, settings


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def sources(spark):
    return read_tables(spark, get_sample_data_dir("sf0.1"), *REPORT_SOURCES)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_stages(
    sources, no_broadcast, plan_of, report
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(report.compute(sources)),
    )


def test_reports_prune_timestamp_columns(sources, plan_of):
    assert "played_at" not in plan_of(USER_LISTENING_PATTERNS.compute(sources))


def test_small_catalog_join_does_not_shuffle_plays(sources, plan_of):
    plan = plan_of(USER_FAVORITE_GENRES.compute(sources))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["user_email"]
    assert "BuildRight" in plan


def test_large_catalog_join_salts_hot_keys(sources, no_broadcast, plan_of):
    assert re.search(
        r"hashpartitioning\(song_title#\d+, _salt",
        plan_of(USER_FAVORITE_GENRES.compute(sources)),
    )


def test_salted_join_preserves_predicate_pushdown(sources, no_broadcast, plan_of):
    plan = plan_of(compute_genre_mix(*(sources[name] for name in PLAYS_AND_CATALOG)))
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "user_email" in line
    )
    assert (
        "_salt" in plan
        and "IsNotNull(song_title)" in scan
        and "IsNotNull(user_email)" in scan
    )


def count_play_scans(plays_df, job):
    """Run a job and return the number of times it scans the plays DataFrame."""
    rows_read = plays_df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(plays_df.mapInArrow(count_rows, plays_df.schema))
    return rows_read.value / plays_df.count()


def test_backfill_scans_plays_once(spark, no_broadcast, tmp_path):
    plays_df = read_table(spark, get_sample_data_dir("sf0.001"), "user_replays").filter(
        "received_at < '2024-03-01'"
    )
    assert (
        count_play_scans(
            plays_df, lambda df: backfill_by_month(TableSet(spark, str(tmp_path)), df)
        )
        == 1
    )


def test_large_but_highly_compressed_lookup_is_not_broadcast(spark, plan_of, tmp_path):
    spark.range(0, 200_000, numPartitions=1).selectExpr("id % 2 AS id").write.parquet(
        f"{tmp_path}/copies"
    )
    lookup_df = spark.read.parquet(f"{tmp_path}/copies").join(spark.range(2_000), "id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "SortMergeJoin" in plan_of(
            skew_join(spark.range(500_000), lookup_df, "id")
        )


def test_sessionization_without_skew_uses_one_shuffle(spark, plan_of):
    assert (
        plan_of(
            analytics.listening_sessions(spark, get_sample_data_dir("sf0.001"))
        ).count("Exchange")
        == 1
    )


def test_first_page_avoids_global_sort(spark, plan_of):
    plan = plan_of(top_artists_first_page(spark, get_sample_data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_charts_push_down_filters_and_apply_window_limit_before_shuffle(
    spark, plan_of, monkeypatch
):
    # Skip materializing the intermediate table so the whole job appears in one plan.
    monkeypatch.setattr(
        "playtally.analytics.charts.materialize", lambda df, purpose: df
    )
    plan = plan_of(analytics.weekly_song_chart(spark, get_sample_data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(song_title), IsNotNull(played_at)]" in plan
    assert re.search(r"WindowGroupLimit .* 50, Partial", plan)
