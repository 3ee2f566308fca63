from datetime import date
from pathlib import Path

import pytest

from playtally.manifests import list_unused_folders
from playtally.plans.daily_listening import (
    DAILY_TOTALS,
    UNDATED_PLAYS,
    apply_delivery,
    read_daily_listening,
)
from playtally.plans.jobs import genre_play_table
from playtally.plans.play_facts import PLAY_FACTS
from playtally.session import run_concurrently
from playtally.sinks.table_set import Table, TableSet
from playtally.workspace import get_application_folder, materialize, scratch_scope
from tests.support import assert_rows_equal, at, create_df, write_source

NUMBERS_TABLE = Table("numbers", "n int")
OTHERS_TABLE = Table("others", "n int")


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(spark, str(tmp_path / "tables"))


def create_numbers_df(spark, *values):
    return create_df(spark, zip(values), "n int")


def test_failed_transaction_writes_are_not_visible(spark, tables):
    with tables.transaction() as version:
        version.replace(NUMBERS_TABLE, create_numbers_df(spark, 1))
    snapshot_df = tables.read(NUMBERS_TABLE)

    with pytest.raises(RuntimeError), tables.transaction() as version:
        version.replace(NUMBERS_TABLE, create_numbers_df(spark, 2))
        version.append(OTHERS_TABLE, create_numbers_df(spark, 2))
        raise RuntimeError
    assert_rows_equal(tables.read(NUMBERS_TABLE), [(1,)])
    assert not tables.latest().has(OTHERS_TABLE)
    assert list_unused_folders(spark, tables.root) == []

    with tables.transaction() as version:
        version.replace(NUMBERS_TABLE, create_numbers_df(spark, 3))
    assert_rows_equal(tables.read(NUMBERS_TABLE), [(3,)])
    assert_rows_equal(snapshot_df, [(1,)])
    superseded_rows = [(1,)]
    uncommitted_rows = [(2,), (2,)]
    assert_rows_equal(
        spark.read.parquet(*list_unused_folders(spark, tables.root)),
        superseded_rows + uncommitted_rows,
    )


def test_concurrent_writer_that_commits_second_fails(spark, tables):
    with pytest.raises(FileExistsError), tables.transaction() as slow_writer:
        slow_writer.replace(NUMBERS_TABLE, create_numbers_df(spark, 1))
        with tables.transaction() as fast_writer:
            fast_writer.replace(NUMBERS_TABLE, create_numbers_df(spark, 2))
    assert_rows_equal(tables.read(NUMBERS_TABLE), [(2,)])


def test_appends_do_not_rewrite_data_or_depend_on_old_manifests(spark, tables):
    for number in range(3):
        with tables.transaction() as version:
            version.append(NUMBERS_TABLE, create_numbers_df(spark, number, number))
    for manifest in sorted(Path(tables.root).glob("_manifests/*.json"))[:-1]:
        manifest.unlink()
    assert list_unused_folders(spark, tables.root) == []
    assert_rows_equal(
        tables.read(NUMBERS_TABLE), [(number,) for number in range(3)] * 2
    )


def test_out_of_range_dates_are_written_to_boundary_partitions(spark, tables):
    table = Table("days", "day date", split_by="day")
    days = [(date(year, 1, 2),) for year in (1601, 1970, 2024, 2106, 9999)]
    with tables.transaction() as version:
        version.append(table, create_df(spark, days, table.schema))
    assert sorted(tables.latest().write_counts(table)) == [
        "2000-01-01",
        "2024-01-02",
        "2049-12-31",
    ]
    assert_rows_equal(tables.read(table), days)


def test_delivery_is_idempotent_and_updates_only_affected_partitions(spark, tables):
    first_day = at("2024-01-01T23:00")
    second_day = at("2024-01-02T01:00")
    early_plays = create_df(
        spark,
        [("u", "Sol", "10", first_day), ("u", "Sol", "10", second_day)],
        "user_replays",
    )
    late_plays = create_df(
        spark,
        [
            ("u", "Sol", "20", second_day),
            ("u", "Mar", None, second_day),
            ("u", "Eco", "1"),
        ],
        "user_replays",
    )
    assert apply_delivery(tables, "early", early_plays)
    original_files = tables.latest().read(DAILY_TOTALS, ["2024-01-01"]).inputFiles()

    assert apply_delivery(tables, "late", late_plays)
    assert not apply_delivery(tables, "late", late_plays)
    assert_rows_equal(
        read_daily_listening(tables),
        [(date(2024, 1, 1), "u", 1, 1, 10, 1), (date(2024, 1, 2), "u", 3, 2, 15, 2)],
    )
    assert (
        tables.latest().read(DAILY_TOTALS, ["2024-01-01"]).inputFiles()
        == original_files
        != []
    )
    assert_rows_equal(tables.read(UNDATED_PLAYS), [("u", "Eco", "1", None, None)])


def test_fact_table_is_partitioned_by_month_and_fully_overwritten(spark, tmp_path):
    catalog = {"songs": [("Sol", "Ana")], "artists": [("Ana", "pop")]}
    for index, timestamps in enumerate(
        [[at("2024-01-31T23:00")], [at("2024-02-01T00:00"), None]]
    ):
        plays = [("u", "Sol", "5", played_at) for played_at in timestamps]
        source = write_source(
            tmp_path / f"source {index}", user_replays=plays, **catalog
        )
        facts = genre_play_table(spark, source, str(tmp_path / "facts"))
    assert_rows_equal(facts.select("play_month"), [(date(2024, 2, 1),), (None,)])
    assert (
        TableSet(spark, f"{tmp_path}/facts").read(PLAY_FACTS, ["2024-02-01"]).count()
        == 1
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    folder = get_application_folder(spark).removeprefix("file:")
    assert all(
        folder in path
        for path in materialize(create_numbers_df(spark, 1), "test").inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def materialize_and_list_files():
        return [
            Path(path.removeprefix("file:"))
            for path in materialize(create_numbers_df(spark, 1), "test").inputFiles()
        ]

    unscoped_paths = materialize_and_list_files()
    with scratch_scope(spark):
        scoped_paths = (
            materialize_and_list_files()
            + run_concurrently(materialize_and_list_files)[0]
        )
    unscoped_paths += materialize_and_list_files()
    assert {path.exists() for path in scoped_paths} == {False}
    assert {path.exists() for path in unscoped_paths} == {True}


def test_default_application_folder_requires_local_mode_and_is_reused(
    spark, monkeypatch
):
    checkpoint_dirs = [None]
    monkeypatch.setattr(
        "playtally.workspace.SHARED_FOLDER_SETTING", "spark.setting.left.out"
    )
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(
        spark.sparkContext,
        "setCheckpointDir",
        lambda folder: checkpoint_dirs.append(f"{folder}/own"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="every executor"
    ):
        patch.setattr(spark.sparkContext, "master", "yarn")
        get_application_folder(spark)
    assert get_application_folder(spark) == get_application_folder(spark)
    assert len(checkpoint_dirs) == 2
