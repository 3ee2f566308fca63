import csv
import json

import pytest

from playtally import files
from playtally.reports import jobs
from playtally.reports.definitions import (
    REPORT_SOURCES,
    REPORTS,
    TOP_ARTISTS,
    USER_LISTENING_PATTERNS,
)
from playtally.sinks.report_files import EXPORT_METADATA_FILE, export_report
from playtally.sources.tables import read_table, read_tables
from tests.small_catalog import TABLES, U1, U2, U3
from tests.support import assert_rows_equal, create_df, collect_rows, write_source


def test_top_artists_are_sorted_by_descending_popularity(spark, small_source, tmp_path):
    assert collect_rows(jobs.top_artists(spark, small_source, str(tmp_path))) == [
        ("Ana", 80, 2, 2),
        ("Cora", 55.5, 1, 0),
        ("Beto", 40, 1, 1),
        (None, 30, 1, 1),
        ("Fede", 20, 1, 1),
        ("Dani", None, 1, 1),
    ]
    export_dir = tmp_path / "top_artists.csv"
    parts = [path.read_text().splitlines() for path in sorted(export_dir.glob("*.csv"))]
    assert {lines[0] for lines in parts} == {
        "artist_name,avg_popularity,total_songs,total_albums"
    }
    assert [line for lines in parts for line in lines[1:]] == [
        "Ana,80.0,2,2",
        "Cora,55.5,1,0",
        "Beto,40.0,1,1",
        ",30.0,1,1",
        "Fede,20.0,1,1",
        "Dani,,1,1",
    ]
    assert json.loads((export_dir / EXPORT_METADATA_FILE).read_text())["rows"] == 6


def test_listening_patterns(spark, small_source):
    expected = [(U1, 3, 3, 160), (U2, 2, 1, None), (U3, 2, 1, 15), (None, 1, 1, 40)]
    assert_rows_equal(jobs.user_listening_patterns(spark, small_source), expected)


def test_playlist_analytics_counts_distinct_names_but_aggregates_all_rows(
    spark, small_source
):
    assert_rows_equal(
        jobs.playlist_analytics(spark, small_source),
        [(U1, 2, 15, 1030.75), (U2, 0, None, None)],
    )


def test_genre_popularity_weights_artists_by_song_count(spark, small_source):
    expected = [
        ("pop", 2, 2, 200 / 3, 72.5),
        ("rock, indie", 1, 1, 55.5, 65),
        (None, 1, 1, None, None),
    ]
    assert_rows_equal(jobs.genre_popularity(spark, small_source), expected)


def test_play_is_counted_once_per_matching_catalog_row(spark, small_source):
    expected = [
        (U1, "pop", 4, 150),
        (U1, "rock, indie", 2, 80),
        (U2, None, 2, None),
        (None, "pop", 1, 40),
    ]
    assert_rows_equal(jobs.user_favorite_genres(spark, small_source), expected)


def test_reports_match_declared_schemas(spark, small_source):
    sources = read_tables(spark, small_source, *REPORT_SOURCES)
    for report in REPORTS:
        assert ", ".join(map(" ".join, report.compute(sources).dtypes)) == report.schema


def test_first_page_breaks_ties_by_name(spark, tmp_path):
    source = write_source(
        tmp_path,
        songs=[("t", f"artist {n:04d}", "a", str(n // 400)) for n in range(1200)],
    )
    expected_ids = [*range(800, 1200), *range(400, 800), *range(199)]
    page = collect_rows(
        jobs.top_artists_first_page(spark, source).select("place", "artist_name")
    )
    assert page == [(rank, f"artist {n:04d}") for rank, n in enumerate(expected_ids, 1)]


def test_unranked_report_is_paginated_by_key(spark, small_source):
    page = jobs.get_first_page(spark, small_source, USER_LISTENING_PATTERNS, rows=2)
    assert collect_rows(page.select("place", "user_email")) == [(1, U1), (2, U2)]


def test_read_table_drops_extra_columns_and_casts_numbers_to_strings(spark, tmp_path):
    source_df = create_df(
        spark,
        [(1, "Ana", "pop", 80)],
        "id int, Artist_Name string, genres string, popularity int",
    )
    source_df.write.parquet(str(tmp_path / "artists"))
    artists = read_table(spark, str(tmp_path), "artists")
    assert (artists.columns, collect_rows(artists)) == (
        ["artist_name", "genres", "popularity"],
        [("Ana", "pop", "80")],
    )


def test_read_table_raises_on_missing_column(spark, tmp_path):
    create_df(
        spark, [("Ana", "80")], "artist_name string, popularity string"
    ).write.parquet(str(tmp_path / "artists"))
    with pytest.raises(ValueError, match="genres"):
        read_table(spark, str(tmp_path), "artists")


def test_reads_sources_from_catalog_database(spark):
    create_df(spark, TABLES["playlists"], "playlists").createOrReplaceGlobalTempView(
        "playlists"
    )
    assert jobs.playlist_analytics(spark, "catalog:global_temp").count() == 2


def read_artist_names_from_csv(path):
    parts = [part for part in sorted(path.rglob("*.csv")) if part.is_file()]
    return [
        row["artist_name"]
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_export_replaces_and_archives_previous_output(spark, tmp_path):
    (tmp_path / "r.csv").write_text("artist_name\nanother tool's\n")
    for names in (["Ana", "Bo"], ["Cy"]):
        export_report(
            create_df(spark, zip(names), TOP_ARTISTS.schema), str(tmp_path), "r.csv"
        )
        assert read_artist_names_from_csv(tmp_path / "r.csv") == names
    assert len(list(tmp_path.glob("_previous/r.csv/until-*"))) == 2


def test_previous_export_is_restored_when_rename_fails(
    spark, tmp_path, monkeypatch, caplog
):
    def failing_rename(session, path, new_path, original_rename=files.rename):
        if "_unfinished" in path:
            raise OSError("store gone")
        original_rename(session, path, new_path)

    export_report(
        create_df(spark, [("Ana",)], TOP_ARTISTS.schema), str(tmp_path), "r.csv"
    )
    monkeypatch.setattr(files, "rename", failing_rename)
    with pytest.raises(OSError):
        export_report(
            create_df(spark, [("Bo",)], TOP_ARTISTS.schema), str(tmp_path), "r.csv"
        )
    assert read_artist_names_from_csv(tmp_path / "r.csv") == ["Ana"]
    assert "store gone" in caplog.text
