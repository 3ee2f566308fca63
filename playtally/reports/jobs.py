"""Jobs that run the reports against the tables in ``source``.

Each of the five reports is exported as CSV to ``folder``, replacing its previous export, and its row count is
recorded. If no folder is given, exports go to the application's subdirectory of the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.ranking import take_top_n
from playtally.operators.stacking import pad_columns, union_by_name
from playtally.reports import definitions
from playtally.reports.catalog import join_artists_to_songs
from playtally.reports.definitions import (
    MOST_KEYS,
    MOST_MEASURES,
    REPORT_SOURCES,
    REPORTS,
    TOP_ARTISTS,
    Report,
)
from playtally.reports.saving import save_report, save_reports
from playtally.sinks.report_files import export_report
from playtally.sources.report_files import import_report
from playtally.sources.tables import read_tables
from playtally.workspace import get_application_folder, materialize, new_output_path

# A page has 1,000 lines, including the header.
PAGE_SIZE = 999


def run_report(
    spark: SparkSession, source: str, report: Report, folder: str | None = None
) -> DataFrame:
    """Compute one report, save it and return its rows."""
    sources = read_tables(spark, source, *report.tables)
    saved_report = save_report(
        report, sources, folder or f"{get_application_folder(spark)}/reports"
    )
    return report.presented(saved_report.rows)


def top_artists(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Report each artist's mean song popularity and title and album counts, most popular first."""
    return run_report(spark, source, TOP_ARTISTS, folder)


def user_listening_patterns(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Report each listener's play count, distinct title count and mean duration."""
    return run_report(spark, source, definitions.USER_LISTENING_PATTERNS, folder)


def playlist_analytics(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Report each owner's playlist count, mean playlist size and total duration."""
    return run_report(spark, source, definitions.PLAYLIST_ANALYTICS, folder)


def genre_popularity(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Report each genre's title and artist counts and mean song and artist popularity."""
    return run_report(spark, source, definitions.GENRE_POPULARITY, folder)


def user_favorite_genres(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Report the play count and mean duration for each listener and genre."""
    return run_report(spark, source, definitions.USER_FAVORITE_GENRES, folder)


def get_first_page(
    spark: SparkSession, source: str, report: Report, rows: int = PAGE_SIZE
) -> DataFrame:
    """Return the first rows of a report in its sort order, with the row number in ``place``."""
    return take_top_n(
        report.compute(read_tables(spark, source, *report.tables)), report.order(), rows
    )


def top_artists_first_page(spark: SparkSession, source: str) -> DataFrame:
    """Return the 999 most popular artists."""
    return get_first_page(spark, source, TOP_ARTISTS)


def report_csv_round_trip(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Export the top artists report to CSV and read it back.

    The first page is exported as a preview and then replaced by the full report.
    """
    folder = folder or new_output_path(spark, "reports")
    report_df = materialize(
        TOP_ARTISTS.compute(read_tables(spark, source, "songs")), TOP_ARTISTS.name
    )
    export_report(
        TOP_ARTISTS.presented(report_df).limit(PAGE_SIZE), folder, TOP_ARTISTS.file_name
    )
    export_report(TOP_ARTISTS.presented(report_df), folder, TOP_ARTISTS.file_name)
    return import_report(spark, f"{folder}/{TOP_ARTISTS.file_name}", TOP_ARTISTS.schema)


def publish_report_files(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Export all five reports to their fixed paths, then read them back and union them under a common schema."""
    folder = folder or new_output_path(spark, "reports")
    save_reports(read_tables(spark, source, *REPORT_SOURCES), folder)
    padded_dfs = []
    for report in REPORTS:
        report_df = import_report(spark, f"{folder}/{report.file_name}", report.schema)
        measures = pad_columns(
            "m", report_df.drop(*report.keys).columns, MOST_MEASURES, "double"
        )
        keys = pad_columns("key_", report.keys, MOST_KEYS, "string")
        padded_dfs.append(
            report_df.select(
                F.lit(report.file_name).alias("report_file"), *keys, *measures
            )
        )
    return union_by_name(padded_dfs)


def report_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each report's row count for sizing a load, without computing any measures."""
    sources = read_tables(spark, source, *REPORT_SOURCES)
    return union_by_name(
        report.compute(sources).agg(
            F.lit(report.name).alias("report"), F.count("*").alias("row_count")
        )
        for report in REPORTS
    )


def artist_song_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return the joined and cleaned catalog rows that the genre report averages over."""
    return join_artists_to_songs(**read_tables(spark, source, "artists", "songs"))
