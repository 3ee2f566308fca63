"""Job entry points for the data quality audits of the tables in ``source``. All jobs are read-only."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.stacking import union_by_name
from playtally.quality.deliveries import audit_deliveries
from playtally.quality.joins import (
    find_ambiguous_titles,
    find_orphan_pairs,
    reconcile_plays,
    find_unmatched_names,
)
from playtally.quality.records import (
    ENTITY_TABLES,
    find_conflicts,
    classify_feed_records,
)
from playtally.quality.sources import (
    audit_numeric_cleaning,
    profile_columns,
    find_misparsed_durations,
    find_key_collisions,
)
from playtally.quality.stored import check_table_health
from playtally.reports.definitions import REPORT_SOURCES
from playtally.sources.feeds import FEEDS, select_valid_records
from playtally.sources.tables import TEXT_COLUMNS, read_table, read_tables, scan_table
from playtally.summaries.batches import compute_batches
from playtally.summaries.changes import preview_refresh
from playtally.summaries.constraints import find_limit_violations
from playtally.summaries.snapshots import read_snapshot, read_snapshots
from playtally.summaries.tables import GENRE, LISTENING


def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile missing values, cardinality, maximum length and mode for each text column of the six source tables."""
    return profile_columns(read_tables(spark, source, *TEXT_COLUMNS))


def number_cleaning_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the values that cleaning preserves, alters or nulls in each numeric column stored as text."""
    return audit_numeric_cleaning(read_tables(spark, source, *REPORT_SOURCES))


def misread_durations(spark: SparkSession, source: str) -> DataFrame:
    """Find users whose mean duration changes when formats such as '3:45' or '2.5 min.' are parsed correctly."""
    return find_misparsed_durations(read_table(spark, source, "user_replays"))


def conflicting_records(spark: SparkSession, source: str) -> DataFrame:
    """Find songs, artists, users and albums with conflicting values in a column, and report the most frequent."""
    return find_conflicts(read_tables(spark, source, *ENTITY_TABLES))


def feed_novelty_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each feed's records that are new and those that would add a row for an existing entity."""
    return classify_feed_records(
        read_tables(spark, source, *FEEDS), scan_table(spark, source, "feed_lines")
    )


def stored_summary_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report constraint violations and data freshness for each stored summary table."""
    return check_table_health(read_snapshots(spark, source))


def play_delivery_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count plays per arrival date that have no event time, are not on time or are duplicates."""
    return audit_deliveries(read_table(spark, source, "user_replays"))


def summary_key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find keys that collide in a case- and accent-insensitive target, which would keep only one row's measures."""
    return find_key_collisions(read_tables(spark, source, *REPORT_SOURCES))


def unmatched_references(spark: SparkSession, source: str) -> DataFrame:
    """Find referenced titles, artists, albums and users that are missing from their parent table."""
    return find_unmatched_names(read_tables(spark, source, *TEXT_COLUMNS))


def ambiguous_song_titles(spark: SparkSession, source: str) -> DataFrame:
    """Find titles that cause join fan-out in the genre report and count the extra rows."""
    return find_ambiguous_titles(
        **read_tables(spark, source, "user_replays", "songs", "artists")
    )


def play_count_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each user's play counts between the genre and listening reports."""
    return reconcile_plays(
        **read_tables(spark, source, "user_replays", "songs", "artists")
    )


def user_genre_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Find user-genre pairs that cannot be loaded until their parent tables are refreshed."""
    return find_orphan_pairs(
        **read_tables(spark, source, "user_replays", "songs", "artists"),
        listeners=read_snapshot(spark, source, LISTENING),
        genres=read_snapshot(spark, source, GENRE),
    )


def summary_limit_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find keys and measures that would exceed their summary column limits once the new feeds are ingested."""
    sources = _union_feed_records(
        read_tables(spark, source, *REPORT_SOURCES),
        scan_table(spark, source, "feed_lines"),
    )
    return union_by_name(
        find_limit_violations(batch, summary)
        for summary, batch in compute_batches(sources).items()
    )


def summary_change_preview(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run a refresh and return the rows it would insert or update, along with stale stored rows."""
    return preview_refresh(
        read_tables(spark, source, *REPORT_SOURCES), read_snapshots(spark, source)
    )


def _union_feed_records(
    sources: Mapping[str, DataFrame], feed_lines: DataFrame
) -> dict[str, DataFrame]:
    return {
        name: (
            df.unionByName(select_valid_records(feed_lines, name))
            if name in FEEDS
            else df
        )
        for name, df in sources.items()
    }
