"""Dry-run loads against a scratch target restored from snapshots.

A source may contain snapshots of the summary tables, named ``prior_...``. Jobs without a target restore
these snapshots into a new target and load into it, so a run's changes can be previewed safely.
"""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.skew import skew_join
from playtally.session import map_concurrently
from playtally.sinks.table_set import TableSetVersion
from playtally.sources.tables import CATALOG_PREFIX, scan_table, table_path
from playtally.summaries.loading import LoadRejected
from playtally.summaries.tables import MAX_KEY_LENGTH, SUMMARIES, Summary, SummaryRows
from playtally.summaries.targets import ParquetTarget
from playtally.workspace import new_output_path

log = logging.getLogger(__name__)

# Dry runs use a fixed timestamp so that their outputs can be compared row by row.
SNAPSHOT_RUN_TIME = datetime(2024, 7, 15, tzinfo=UTC)

SNAPSHOT_NAMES = {
    "artist_summary": "prior_artist_summary",
    "user_listening_summary": "prior_listening_summary",
    "playlist_summary": "prior_playlist_summary",
    "genre_popularity_summary": "prior_genre_summary",
    "user_favorite_genres_summary": "prior_user_genre_summary",
}


def read_snapshot(spark: SparkSession, source: str, summary: Summary) -> DataFrame:
    """Read a summary table's snapshot and cast it to the table's schema."""
    return summary.conform(scan_table(spark, source, SNAPSHOT_NAMES[summary.name]))


def read_snapshots(
    spark: SparkSession, source: str, summaries: Iterable[Summary] = SUMMARIES
) -> SummaryRows:
    """Read the snapshots of the given summary tables concurrently."""
    return map_concurrently(partial(read_snapshot, spark, source), summaries)


def restore_target(
    spark: SparkSession, source: str, summaries: Iterable[Summary] = SUMMARIES
) -> ParquetTarget:
    """Create a Parquet target containing only the snapshots of the given tables.

    Loads only write to new folders, so Parquet files with a matching schema are referenced rather than copied.
    """
    target = ParquetTarget(spark, new_output_path(spark, "summaries"))
    with target.tables.transaction() as version:
        map_concurrently(partial(_restore_snapshot, spark, source, version), summaries)
    return target


def _restore_snapshot(
    spark: SparkSession, source: str, version: TableSetVersion, summary: Summary
) -> None:
    snapshot_name = SNAPSHOT_NAMES[summary.name]
    snapshot_df = scan_table(spark, source, snapshot_name)
    if not source.startswith(CATALOG_PREFIX) and snapshot_df.dtypes == list(
        summary.column_types.items()
    ):
        version.adopt(summary.table, table_path(spark, source, snapshot_name))
    else:
        version.replace(summary.table, summary.conform(snapshot_df))


def filter_by_key_constraints(tables: SummaryRows) -> SummaryRows:
    """Keep rows that satisfy the key length and foreign key constraints. Parent tables must precede their children."""
    valid_tables = {}
    for summary, df in tables.items():
        for key in summary.keys:
            df = df.filter(F.length(key) <= MAX_KEY_LENGTH)
        for parent in summary.parents:
            df = skew_join(
                df, valid_tables[parent].select(*parent.keys), parent.keys, "left_semi"
            )
        valid_tables[summary] = summary.conform(df)
    return valid_tables


@contextmanager
def surviving_rejection() -> Iterator[None]:
    """Log and suppress ``LoadRejected``, for jobs that return the target's contents regardless of the outcome."""
    try:
        yield
    except LoadRejected as exc:
        log.warning("no table was changed: %s", exc)
