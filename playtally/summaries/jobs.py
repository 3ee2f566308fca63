"""Jobs that load individual summary tables from the tables in ``source``.

Each job returns the full table after the load. A rejected load is logged and leaves the table unchanged.
Without a ``target``, the load is a dry run against the source's snapshots.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.tables import read_tables
from playtally.summaries.batches import compute_batches
from playtally.summaries.loading import load
from playtally.summaries.snapshots import (
    SNAPSHOT_RUN_TIME,
    restore_target,
    surviving_rejection,
)
from playtally.summaries.tables import (
    ARTIST,
    NORMALIZED_ARTIST,
    GENRE,
    LISTENING,
    PLAYLIST,
    USER_GENRE,
    Summary,
)
from playtally.summaries.targets import Target


def load_summary(
    spark: SparkSession,
    source: str,
    summary: Summary,
    target: Target | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Compute and upsert the reports for a summary table and any parent tables."""
    summaries = (*summary.parents, summary)
    if target is None:
        target = restore_target(spark, source, summaries)
        run_time = run_time or SNAPSHOT_RUN_TIME
    sources = read_tables(
        spark,
        source,
        *{name for summary_def in summaries for name in summary_def.report.tables}
    )
    with surviving_rejection():
        load(target, compute_batches(sources, summaries), run_time)
    return target.read([summary])[summary]


def load_artist_summary(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the artist report. Among artists with a missing name, the least popular is stored under key '0'."""
    return load_summary(spark, source, ARTIST)


def load_artist_summary_folded(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the artist report with case- and accent-insensitive keys. Existing rows keep their spelling."""
    return load_summary(spark, source, NORMALIZED_ARTIST)


def load_listening_summary(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the listening report. Counts are overwritten, not incremented."""
    return load_summary(spark, source, LISTENING)


def load_playlist_summary(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the playlist report, rounding the total duration to an integer."""
    return load_summary(spark, source, PLAYLIST)


def load_genre_summary(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the genre report."""
    return load_summary(spark, source, GENRE)


def load_user_genre_summary(spark: SparkSession, source: str) -> DataFrame:
    """Upsert plays per user and genre in the same load as the parent listening and genre tables."""
    return load_summary(spark, source, USER_GENRE)
