"""Scheduled ingestion: load new files and expose the ingested records to a refresh."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.sinks.table_set import TableSetVersion
from playtally.sources.inbox import Inbox
from playtally.streaming.feeds import (
    FEED_TABLES,
    LINEAGE_COLUMNS,
    QUARANTINE,
    FeedIngest,
)


def ingest_feeds(inbox: Inbox, output_path: str) -> TableSetVersion:
    """Ingest new inbox files into the tables at ``output_path`` and return their latest version.

    Previously ingested files are skipped, so a run's cost scales with the data delivered since the last run.
    """
    job = FeedIngest(inbox, output_path)
    job.catch_up()
    return job.tables.latest()


def read_ingested_records(ingested: TableSetVersion, feed: str) -> DataFrame:
    """Return a feed's valid records with the columns of its source table."""
    return ingested.read(FEED_TABLES[feed]).drop(*LINEAGE_COLUMNS)


def read_ingested_lines(ingested: TableSetVersion, feed: str) -> DataFrame:
    """Return the union of a feed's valid records and quarantined lines. ``bad_line`` is null for valid records."""
    quarantined = (
        ingested.read(QUARANTINE).filter(F.col("feed") == feed).drop(*LINEAGE_COLUMNS)
    )
    return read_ingested_records(ingested, feed).unionByName(
        quarantined, allowMissingColumns=True
    )


def union_ingested_records(
    sources: Mapping[str, DataFrame], ingested: TableSetVersion
) -> dict[str, DataFrame]:
    """Union each source table with its feed's ingested records, if it has a feed. Stored sources are not modified."""
    return {
        name: (
            df.unionByName(read_ingested_records(ingested, name))
            if name in FEED_TABLES
            else df
        )
        for name, df in sources.items()
    }
