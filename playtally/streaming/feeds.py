"""Ingest incoming feed files into tables of string columns, quarantining malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.stacking import union_by_name
from playtally.sinks.table_set import Table, TableSetVersion
from playtally.sources.feeds import (
    BAD,
    FEEDS,
    GOOD,
    SKIPPED,
    get_field_names,
    parse_lines,
)
from playtally.sources.inbox import Inbox
from playtally.sources.tables import (
    BATCH_BYTES,
    create_file_stream_reader,
    table_schema,
)
from playtally.streaming.base import StreamJob

# Every ingested row records its source feed and file.
LINEAGE_COLUMNS = ("feed", "file_name")
_LINEAGE_SCHEMA = "feed string, file_name string"

FEED_TABLES = {
    feed: Table(feed, f"{table_schema(feed)}, {_LINEAGE_SCHEMA}") for feed in FEEDS
}
QUARANTINE = Table("quarantine", f"bad_line string, {_LINEAGE_SCHEMA}")
SKIPPED_LINES = Table("skipped_lines", _LINEAGE_SCHEMA)

_STATUS_BY_TABLE = {
    **dict.fromkeys(FEED_TABLES.values(), GOOD),
    QUARANTINE: BAD,
    SKIPPED_LINES: SKIPPED,
}


class FeedIngest(StreamJob):
    """Routes each incoming line exactly once to its feed's table or the quarantine. Unknown feeds are quarantined.

    Each batch is read, parsed and written to all tables in a single pass, without a shuffle.
    """

    appended = tuple(_STATUS_BY_TABLE)

    def __init__(self, inbox: Inbox, folder: str, batch_bytes: int = BATCH_BYTES):
        super().__init__(inbox.spark, folder)
        self.inbox = inbox
        self.parsed = parse_lines(
            inbox.stream(create_file_stream_reader(inbox.spark, batch_bytes))
        )

    def changes(self) -> DataFrame:
        is_good, is_bad = (F.col("status") == status for status in (GOOD, BAD))
        target_table = (
            F.when(is_good, F.col("feed"))
            .when(is_bad, QUARANTINE.name)
            .otherwise(SKIPPED_LINES.name)
        )
        bad_line = F.when(is_bad, F.col("raw_line"))
        return self.parsed.select(
            target_table.alias("table"),
            *LINEAGE_COLUMNS,
            *get_field_names(),
            bad_line.alias("bad_line"),
        )

    def apply(self, version: TableSetVersion, batch: DataFrame) -> None:
        version.append_routed(self.appended, self.inbox.with_true_names(batch))

    def result(self) -> DataFrame:
        """Return the number of ingested, quarantined and skipped lines per feed and file."""
        version = self.tables.latest()
        lines = union_by_name(
            version.read(table).select(*LINEAGE_COLUMNS, F.lit(status).alias("status"))
            for table, status in _STATUS_BY_TABLE.items()
        )
        counts = [
            F.count_if(F.col("status") == status).alias(f"{status}_lines")
            for status in (GOOD, BAD, SKIPPED)
        ]
        return lines.groupBy(*LINEAGE_COLUMNS).agg(*counts)
