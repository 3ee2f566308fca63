"""Deduplicate a stream of plays with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import utc_date
from playtally.functions.predicates import all_not_null
from playtally.operators.keyed import find_new_rows
from playtally.operators.prefilter import apply_bloom_filter
from playtally.sinks.table_set import Table, TableSetVersion, date_to_partition
from playtally.sources.tables import PLAY_KEY_COLUMNS, table_schema
from playtally.streaming.base import StreamJob
from playtally.workspace import materialize_with_metrics

UNIQUE_PLAYS = Table(
    "unique_plays",
    "user_email string, song_title string, replay_duration string, played_at timestamp, play_date date",
    split_by="play_date",
)
UNDATED_PLAYS = Table("undated_plays", table_schema("user_replays"))


class PlayDeduplication(StreamJob):
    """Appends plays not yet in the table. Plays with no ``played_at`` cannot be identified and go to a side table.

    Duplicates can arrive arbitrarily far apart, so a watermark would miss some, and unbounded state would
    store every play a second time. Each batch is deduplicated against the target table instead. Duplicates
    share a play date, so only the partitions for the batch's dates are read, and a Bloom filter limits the
    shuffle to stored plays that may match the batch.
    """

    appended = (UNIQUE_PLAYS, UNDATED_PLAYS)

    def __init__(self, plays: DataFrame, folder: str):
        super().__init__(plays.sparkSession, folder)
        self.plays = plays

    def changes(self) -> DataFrame:
        return self.plays

    def apply(self, version: TableSetVersion, batch: DataFrame) -> None:
        batch_with_date = batch.withColumn("play_date", utc_date("played_at"))
        partitions = F.collect_set(date_to_partition(F.col("play_date")))
        undated_count = F.count_if(F.isnull("play_date"))
        incoming, metrics = materialize_with_metrics(
            batch_with_date, "arrived", days=partitions, undated=undated_count
        )
        if metrics["undated"]:
            version.append(
                UNDATED_PLAYS, incoming.filter(F.isnull("play_date")).drop("play_date")
            )

        plays = incoming.filter(all_not_null("play_date")).select(
            "play_date", *PLAY_KEY_COLUMNS
        )
        overlapping_partitions = version.write_counts(UNIQUE_PLAYS).keys() & set(
            metrics["days"]
        )
        possible_duplicates = plays.filter(
            date_to_partition(F.col("play_date")).isin(*overlapping_partitions)
        )
        existing_plays = apply_bloom_filter(
            version.read(UNIQUE_PLAYS, overlapping_partitions),
            possible_duplicates,
            PLAY_KEY_COLUMNS,
        )
        version.append(
            UNIQUE_PLAYS,
            find_new_rows(plays, existing_plays).select(*PLAY_KEY_COLUMNS, "play_date"),
        )

    def result(self) -> DataFrame:
        return self.tables.read(UNIQUE_PLAYS).select(*PLAY_KEY_COLUMNS)
