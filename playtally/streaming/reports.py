"""Streaming versions of the two play reports. Both accept arbitrarily late data, so neither uses a watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.predicates import all_not_null
from playtally.operators.skew import skew_join
from playtally.reports.catalog import (
    aggregate_plays,
    get_title_genres,
    with_duration,
    with_mean_duration,
)
from playtally.reports.definitions import (
    USER_FAVORITE_GENRES,
    USER_LISTENING_PATTERNS,
    Report,
)
from playtally.sinks.table_set import Table, TableSetVersion
from playtally.streaming.base import StreamJob
from playtally.workspace import materialize


class LiveReport(StreamJob):
    """A streaming job that maintains a report in a table of the same name.

    Parquet cannot be updated in place, so upserts are merge-on-read: each batch appends its changed rows with
    an increasing ``revision``, and readers take the latest row for each key.
    """

    report: Report

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(self.report.name, f"{self.report.schema}, revision bigint")
        self.appended = (self.table,)

    def apply(self, version: TableSetVersion, batch: DataFrame) -> None:
        version.append(
            self.table, batch.withColumn("revision", F.lit(version.number).cast("long"))
        )

    def folded(self, df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "revision").alias(name)
            for name in df.columns
            if name not in self.report.keys
        ]
        return df.groupBy(*self.report.keys).agg(*latest_values)

    def result(self) -> DataFrame:
        return self.folded(self.tables.read(self.table)).drop("revision")


class LiveListeningPatterns(LiveReport):
    """Maintains each user's play count, exact distinct title count and mean duration.

    Deduplication state has one entry per user and title rather than one set per user, so even the most
    active user's state is distributed across all tasks.
    """

    report = USER_LISTENING_PATTERNS

    def __init__(self, plays: DataFrame, folder: str):
        super().__init__(plays.sparkSession, folder)
        self.plays = plays

    def changes(self) -> DataFrame:
        distinct_user_songs = (
            self.plays.filter(all_not_null("song_title"))
            .select("user_email", "song_title")
            .dropDuplicates()
        )
        plays = with_duration(self.plays).select(
            "user_email", "duration", F.lit(True).alias("is_play")
        )
        return (
            plays.unionByName(distinct_user_songs, allowMissingColumns=True)
            .groupBy("user_email")
            .agg(
                F.count("is_play").alias("total_plays"),
                F.count("song_title").alias("unique_songs"),
                F.avg("duration").alias("avg_duration"),
            )
        )


class LiveFavoriteGenres(LiveReport):
    """Aggregates plays per user and genre, using a title-to-genre lookup that is materialized once at startup.

    A stream cannot be sampled in advance, so hot keys for the skew join are detected from
    ``sample_plays``, any static set of plays that is representative of the stream.
    """

    report = USER_FAVORITE_GENRES

    def __init__(
        self,
        plays: DataFrame,
        songs: DataFrame,
        artists: DataFrame,
        sample_plays: DataFrame,
        folder: str,
    ):
        super().__init__(plays.sparkSession, folder)
        self.matched = match_genres(plays, songs, artists, sample_plays, "user_email")

    def changes(self) -> DataFrame:
        return with_mean_duration(
            aggregate_plays(self.matched, "user_email", "genre"), "avg_listen_duration"
        )


def match_genres(
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    sample_plays: DataFrame,
    passthrough_column: str,
) -> DataFrame:
    """Join streaming plays to genres by title, returning one row per play and genre for ``aggregate_plays``."""
    title_genres = materialize(get_title_genres(songs, artists), "title-genres")
    projected_plays = with_duration(plays).select(
        "song_title", "duration", passthrough_column
    )
    return skew_join(projected_plays, title_genres, "song_title", profile=sample_plays)
