"""Event-time window aggregations over plays. Windows never close, so files may arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.predicates import all_not_null
from playtally.operators.ranking import take_top_n_per_group
from playtally.reports.catalog import aggregate_plays, with_mean_duration
from playtally.sinks.table_set import Table, TableSetVersion
from playtally.streaming.reports import match_genres
from playtally.streaming.timeliness import OnTimeJob

HOURLY_GENRE_PLAYS = Table(
    "hourly_genre_plays",
    "hour_start timestamp, genre string, play_count bigint, duration_sum double, duration_count bigint",
)
TRENDING_SONGS = Table(
    "trending_songs",
    "window_start timestamp, place int, song_title string, plays bigint",
)

# Sliding window length, and the hours of the UTC day at which a window starts.
_WINDOW_HOURS = 24
_WINDOW_START_HOURS = (0, 6, 12, 18)


class HourlyGenrePlays(OnTimeJob):
    """Play count and mean duration per genre and UTC hour. See ``LiveFavoriteGenres`` for ``typical_plays``.

    The aggregates are additive, so each micro-batch appends its partial sums and the job is stateless.
    """

    appended = (HOURLY_GENRE_PLAYS,)

    def __init__(
        self,
        plays: DataFrame,
        songs: DataFrame,
        artists: DataFrame,
        typical_plays: DataFrame,
        folder: str,
    ):
        super().__init__(plays, folder)
        self.matched = match_genres(
            self.on_time, songs, artists, typical_plays, "played_at"
        )

    def changes(self) -> DataFrame:
        return self.matched.withColumn(
            "hour_start", F.window("played_at", "1 hour")["start"]
        )

    def apply(self, version: TableSetVersion, batch_df: DataFrame) -> None:
        version.append(
            HOURLY_GENRE_PLAYS, aggregate_plays(batch_df, "hour_start", "genre")
        )

    def folded(self, df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("play_count", "duration_sum", "duration_count")
        ]
        return df.groupBy("hour_start", "genre").agg(*sums)

    def result(self) -> DataFrame:
        return with_mean_duration(
            self.folded(self.tables.read(HOURLY_GENRE_PLAYS)), "avg_listen_duration"
        )


class TrendingSongs(OnTimeJob):
    """The most played titles in 24-hour windows that slide every six hours.

    Counts are kept in on-disk state, where windows starting on the same day share one row per title. Counts only
    increase, so a title in the overall top N was also in the top N of the last micro-batch that updated it. Each
    micro-batch therefore appends only its own top N, without reading the output table.
    """

    appended = (TRENDING_SONGS,)

    def __init__(self, plays: DataFrame, folder: str, places: int = 10):
        super().__init__(plays, folder)
        self.places = places

    def changes(self) -> DataFrame:
        span = F.window(
            "played_at", f"{_WINDOW_START_HOURS[-1] + _WINDOW_HOURS} hours", "1 day"
        )
        hour_offset = F.floor(
            (F.unix_seconds("played_at") - F.unix_seconds("span.start")) / 3600
        )
        windows = [
            F.struct(
                F.timestamp_seconds(
                    F.unix_seconds("span.start") + start_hour * 3600
                ).alias("window_start"),
                F.count_if(
                    F.col("hour").between(start_hour, start_hour + _WINDOW_HOURS - 1)
                ).alias("plays"),
            )
            for start_hour in _WINDOW_START_HOURS
        ]
        return (
            self.on_time.filter(all_not_null("song_title"))
            .withColumn("span", span)
            .withColumn("hour", hour_offset)
            .groupBy("span", "song_title")
            .agg(F.array(*windows).alias("windows"))
            .select("song_title", F.inline("windows"))
            .filter(F.col("plays") > 0)
        )

    def apply(self, version: TableSetVersion, batch_df: DataFrame) -> None:
        version.append(TRENDING_SONGS, self._chart(batch_df))

    def folded(self, df: DataFrame) -> DataFrame:
        return self._chart(
            df.groupBy("window_start", "song_title").agg(F.max("plays").alias("plays"))
        )

    def result(self) -> DataFrame:
        return self.folded(self.tables.read(TRENDING_SONGS))

    def _chart(self, counts_df: DataFrame) -> DataFrame:
        return take_top_n_per_group(
            counts_df, ["window_start"], [F.desc("plays"), "song_title"], self.places
        )
