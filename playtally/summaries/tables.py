"""Definitions of the five summary tables: primary keys, measures, foreign keys and source reports."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.text import fold
from playtally.operators.stacking import pad_columns, union_by_name
from playtally.reports import definitions as reports
from playtally.sinks.table_set import Table

MAX_KEY_LENGTH = 255
INT, FLOAT = "int", "float"


class Measure(NamedTuple):
    """A numeric column of a summary table. ``reported_as`` is its column name in the report, if different."""

    name: str
    type: str
    reported_as: str | None = None


@dataclass(frozen=True)
class Summary:
    """A summary table definition. The report's keys form the primary key, and each parent's key is a foreign key.

    If ``folds_keys`` is set, keys are case- and accent-insensitive.
    """

    name: str
    report: reports.Report
    measures: tuple[Measure, ...]
    parents: tuple["Summary", ...] = ()
    folds_keys: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        """The primary key columns."""
        return self.report.keys

    @property
    def column_types(self) -> dict[str, str]:
        """Column names mapped to their Spark types, in schema order."""
        measure_types = {measure.name: measure.type for measure in self.measures}
        return {
            **dict.fromkeys(self.keys, "string"),
            **measure_types,
            "last_updated": "timestamp",
        }

    @property
    def table(self) -> Table:
        """The table definition for use in a ``TableSet``."""
        return Table(
            self.name,
            ", ".join(f"{name} {dtype}" for name, dtype in self.column_types.items()),
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table's schema."""
        return df.select(
            *(
                F.col(name).cast(dtype).alias(name)
                for name, dtype in self.column_types.items()
            )
        )

    def row_identity(self) -> list[Column]:
        """Return the ``summary_table``, ``key_1`` and ``key_2`` columns that identify a row across tables."""
        return [
            F.lit(self.name).alias("summary_table"),
            *pad_columns("key_", self.keys, reports.MOST_KEYS, "string"),
        ]

    def with_folded_keys(self) -> "Summary":
        """Return a copy for targets whose primary and foreign keys are case- and accent-insensitive."""
        return replace(
            self,
            folds_keys=True,
            parents=tuple(parent.with_folded_keys() for parent in self.parents),
        )

    def compared_key(self) -> Column:
        """Return the single key column (or same-named foreign key) as ``key``, normalized if ``folds_keys`` is set."""
        (key_name,) = self.keys
        return (fold(F.col(key_name)) if self.folds_keys else F.col(key_name)).alias(
            "key"
        )


ARTIST = Summary(
    "artist_summary",
    reports.TOP_ARTISTS,
    (
        Measure("popularity_score", FLOAT, reported_as="avg_popularity"),
        Measure("total_songs", INT),
        Measure("total_albums", INT),
    ),
)
LISTENING = Summary(
    "user_listening_summary",
    reports.USER_LISTENING_PATTERNS,
    (
        Measure("total_plays", INT),
        Measure("unique_songs", INT),
        Measure("avg_duration", FLOAT),
    ),
)
PLAYLIST = Summary(
    "playlist_summary",
    reports.PLAYLIST_ANALYTICS,
    (
        Measure("total_playlists", INT),
        Measure("avg_songs_per_playlist", FLOAT),
        Measure("total_duration", INT, reported_as="total_playlist_duration"),
    ),
)
GENRE = Summary(
    "genre_popularity_summary",
    reports.GENRE_POPULARITY,
    (
        Measure("total_songs", INT),
        Measure("total_artists", INT),
        Measure("avg_song_popularity", FLOAT),
        Measure("avg_artist_popularity", FLOAT),
    ),
)
USER_GENRE = Summary(
    "user_favorite_genres_summary",
    reports.USER_FAVORITE_GENRES,
    (Measure("play_count", INT), Measure("avg_listen_duration", FLOAT)),
    parents=(LISTENING, GENRE),
)

# In dependency order: parent tables precede their children.
SUMMARIES = (ARTIST, LISTENING, PLAYLIST, GENRE, USER_GENRE)

NORMALIZED_ARTIST = ARTIST.with_folded_keys()
NORMALIZED_SUMMARIES = tuple(summary.with_folded_keys() for summary in SUMMARIES)

# Maps a subset of the summary tables to their stored rows or incoming batches.
SummaryRows = Mapping[Summary, DataFrame]


def union_summary_rows(tables: SummaryRows) -> DataFrame:
    """Union summary tables into one DataFrame, mapping their measures by position to ``m1`` through ``m4``."""

    def to_common_schema(summary: Summary, df: DataFrame) -> DataFrame:
        measures = pad_columns(
            "m",
            [measure.name for measure in summary.measures],
            reports.MOST_MEASURES,
            "double",
        )
        return df.select(*summary.row_identity(), *measures, "last_updated")

    return union_by_name(
        to_common_schema(summary, df) for summary, df in tables.items()
    )
