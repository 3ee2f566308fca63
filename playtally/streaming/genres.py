"""Maintain the genre popularity report from artist and song streams that may arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtally.functions.numbers import clean_number
from playtally.functions.predicates import all_not_null
from playtally.reports.definitions import GENRE_POPULARITY
from playtally.sources.tables import BATCH_BYTES, create_file_stream_reader
from playtally.streaming.reports import LiveReport

_ARTIST_SONG_SCHEMA = "genre string, artist_name string, song_title string, song_popularity double, artist_popularity double"


class LiveGenrePopularity(LiveReport):
    """Joins artists and songs on ``artist_name``, emitting each matching pair exactly once in any arrival order.

    One query writes the output of the stream-stream join, and a second aggregates it. Both use keyed state,
    so a batch looks up only its own keys. Each artist's songs are salted across ``num_salts`` join keys; that
    number must not change for as long as the job uses the same ``folder``.
    """

    report = GENRE_POPULARITY

    def __init__(
        self,
        artists: DataFrame,
        songs: DataFrame,
        folder: str,
        batch_bytes: int = BATCH_BYTES,
        num_salts: int = 32,
    ):
        super().__init__(songs.sparkSession, folder)
        self.artists = artists
        self.songs = songs
        self.batch_bytes = batch_bytes
        self.salts = num_salts

    def feeders(self) -> dict[str, DataStreamWriter]:
        songs = self.songs.select(
            "artist_name",
            F.pmod(F.hash("song_title", "album_name"), F.lit(self.salts)).alias("salt"),
            "song_title",
            clean_number("popularity").alias("song_popularity"),
        )
        artists = self.artists.select(
            "artist_name",
            F.col("genres").alias("genre"),
            clean_number("popularity").alias("artist_popularity"),
        ).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1))))
        artist_songs = songs.join(artists, ["artist_name", "salt"]).drop("salt")
        return {
            "pairs": artist_songs.writeStream.format("parquet").option(
                "path", f"{self.folder}/pairs"
            )
        }

    def changes(self) -> DataFrame:
        artist_songs = (
            create_file_stream_reader(self.spark, self.batch_bytes)
            .schema(_ARTIST_SONG_SCHEMA)
            .parquet(f"{self.folder}/pairs")
        )
        entity_names = artist_songs.unpivot(
            "genre", ["song_title", "artist_name"], "kind", "name"
        ).filter(all_not_null("name"))
        return (
            artist_songs.drop("song_title", "artist_name")
            .unionByName(
                entity_names.dropDuplicates().drop("name"), allowMissingColumns=True
            )
            .groupBy("genre")
            .agg(
                F.count_if(F.col("kind") == "song_title").alias("total_songs"),
                F.count_if(F.col("kind") == "artist_name").alias("total_artists"),
                F.avg("song_popularity").alias("avg_song_popularity"),
                F.avg("artist_popularity").alias("avg_artist_popularity"),
            )
        )
