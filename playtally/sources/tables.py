"""Read source tables by name from a directory or a catalog database.

No constraints are assumed: any value may be null, keys are not unique and rows may be duplicated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playtally import files
from playtally.session import map_concurrently

CATALOG_PREFIX = "catalog:"

# Required columns for each table. All are strings, including numbers and dates.
TEXT_COLUMNS = {
    "user_replays": ("user_email", "song_title", "replay_duration"),
    "songs": ("song_title", "artist_name", "album_name", "popularity"),
    "artists": ("artist_name", "genres", "popularity"),
    "playlists": ("user_email", "playlist_name", "songs_number", "total_time"),
    "users": ("user_email", "user_name", "country", "signup_date"),
    "albums": ("album_name", "artist_name", "release_date", "songs_number"),
}

# Optional timestamp columns, kept when present. The five reports do not require them.
TIME_COLUMNS = {"user_replays": ("played_at", "received_at")}

# Deduplication key: rows that match on these columns are deliveries of the same play.
PLAY_KEY_COLUMNS = ("user_email", "song_title", "replay_duration", "played_at")

# Natural keys that identify a song, artist, playlist, user or album.
ENTITY_KEYS = {
    "songs": ("artist_name", "album_name", "song_title"),
    "artists": ("artist_name",),
    "playlists": ("user_email", "playlist_name"),
    "users": ("user_email",),
    "albums": ("artist_name", "album_name"),
}

PLAYS_AND_CATALOG = ("user_replays", "songs", "artists")

# Maximum input size per micro-batch: about 32 MB per task on a large cluster.
BATCH_BYTES = 128 * 2**30


def table_schema(name: str) -> str:
    """Return the full schema of a source table as a DDL string."""
    string_fields = [f"{column} string" for column in TEXT_COLUMNS[name]]
    timestamp_fields = [f"{column} timestamp" for column in TIME_COLUMNS.get(name, ())]
    return ", ".join(string_fields + timestamp_fields)


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return ``<folder>/<name>.parquet`` if it exists, otherwise ``<folder>/<name>``."""
    parquet_path = f"{folder}/{name}.parquet"
    return parquet_path if files.exists(spark, parquet_path) else f"{folder}/{name}"


def scan_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table with its stored schema. ``source`` is a directory of Parquet tables or ``catalog:<database>``."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(table_path(spark, source, name))


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table with its expected schema. Drop extra columns and raise if a required one is missing."""
    raw_df = scan_table(spark, source, name)
    available_columns = {column.lower() for column in raw_df.columns}
    if missing_columns := [
        column for column in TEXT_COLUMNS[name] if column not in available_columns
    ]:
        raise ValueError(
            f"table {name} in {source} lacks the columns {missing_columns}"
        )
    string_columns = [
        F.col(column).cast("string").alias(column) for column in TEXT_COLUMNS[name]
    ]
    timestamp_columns = [
        column for column in TIME_COLUMNS.get(name, ()) if column in available_columns
    ]
    return raw_df.select(
        *string_columns,
        *(
            F.col(column).cast("timestamp").alias(column)
            for column in timestamp_columns
        ),
    )


def read_tables(spark: SparkSession, source: str, *names: str) -> dict[str, DataFrame]:
    """Read source tables into a dict keyed by table name. The keys match the library's parameter names."""
    return map_concurrently(partial(read_table, spark, source), names)


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader that limits each micro-batch to ``batch_bytes``, or to one file if it is larger."""
    # By default Spark ignores files over a week older than the newest one, which could skip restored files.
    return spark.readStream.option("maxFileAge", "36500d").option(
        "maxBytesPerTrigger", batch_bytes
    )


def stream_table(reader: DataStreamReader, folder: str, name: str) -> DataFrame:
    """Stream a source table from the Parquet files arriving in ``folder``."""
    return reader.schema(table_schema(name)).parquet(folder)
