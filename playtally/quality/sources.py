"""Source table audits for missing values, unparseable numbers and key collisions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.durations import parse_duration_seconds
from playtally.functions.numbers import (
    clean_number,
    keep_digits_and_dots,
    zero_if_null,
    weighted_mean,
)
from playtally.functions.text import fill_key, fold
from playtally.operators.stacking import union_by_name
from playtally.sources.tables import TEXT_COLUMNS

NUMERIC_COLUMNS = (
    "songs.popularity",
    "artists.popularity",
    "user_replays.replay_duration",
    "playlists.songs_number",
    "playlists.total_time",
)
KEY_COLUMNS = (
    "songs.artist_name",
    "artists.genres",
    "user_replays.user_email",
    "playlists.user_email",
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, empty and distinct counts, maximum length and most frequent value for each text column.

    Each table is scanned once. Values are pre-aggregated so that frequent values do not skew the shuffle.
    """
    unpivoted_df = union_by_name(
        _unpivot_columns(name, df) for name, df in tables.items()
    )
    counts_df = unpivoted_df.groupBy("source_table", "column_name", "value").agg(
        F.sum("rows").alias("rows")
    )
    value, frequency = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("negated_rows"), value))
    )
    return counts_df.groupBy("source_table", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(F.when(value == "", frequency).otherwise(0)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zero_if_null(-most_frequent["negated_rows"]).alias("top_count"),
    )


def audit_numeric_cleaning(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each numeric column's values by cleaning outcome: 'missing', 'unreadable', 'plain' or 'altered'."""
    counts_df = _count_values(tables, NUMERIC_COLUMNS).withColumn(
        "number", clean_number("value")
    )
    outcome = (
        F.when(F.isnull("value"), "missing")
        .when(F.isnull("number"), "unreadable")
        .when(keep_digits_and_dots("value") == F.col("value"), "plain")
        .otherwise("altered")
    )
    return counts_df.groupBy("source_column", outcome.alias("outcome")).agg(
        F.sum("rows").alias("row_count"),
        F.count("value").alias("distinct_texts"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        weighted_mean("number", "rows").alias("avg_value"),
    )


def find_misparsed_durations(user_replays: DataFrame) -> DataFrame:
    """Count durations that cleaning misparses or nulls per affected user, with the reported and corrected means."""
    cleaned = F.col("cleaned")
    parsed = F.col("stated")
    duration_columns = {
        "cleaned": clean_number("replay_duration"),
        "stated": parse_duration_seconds("replay_duration"),
    }
    return (
        user_replays.withColumns(duration_columns)
        .groupBy("user_email")
        .agg(
            F.count("*").alias("total_plays"),
            F.count_if(~cleaned.eqNullSafe(parsed)).alias("misread_plays"),
            F.avg(cleaned).alias("reported_avg_duration"),
            F.avg(parsed).alias("corrected_avg_duration"),
        )
        .filter(F.col("misread_plays") > 0)
    )


def find_key_collisions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find keys with multiple spellings that would collide in a case- and accent-insensitive target."""
    normalized_df = _count_values(tables, KEY_COLUMNS).withColumn(
        "folded_key", fold(fill_key("value"))
    )
    return (
        normalized_df.groupBy("source_column", "folded_key")
        .agg(F.count("*").alias("spellings"), F.sum("rows").alias("source_rows"))
        .filter(F.col("spellings") > 1)
    )


def _count_values(
    tables: Mapping[str, DataFrame], columns: tuple[str, ...]
) -> DataFrame:
    count_dfs = []
    for source_column in columns:
        table, column = source_column.split(".")
        value_counts_df = (
            tables[table]
            .groupBy(F.col(column).alias("value"))
            .agg(F.count("*").alias("rows"))
        )
        count_dfs.append(
            value_counts_df.withColumn("source_column", F.lit(source_column))
        )
    return union_by_name(count_dfs)


def _unpivot_columns(table: str, df: DataFrame) -> DataFrame:
    columns = list(TEXT_COLUMNS[table])
    # Add a zero-weight row of nulls so the columns of an empty table still appear in the profile.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("rows")
    )
    weighted_df = df.select(*columns, F.lit(1).alias("rows")).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    return weighted_df.unpivot("rows", columns, "column_name", "value").withColumn(
        "source_table", F.lit(table)
    )
