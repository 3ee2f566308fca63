"""Audits of duplicate entity records. Key uniqueness is not enforced, and each duplicate causes join fan-out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.numbers import zero_if_null
from playtally.functions.predicates import all_not_null
from playtally.operators.stacking import union_by_name
from playtally.sources.feeds import select_valid_records
from playtally.sources.tables import ENTITY_KEYS, TEXT_COLUMNS

# Tables expected to have one row per entity. Playlists are excluded because a user can reuse a playlist name.
ENTITY_TABLES = ("songs", "artists", "users", "albums")


def get_attribute_columns(table: str) -> list[str]:
    """Return the table's text columns that are not part of its entity key."""
    return [name for name in TEXT_COLUMNS[table] if name not in ENTITY_KEYS[table]]


def find_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find columns with conflicting values for the same ``entity`` and report the most frequent value.

    Null or empty values and rows with a null key column are ignored. Ties are broken lexicographically.
    Values are pre-aggregated, so an entity with many rows shuffles little data.
    """
    values_df = union_by_name(
        _unpivot_non_empty_values(name, df) for name, df in tables.items()
    )
    group_keys = ("source_table", "entity", "column_name")
    return (
        values_df.groupBy(*group_keys, "value")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("variants"),
            F.sum("count").alias("stated_rows"),
            F.min(F.struct(-F.col("count"), "value"))["value"].alias("usual_value"),
            F.max("count").alias("usual_rows"),
        )
        .filter(F.col("variants") > 1)
    )


def classify_feed_records(
    tables: Mapping[str, DataFrame], feed_lines: DataFrame
) -> DataFrame:
    """Count each feed's valid records that duplicate a stored row, differ for an existing key or have a new key.

    Comparisons are null-safe. Incoming and stored rows are unioned instead of joined to avoid fan-out on duplicates.
    """
    return union_by_name(
        _classify_records(feed, df, select_valid_records(feed_lines, feed))
        for feed, df in tables.items()
    )


def _unpivot_non_empty_values(table: str, df: DataFrame) -> DataFrame:
    keys = ENTITY_KEYS[table]
    keyed_df = df.filter(all_not_null(*keys)).withColumns(
        {"source_table": F.lit(table), "entity": F.array(*keys)}
    )
    unpivoted_df = keyed_df.unpivot(
        ["source_table", "entity"], get_attribute_columns(table), "column_name", "value"
    )
    return unpivoted_df.filter(F.col("value") != "")


def _classify_records(feed: str, stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    def sum_if(column: str, condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col(column))))

    is_stored = F.col("is_stored")
    any_stored = F.max(is_stored).alias("is_stored")
    df = union_by_name(
        [
            stored_df.withColumn("is_stored", F.lit(True)),
            feed_df.withColumn("is_stored", F.lit(False)),
        ]
    )
    record_counts_df = df.groupBy(*TEXT_COLUMNS[feed]).agg(
        any_stored, F.count_if(~is_stored).alias("records")
    )
    entity_counts_df = record_counts_df.groupBy(*ENTITY_KEYS[feed]).agg(
        any_stored,
        sum_if("records", is_stored).alias("copies"),
        sum_if("records", ~is_stored).alias("others"),
    )
    return entity_counts_df.agg(
        F.lit(feed).alias("feed"),
        sum_if("copies", is_stored).alias("copied_records"),
        sum_if("others", is_stored).alias("restating_records"),
        sum_if("others", ~is_stored).alias("new_records"),
        F.count_if(~is_stored).alias("new_entities"),
    )
