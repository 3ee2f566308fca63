"""Data quality checks for the stored summary tables, since Parquet does not enforce constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.predicates import all_not_null, any_of
from playtally.operators.keyed import flag_missing_keys
from playtally.operators.stacking import union_by_name
from playtally.summaries.tables import MAX_KEY_LENGTH, Summary, SummaryRows


def check_table_health(tables: SummaryRows) -> DataFrame:
    """Return each table's row count, constraint violation counts, and earliest and latest load times.

    A load never writes the violations counted here: oversized keys, null measures and orphaned foreign keys.
    """
    return union_by_name(_check_summary_health(summary, tables) for summary in tables)


def _check_summary_health(summary: Summary, tables: SummaryRows) -> DataFrame:
    df, is_orphan = tables[summary], F.lit(False)
    for parent in summary.parents:
        (key,) = parent.keys
        df = flag_missing_keys(df, tables[parent], key, f"{key}_missing")
        is_orphan |= F.col(f"{key}_missing")
    return df.agg(
        F.lit(summary.name).alias("summary_table"),
        F.count("*").alias("stored_rows"),
        F.count_if(
            any_of(F.length(key) > MAX_KEY_LENGTH for key in summary.keys)
        ).alias("long_key_rows"),
        F.count_if(
            ~all_not_null(*(measure.name for measure in summary.measures))
        ).alias("null_measure_rows"),
        F.count_if(is_orphan).alias("orphan_rows"),
        F.min("last_updated").alias("oldest_load"),
        F.max("last_updated").alias("newest_load"),
    )
