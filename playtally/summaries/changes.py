"""Preview and count the changes that a load makes to the stored rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.stacking import union_by_name
from playtally.summaries.batches import compute_batches, cast_to_stored_type
from playtally.summaries.tables import Summary, SummaryRows


def preview_refresh(
    sources: Mapping[str, DataFrame], stored_tables: SummaryRows
) -> DataFrame:
    """Return the row-level changes that a refresh from the source tables would make to the stored tables."""
    batches = compute_batches(sources, list(stored_tables))
    return union_by_name(
        preview_changes(batch_df, stored_tables[summary], summary)
        for summary, batch_df in batches.items()
    )


def preview_changes(
    batch_df: DataFrame, stored_df: DataFrame, summary: Summary
) -> DataFrame:
    """Classify each key in either input as 'insert', 'update', 'same' or 'stale' (missing from the batch).

    Measures are compared at their stored precision, and updates list the columns that changed.
    """
    measure_names = [measure.name for measure in summary.measures]
    new_values = F.struct(
        *(
            cast_to_stored_type(measure).alias(measure.name)
            for measure in summary.measures
        )
    )
    new_df = batch_df.select(*summary.keys, new_values.alias("new"))
    old_df = stored_df.select(
        *summary.keys, F.struct(*measure_names).alias("old"), "last_updated"
    )

    is_matched = F.isnotnull("new") & F.isnotnull("old")
    changed_cols = [
        F.when(is_matched & ~F.equal_null(f"new.{name}", f"old.{name}"), name)
        for name in measure_names
    ]
    joined_df = new_df.join(old_df, list(summary.keys), "full")
    joined_df = joined_df.withColumn(
        "changed_columns", F.array_compact(F.array(*changed_cols))
    )
    change_kind = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "stale")
        .when(F.size("changed_columns") > 0, "update")
        .otherwise("same")
    )
    return joined_df.select(
        *summary.row_identity(),
        change_kind.alias("change_kind"),
        "changed_columns",
        "last_updated",
    )


def count_merge_outcomes(
    before_df: DataFrame, after_df: DataFrame, merged_count: int
) -> DataFrame:
    """Return one row with the inserted, updated and kept row counts for a merge of ``merged_count`` keys.

    A merge never deletes rows, so the row counts before and after are sufficient and no join is needed.
    """
    combined_df = union_by_name(
        [
            before_df.select(F.lit(False).alias("is_new")),
            after_df.select(F.lit(True).alias("is_new")),
        ]
    )
    stored_count = F.count_if("is_new")
    inserted_count = stored_count - F.count_if(~F.col("is_new"))
    return combined_df.agg(
        inserted_count.alias("inserted"),
        (merged_count - inserted_count).alias("updated"),
        (stored_count - merged_count).alias("kept"),
        stored_count.alias("stored_rows"),
    )
