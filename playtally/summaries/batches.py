"""Convert reports into batches for the summary tables, deduplicated by key and with nulls filled."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import timestamp_literal
from playtally.functions.numbers import zero_if_null
from playtally.functions.predicates import any_of
from playtally.functions.text import MISSING_KEY, fill_key, fold
from playtally.operators.partitioning import tasks_sized_for
from playtally.operators.ranking import descending
from playtally.session import map_concurrently
from playtally.summaries.tables import INT, SUMMARIES, Measure, Summary, SummaryRows
from playtally.workspace import materialize


def compute_batches(
    sources: Mapping[str, DataFrame], summaries: Sequence[Summary] = SUMMARIES
) -> SummaryRows:
    """Compute the summaries' reports concurrently, materializing each once, and return them as batches."""

    def compute_batch(summary: Summary) -> DataFrame:
        return prepare_batch(
            materialize(summary.report.compute(sources), summary.report.name), summary
        )

    return map_concurrently(compute_batch, summaries)


def prepare_batch(
    report_df: DataFrame,
    summary: Summary,
    missing_keys: Sequence[str] = ("",),
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Rename a report's columns to match the summary, deduplicate by key, and fill null measures with zero.

    Keys that are null or in ``missing_keys`` become '0'. For duplicate keys, the measures come from the last
    row in ``order_by``, which defaults to the report's sort order. Measures keep their original types so that
    limits can be validated before ``to_stored_rows`` downcasts them. Key normalization runs once, and its
    result is materialized for reuse by validation and the merge.
    """
    keys = summary.keys
    measures = [
        zero_if_null(measure.reported_as or measure.name).alias(measure.name)
        for measure in summary.measures
    ]
    last_measures = F.max_by("measures", "position").alias("measures")

    def select_candidates(df: DataFrame, *passthrough_cols: str) -> DataFrame:
        return df.select(
            *passthrough_cols,
            *(fill_key(key, missing_keys).alias(key) for key in keys),
            F.struct(*measures).alias("measures"),
            F.struct(*(order_by or summary.report.order())).alias("position"),
        )

    if summary.folds_keys:
        first_spelling = F.min_by(F.struct(*keys), "position").alias("spelling")
        normalized_keys = {f"folded_{key}": fold(F.col(key)) for key in keys}
        # The key length limit applies to every spelling, including those dropped by deduplication.
        max_lengths = F.struct(
            *(F.max(F.length(key)).alias(f"longest_{key}") for key in keys)
        ).alias("longest")
        # Normalized keys and sort positions duplicate the key data, so add them after the shuffle.
        bucket = F.hash(*(fold(fill_key(key, missing_keys)) for key in keys))
        partitioned_df = select_candidates(
            report_df.withColumn("bucket", bucket).repartition("bucket"), "bucket"
        )
        normalized_df = (
            partitioned_df.withColumns(normalized_keys)
            .groupBy("bucket", *normalized_keys)
            .agg(first_spelling, last_measures, max_lengths)
        )
        with tasks_sized_for(report_df):
            return materialize(
                normalized_df.select("spelling.*", "measures.*", "longest.*"),
                "folded-batch",
            )

    # Report keys are unique, so only those that map to '0' can collide; the other rows skip the shuffle.
    may_collide = any_of(
        F.isnull(key) | F.col(key).isin(MISSING_KEY, *missing_keys) for key in keys
    )
    deduplicated_df = (
        select_candidates(report_df.filter(may_collide))
        .groupBy(*keys)
        .agg(last_measures)
    )
    return (
        report_df.filter(~may_collide)
        .select(*keys, *measures)
        .union(deduplicated_df.select(*keys, "measures.*"))
    )


def order_by_measures_desc(summary: Summary) -> list[Column]:
    """Return descending sort expressions for the measures, in column order with nulls last.

    Used to resolve key collisions in reports read from CSV, where null and '' keys are indistinguishable.
    """
    return [
        expr
        for measure in summary.measures
        for expr in descending(measure.reported_as or measure.name)
    ]


def cast_to_stored_type(measure: Measure) -> Column:
    """Convert a measure to its stored precision: rounded half up to a whole number, or cast to a 32-bit float."""
    return (
        F.round(measure.name)
        if measure.type == INT
        else F.col(measure.name).cast("float")
    )


def to_stored_rows(
    batch_df: DataFrame, summary: Summary, run_time: datetime
) -> DataFrame:
    """Cast a validated batch to the table's schema and set ``last_updated`` to ``run_time``."""
    measure_cols = {
        measure.name: cast_to_stored_type(measure) for measure in summary.measures
    }
    return summary.conform(
        batch_df.withColumns(
            {**measure_cols, "last_updated": timestamp_literal(run_time)}
        )
    )
