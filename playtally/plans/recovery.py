"""Recovery drill to verify that a refresh failing mid-write leaves the tables intact on the target storage."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import timestamp_literal
from playtally.functions.numbers import zero_if_null
from playtally.operators.stacking import union_by_name
from playtally.plans.refresh import refresh
from playtally.sinks.table_set import TableSetVersion
from playtally.summaries.snapshots import surviving_rejection
from playtally.summaries.tables import INT, Summary, SummaryRows
from playtally.summaries.targets import ParquetTarget


class SimulatedOutageError(Exception):
    """Failure injected by the recovery drill."""


class FailingTarget(ParquetTarget):
    """A target that fails just before writing the last table of a merge."""

    def write_merged(self, version: TableSetVersion, summary_rows: SummaryRows) -> None:
        *to_write, last = summary_rows
        super().write_merged(
            version, {summary: summary_rows[summary] for summary in to_write}
        )
        raise SimulatedOutageError(f"stopped before {last.name} was written")


def run_restart_drill(
    spark: SparkSession, source: str, target_path: str, run_time: datetime
) -> DataFrame:
    """Interrupt a refresh of the Parquet target at ``target_path`` before its last write, then restart and rerun it.

    Returns control totals for each table after each phase. The runs share no state except the target directory.
    If the load is rejected, every phase reports the unchanged tables.
    """
    with suppress(SimulatedOutageError), surviving_rejection():
        refresh(spark, source, FailingTarget(spark, target_path), run_time)
    tables_by_phase = {"stopped": ParquetTarget(spark, target_path).read()}
    for phase in ("restarted", "repeated"):
        with surviving_rejection():
            refresh(spark, source, ParquetTarget(spark, target_path), run_time)
        tables_by_phase[phase] = ParquetTarget(spark, target_path).read()
    return union_by_name(
        _compute_control_totals(df, phase, summary, run_time)
        for phase, tables in tables_by_phase.items()
        for summary, df in tables.items()
    )


def _compute_control_totals(
    df: DataFrame, phase: str, summary: Summary, run_time: datetime
) -> DataFrame:
    first_int_measure = next(
        measure.name for measure in summary.measures if measure.type == INT
    )
    return df.agg(
        F.lit(phase).alias("phase"),
        F.lit(summary.name).alias("summary_table"),
        F.count("*").alias("stored_rows"),
        F.count_if(F.col("last_updated") == timestamp_literal(run_time)).alias(
            "refreshed_rows"
        ),
        zero_if_null(F.sum(first_int_measure)).alias("count_total"),
    )
