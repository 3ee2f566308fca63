"""Validate the summary tables' column limits and foreign keys in Spark before writing."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.predicates import any_of
from playtally.operators.keyed import find_missing_keys
from playtally.operators.stacking import union_by_name
from playtally.session import map_concurrently
from playtally.summaries.tables import INT, MAX_KEY_LENGTH, Summary, SummaryRows

MAX_INT = 2_147_483_647
MAX_FLOAT = 3.4028235e38


class ColumnLimit(NamedTuple):
    """A column's length or range constraint, with expressions for the measured value and the violation check."""

    column_name: str
    problem: str
    amount: Column
    exceeded: Column


@dataclass(frozen=True)
class ValidationResult:
    """Validation counts for one batch. ``missing_parents`` counts distinct keys; the other fields count rows."""

    batch_rows: int
    bad_rows: int
    missing_parents: int

    @property
    def problems(self) -> list[str]:
        """Validation error messages; empty if the batch is valid."""
        counts = {
            "rows with a key or number too big for its column": self.bad_rows,
            "keys that a parent table lacks": self.missing_parents,
        }
        return [f"{count} {problem}" for problem, count in counts.items() if count]


def get_column_limits(summary: Summary) -> list[ColumnLimit]:
    """Return the limits for a summary's key and measure columns, in column order."""
    key_lengths = {
        key: F.col(f"longest_{key}") if summary.folds_keys else F.length(key)
        for key in summary.keys
    }
    limits = [
        ColumnLimit(key, "too_long", length, length > MAX_KEY_LENGTH)
        for key, length in key_lengths.items()
    ]
    for measure in summary.measures:
        value = F.col(measure.name)
        if measure.type == INT:
            limits.append(
                ColumnLimit(measure.name, "int_overflow", value, value >= MAX_INT + 0.5)
            )
        else:
            limits.append(
                ColumnLimit(measure.name, "float_overflow", value, value > MAX_FLOAT)
            )
    return limits


def exceeds_limits(summary: Summary) -> Column:
    """Return a predicate matching batch rows that exceed any of the summary's column limits."""
    return any_of(limit.exceeded for limit in get_column_limits(summary))


def find_limit_violations(batch_df: DataFrame, summary: Summary) -> DataFrame:
    """Return one row per value that exceeds its column limit, with the violation type and measured size."""
    checks = [
        F.struct(
            F.lit(limit.column_name).alias("column_name"),
            F.lit(limit.problem).alias("problem"),
            limit.amount.cast("double").alias("amount"),
            limit.exceeded.alias("exceeded"),
        )
        for limit in get_column_limits(summary)
    ]
    checks_df = batch_df.filter(exceeds_limits(summary)).select(
        *summary.row_identity(), F.inline(F.array(*checks))
    )
    return checks_df.filter("exceeded").drop("exceeded")


def get_merged_keys(
    parent: Summary, stored_tables: SummaryRows, batches: SummaryRows
) -> DataFrame:
    """Return a table's join keys as ``key``, including those of its pending batch, if any. May contain duplicates."""
    return union_by_name(
        tables[parent].select(parent.compared_key())
        for tables in (stored_tables, batches)
        if parent in tables
    )


def validate_batches(
    batches: SummaryRows, stored_tables: SummaryRows
) -> dict[Summary, ValidationResult]:
    """Validate each batch's column limits, and its foreign keys against the post-merge parent tables."""

    def validate_batch(summary: Summary) -> ValidationResult:
        batch_df = batches[summary]
        checks_df = batch_df.select(
            exceeds_limits(summary).alias("oversized"),
            F.lit(None).cast("string").alias("key"),
        )
        for parent in summary.parents:
            missing_keys_df = find_missing_keys(
                batch_df.select(parent.compared_key()),
                get_merged_keys(parent, stored_tables, batches),
                "key",
            )
            checks_df = checks_df.unionByName(missing_keys_df, allowMissingColumns=True)
        return ValidationResult(
            *checks_df.agg(
                F.count("oversized"), F.count_if("oversized"), F.count("key")
            ).first()
        )

    return map_concurrently(validate_batch, batches)
