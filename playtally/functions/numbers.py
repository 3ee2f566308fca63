"""Numeric string parsing and weighted aggregates over pre-aggregated rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped during cleaning: everything except ASCII digits and dots.
NOT_DIGIT_OR_DOT = "[^0-9.]"

# A plain number needs no cleaning; a parseable string has at least one digit and at most one dot.
_PLAIN_NUMBER_PATTERN = r"\A[0-9]++\.?+[0-9]*+\z"
_PARSEABLE_NUMBER_PATTERN = r"\A[^0-9.]*+(?:[0-9][^.]*+\.?+|\.[^0-9.]*+[0-9])[^.]*+\z"


def keep_digits_and_dots(text: Column | str) -> Column:
    """Strip all characters except ASCII digits and dots."""
    return F.regexp_replace(text, NOT_DIGIT_OR_DOT, "")


def clean_number(text: Column | str) -> Column:
    """Parse a string's digits and dots as a double, or return null if they do not form a number.

    Signs and units are ignored: '90%' gives 90, '-5' gives 5, '3:45' gives 345 and '1.2.3' gives null.
    """
    # Check the format first: most values need no cleaning, and try_cast creates an exception for each invalid one.
    is_plain, is_parseable = (
        F.rlike(text, F.lit(pattern))
        for pattern in (_PLAIN_NUMBER_PATTERN, _PARSEABLE_NUMBER_PATTERN)
    )
    raw = F.col(text) if isinstance(text, str) else text
    return (
        F.when(is_plain, raw)
        .when(is_parseable, keep_digits_and_dots(text))
        .try_cast("double")
    )


def weighted_sum(value_col: str, weight_col: str) -> Column:
    """Sum the non-null values, using ``weight_col`` as each row's frequency weight."""
    return F.sum(F.col(value_col) * F.col(weight_col))


def weighted_count(value_col: str, weight_col: str) -> Column:
    """Count the non-null values, using ``weight_col`` as each row's frequency weight."""
    return F.sum(F.when(F.col(value_col).isNotNull(), F.col(weight_col)).otherwise(0))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Average the non-null values, using ``weight_col`` as each row's frequency weight."""
    return F.try_divide(
        weighted_sum(value_col, weight_col), weighted_count(value_col, weight_col)
    )


def pooled_mean(sum_col: str, count_col: str) -> Column:
    """Compute the overall mean from per-group sums and counts; null if all groups are empty."""
    return F.try_divide(F.sum(sum_col), F.sum(count_col))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))
