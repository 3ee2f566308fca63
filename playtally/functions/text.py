"""String normalization for matching different spellings of a name."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder key for missing names in the summary tables.
MISSING_KEY = "0"

# Spark has no SQL function for Unicode normalization, but it ships the ICU library for its collations.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def fill_key(col_name: str, missing_values: Sequence[str] = ("",)) -> Column:
    """Return the column as a summary key, replacing nulls and ``missing_values`` with ``MISSING_KEY``."""
    value = F.col(col_name)
    return F.when(value.isNull() | value.isin(*missing_values), MISSING_KEY).otherwise(
        value
    )


def fold(text: Column) -> Column:
    """Fold accents and case: apply canonical decomposition (NFD), strip combining marks and lowercase."""
    decomposed = F.reflect(
        F.lit(_ICU_NORMALIZER), F.lit("decompose"), text, F.lit(False)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.lower(
        F.when(has_non_ascii, F.regexp_replace(decomposed, r"\p{M}", "")).otherwise(
            text
        )
    )


def tidy(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase the string."""
    return F.lower(F.trim(text))
