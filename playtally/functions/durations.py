"""Format-aware duration parsing, for values such as '3:45' that ``clean_number`` would read as 345."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.numbers import clean_number, zero_if_null

# Minutes and seconds, optionally preceded by hours.
_CLOCK_PATTERN = r"\A *(?:([0-9]+):)?([0-9]+):([0-5][0-9]) *\z"

# A number with an optional decimal dot or comma and exponent. A comma before three digits is a thousands separator.
_AMOUNT_PATTERN = r"([0-9]++(?:\.[0-9]++|,[0-9]{1,2}+(?![0-9]))?+(?:[eE][+-]?[0-9]{1,2}+(?![0-9]))?+) ?"

# Hours, minutes, seconds and milliseconds in that order, each optional. The unit may be omitted for seconds.
_UNITS_PATTERN = (
    rf"\A *(?:approx\. *)?(?=[0-9])"
    rf"(?:{_AMOUNT_PATTERN}h\.? *)?(?:{_AMOUNT_PATTERN}m(?:in)?\.? *)?(?:{_AMOUNT_PATTERN}(?:s(?:ec)?\.? *|\.? *\z))?(?:{_AMOUNT_PATTERN}ms\.? *)?\z"
)

# Arabic-Indic digits 0 to 9, which some devices emit and ``clean_number`` would strip.
_ARABIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"


def parse_duration_seconds(col_name: str) -> Column:
    """Parse a duration column into seconds: '3:45' gives 225, '1h 30m' 5400, '2.5 min.' 150 and '1e2' 100.

    Unrecognized formats fall back to ``clean_number``, as used in the reports.
    """
    text = F.translate(col_name, _ARABIC_DIGITS, "0123456789")

    def extract_amount(pattern: str, group: int) -> Column:
        amount = F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))
        return zero_if_null(F.replace(amount, F.lit(","), F.lit(".")).cast("double"))

    def to_seconds(pattern: str) -> Column:
        return (
            extract_amount(pattern, 1) * 3600
            + extract_amount(pattern, 2) * 60
            + extract_amount(pattern, 3)
        )

    return (
        F.when(F.col(col_name).rlike(r"\A[0-9]+\z"), F.col(col_name).try_cast("double"))
        .when(text.rlike(_CLOCK_PATTERN), to_seconds(_CLOCK_PATTERN))
        .when(
            text.rlike(_UNITS_PATTERN),
            to_seconds(_UNITS_PATTERN) + extract_amount(_UNITS_PATTERN, 4) / 1000,
        )
        .otherwise(clean_number(col_name))
    )
