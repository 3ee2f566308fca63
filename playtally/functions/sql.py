"""DuckDB SQL equivalents of the column expressions, for the reference queries that the jobs are tested against."""


def clean_number_sql(expr: str) -> str:
    """Return SQL that parses a string's digits and dots as a double, giving null on failure."""
    return f"TRY_CAST(regexp_replace({expr}, '[^0-9.]', '', 'g') AS DOUBLE)"


def fill_key_sql(expr: str) -> str:
    """Return SQL that replaces a null or empty name with the summary tables' placeholder key."""
    return f"coalesce(nullif({expr}, ''), '0')"


def folded(expr: str) -> str:
    """Return SQL that strips accents from a string and lowercases it."""
    return f"lower(strip_accents({expr}))"


def to_utc_sql(expr: str) -> str:
    """Return SQL that converts a timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({expr}))"
