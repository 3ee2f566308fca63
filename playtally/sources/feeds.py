"""Parse the five entity feeds from JSON or CSV lines into records of string columns.

Files are read as plain text and parsed with column expressions, because Spark's CSV and JSON readers
accept lines that should be quarantined, such as those with an unclosed quote or text after a JSON object.
This also preserves malformed lines verbatim.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.json_text import (
    extract_unquoted_value,
    has_only_strings,
    extract_raw_members,
)
from playtally.functions.predicates import any_of
from playtally.sources.tables import TEXT_COLUMNS, table_schema

JSON_FEEDS = ("users", "artists", "playlists")
CSV_FEEDS = ("songs", "albums")
FEEDS = JSON_FEEDS + CSV_FEEDS

GOOD, BAD, SKIPPED = "good", "bad", "skipped"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a quoted field, an unquoted field with balanced quotes, or an empty field. Possessive
# quantifiers prevent a stack overflow in the regex engine on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",](?:[^",]++|"[^",]*+")*+|)'


def parse_lines(lines: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Parse each ``raw_line`` once, adding a ``status`` column and the fields of its ``feed``.

    Blank lines and CSV headers are marked skipped, and all lines from feeds not in ``feeds`` are marked bad.
    Fields are null unless the status is good. Values remain strings and are not trimmed or validated.
    """
    feed, line = F.col("feed"), F.col("raw_line")
    is_header = any_of(
        (feed == name) & (line == ",".join(TEXT_COLUMNS[name])) for name in CSV_FEEDS
    )
    is_skipped = feed.isin(*feeds) & ((F.trim(line) == "") | is_header)
    parsed_columns = {
        f"_{name}": F.when((feed == name) & ~is_skipped, _parse_line(line, name))
        for name in feeds
    }

    def extract_field(name: str) -> Column:
        source_feeds = [source for source in feeds if name in TEXT_COLUMNS[source]]
        return F.coalesce(
            *(
                F.get(f"_{source}", TEXT_COLUMNS[source].index(name))
                for source in source_feeds
            )
        ).alias(name)

    status = (
        F.when(is_skipped, SKIPPED)
        .when(F.coalesce(*parsed_columns).isNull(), BAD)
        .otherwise(GOOD)
    )
    members = F.when(
        feed.isin(*JSON_FEEDS) & ~has_only_strings(line), extract_raw_members(line)
    )
    parsed = lines.withColumn("_members", members).withColumns(parsed_columns)
    return parsed.select(
        *lines.columns,
        status.alias("status"),
        *map(extract_field, get_field_names(feeds)),
    )


def get_field_names(feeds: Sequence[str] = FEEDS) -> list[str]:
    """Return the distinct field names across the given feeds."""
    return list(dict.fromkeys(field for feed in feeds for field in TEXT_COLUMNS[feed]))


def select_valid_records(lines: DataFrame, feed: str) -> DataFrame:
    """Parse one feed and return its valid records with the columns of its table."""
    parsed = parse_lines(lines.filter(F.col("feed") == feed), [feed])
    return parsed.filter(F.col("status") == GOOD).select(*TEXT_COLUMNS[feed])


def _parse_line(line: Column, feed: str) -> Column:
    """Parse a line into an array of field values in schema order, or null if it is malformed."""
    return (
        _parse_csv_line(line, len(TEXT_COLUMNS[feed]))
        if feed in CSV_FEEDS
        else _parse_json_line(line, feed)
    )


def _parse_json_line(line: Column, feed: str) -> Column:
    fields = TEXT_COLUMNS[feed]

    # from_json stops after the first value, so wrap the line in an array followed by a sentinel, which is the
    # second element only if the line is exactly one value. A line cannot contain its own hash to spoof it.
    sentinel = F.xxhash64(line).cast("string")
    json_array = F.concat(
        F.lit("["), line, F.lit(f',{{"{fields[0]}":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        json_array, f"array<struct<{table_schema(feed)}>>", _STRICT_JSON_OPTIONS
    )

    def extract_fields_if_valid(objects: Column, members: Column) -> Column:
        first = F.get(objects, 0)
        second = F.get(objects, 1)
        values = [
            F.coalesce(extract_unquoted_value(members, name), first[name])
            for name in fields
        ]
        return F.when(
            first.isNotNull() & (second[fields[0]] == sentinel), F.array(*values)
        )

    # from_json decodes string values; all other values are copied verbatim from the line.
    # Binding the result to a lambda argument parses it once. Inside a conditional, Spark reparses at every reference.
    return F.zip_with(F.array(parsed), F.array("_members"), extract_fields_if_valid)[0]


def _parse_csv_line(line: Column, num_fields: int) -> Column:
    is_well_formed = line.rlike(rf"\A{','.join([_CSV_FIELD_PATTERN] * num_fields)}\z")
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G{_CSV_FIELD_PATTERN},")
    )
    return F.when(is_well_formed, F.transform(cells, _parse_csv_field))


def _parse_csv_field(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )
