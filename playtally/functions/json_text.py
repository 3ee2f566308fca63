"""Extract JSON object members as raw text. A parser would reformat 12345678.5 as 1.23456785E7."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All patterns use possessive quantifiers so that long values cannot overflow the regex engine's stack.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MEMBER_PATTERN = rf'((?:{_STRING_PATTERN}|[^",]++)++)'
_NESTING_START_PATTERN = rf'\A(?:{_STRING_PATTERN}|[^"\[{{]++)*+[\[{{]'
_ONLY_STRINGS_PATTERN = rf"\A\s*+\{{(?:\s*+{_STRING_PATTERN}\s*+:\s*+(?:{_STRING_PATTERN}|null)\s*+,?+)*+\s*+\}}"


def has_only_strings(json_text: Column) -> Column:
    """Return whether every value in a valid JSON object is a string or null."""
    return json_text.rlike(_ONLY_STRINGS_PATTERN)


def extract_raw_members(json_text: Column) -> Column:
    """Return an array with the raw text of each top-level member of a valid JSON object."""
    body = F.regexp_extract(json_text, r"(?s)\A\s*+\{(.*)\}", 1)
    fragments = F.regexp_extract_all(body, F.lit(_MEMBER_PATTERN))

    def scan_fragment(acc: Column, fragment: Column) -> Column:
        brackets = F.regexp_replace(fragment, rf'{_STRING_PATTERN}|[^"\[\]{{}}]++', "")
        depth = (
            acc["depth"]
            + 2 * F.regexp_count(brackets, F.lit(r"[\[{]"))
            - F.length(brackets)
        )
        ends = F.concat(
            acc["ends"],
            F.when(depth == 0, F.array(acc["read"] + 1)).otherwise(F.array()),
        )
        return F.struct(
            depth.alias("depth"), (acc["read"] + 1).alias("read"), ends.alias("ends")
        )

    def join_fragments(acc: Column) -> Column:
        offsets = acc["ends"]
        ends = F.slice(offsets, 2, F.size(offsets))
        return F.transform(
            ends,
            lambda end, i: F.array_join(
                F.slice(fragments, offsets[i] + 1, end - offsets[i]), ","
            ),
        )

    # Commas inside nested values do not delimit members, so rejoin the fragments around them.
    initial = F.struct(
        F.lit(0).alias("depth"), F.lit(0).alias("read"), F.lit([0]).alias("ends")
    )
    return F.when(
        body.rlike(_NESTING_START_PATTERN),
        F.aggregate(fragments, initial, scan_fragment, join_fragments),
    ).otherwise(fragments)


def extract_unquoted_value(members: Column, key: str) -> Column:
    """Return the raw value of the last member named ``key``, or null if it is missing, a string or null."""
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    last_match = F.try_element_at(
        F.filter(members, lambda member: member.rlike(rf'\A\s*+"{key_pattern}"')),
        F.lit(-1),
    )
    return F.get(
        F.regexp_extract_all(
            last_match, F.lit(rf'(?s)\A\s*+{_STRING_PATTERN}\s*+:\s*+(?!["n])(.*\S)')
        ),
        0,
    )
