"""Column expressions and row helpers shared by the corpus operators.

Operators pack the caller's columns into one struct, so input names cannot collide with their internal columns.
Output columns replace input columns of the same name.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def bytes_or_empty(name: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(named(name).cast("string"), F.lit("")).cast("binary")


def word_count(name: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(named(name).cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")


def pack_row(columns: Iterable[str]) -> Column:
    """Pack the given columns into a struct named ``row``."""
    return F.struct(*map(named, columns)).alias("row")


def unpack_row(df: DataFrame, *output_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``output_columns``, which replace any fields of the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *output_columns
    )


def row_hash(df: DataFrame) -> Column:
    """Hash the whole row, for use as a deterministic tiebreaker."""
    hash_inputs = []
    for field in df.schema:
        value = named(field.name)
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, VariantType)
        )
        hash_inputs += [value.isNull(), F.to_json(value) if is_nested else value]
    return F.xxhash64(*hash_inputs)


def select_rows_by_key(df: DataFrame, key: Column, selection: DataFrame) -> DataFrame:
    """Apply a selection computed on a narrow projection: return ``copies`` full rows per ``key`` in ``selection``.

    Rows that share a key are deduplicated, keeping the one with the lowest hash. Duplicates are pruned before
    the single shuffle, so a heavily repeated row does not cause skew.
    """
    # Keys that differ even in nullability would be cast for the join, causing a second shuffle.
    key = key.cast(selection.schema["key"].dataType)
    keyed = df.select(key.alias("key"), row_hash(df).alias("tie"), pack_row(df.columns))
    ranked = keyed.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy("tie"))
    )
    selected = ranked.filter(F.col("number") == 1).join(
        selection.filter(F.col("copies") > 0), "key"
    )
    return unpack_row(
        selected.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    )
