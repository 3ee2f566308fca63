"""Match texts at edit distance 1 using their deletion variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Length of a SHA-256 hex digest. Variants at least this long are hashed before the shuffle.
_DIGEST_LENGTH = 64


def find_one_edit_pairs(texts: DataFrame, min_length: int) -> DataFrame:
    """Return id pairs connecting texts that differ by one inserted, deleted or substituted code point.

    ``texts`` has one ``id`` per distinct ``text``; texts shorter than ``min_length`` are skipped. Every edge is a
    true match, but texts that are all one edit from each other are linked as a star rather than pairwise. This
    preserves the connected components while producing at most one edge per variant row.
    """
    text, position = F.col("text"), F.col("cut")
    # Position 0 represents the original text, with nothing deleted.
    deletions = texts.filter(F.length(text) >= min_length).withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(text)))
    )
    variant = F.when(position == 0, text).otherwise(
        F.overlay(text, F.lit(""), position, F.lit(1))
    )
    variant_key = F.when(F.length(variant) < _DIGEST_LENGTH, variant).otherwise(
        F.sha2(variant, 256)
    )

    # Each text is within one character of its variant, so the alphabet size bounds these window partitions.
    shorter_text_id = F.max(F.when(position == 0, F.col("id"))).over(
        Window.partitionBy("variant")
    )
    min_id_at_position = F.min("id").over(Window.partitionBy("variant", "cut"))
    return (
        deletions.select("id", "cut", variant_key.alias("variant"))
        .withColumn("hub", shorter_text_id)
        .select("id", F.coalesce("hub", min_id_at_position).alias("hub"))
        .filter(F.col("id") != F.col("hub"))
    )
