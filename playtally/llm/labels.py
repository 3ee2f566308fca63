"""Fold assignment and bounded sampling of labelled documents for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.columns import named, text_or_empty

_SAMPLING_BUCKETS = 2**40


def in_fold(id_column: str, fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(named(id_column).cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``text`` and ``label`` for a deterministic, hash-based sample of at most ``max_rows`` ids.

    Labels other than 0 and 1 are dropped, as are ids with conflicting labels. Null text is treated as empty. Ids
    are deduplicated by keeping the first text in code point order, so duplicates cannot exceed the limit or
    displace other documents.
    """
    bucket = F.pmod(F.xxhash64(named(id_column)), F.lit(_SAMPLING_BUCKETS))
    valid_labels = labels.select(
        named(id_column).alias("id"),
        named(label_column).alias("label"),
        bucket.alias("draw"),
    )
    valid_labels = valid_labels.filter(
        F.col("id").isNotNull() & F.col("label").cast("double").isin(0, 1)
    )
    candidates = valid_labels.filter(
        F.col("draw")
        < _SAMPLING_BUCKETS * min(1, 2 * max_rows / max(valid_labels.count(), 1))
    )
    mean_labels = candidates.groupBy("draw", "id").agg(
        F.avg(F.col("label").cast("int")).alias("label")
    )
    sampled_labels = (
        mean_labels.filter(F.col("label").isin(0, 1))
        .orderBy("draw", "id")
        .limit(max_rows)
    )
    texts = docs.select(
        named(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    # Broadcast the sampled labels to avoid shuffling the texts. The broadcast is bounded by max_rows.
    sample = texts.join(F.broadcast(sampled_labels), "id")
    if not sample.groupBy("id").count().filter(F.col("count") > 1).isEmpty():
        sample = sample.groupBy("id", "label").agg(F.min("text").alias("text"))
    return sample.select("text", F.col("label").cast("int"))
