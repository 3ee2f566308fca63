"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the source table directory. Its output is
checkpointed to shared storage, so losing an executor never triggers recomputation of an earlier stage.

All stages process texts without truncation and treat null text as empty. Null ids rank last in tie-breaks, a null
source is treated as its own source, and identical rows count as duplicates. Extra columns pass through unchanged
regardless of name, unless they collide with an output column of the last stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import byte_bpe, jobs
from playtally.llm.__main__ import main
from playtally.llm.columns import bytes_or_empty
from playtally.llm.exact_dedup import drop_exact_duplicates
from playtally.llm.mixing import apply_mix, plan_mix
from playtally.llm.simhash import drop_near_duplicates
from playtally.llm.toxicity import drop_toxic
from playtally.sources.tables import scan_table
from playtally.workspace import create_scratch_folder, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on the source's labels. Null and empty texts are kept."""
    return drop_toxic(
        docs, jobs.fit_production_lexicon(spark, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs, **jobs.EXACT_DEDUP_OPTIONS)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, **jobs.NEAR_DEDUP_OPTIONS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. A document is dropped, kept, or emitted twice with the same id."""
    return apply_mix(docs, plan_mix(docs, **jobs.MIX_OPTIONS))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a round-trip check flag. Null text yields no tokens."""
    tokenized = byte_bpe.encode(
        docs, jobs.load_production_tokenizer(), offsets=False, round_trip=True
    )
    metric_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded_bytes") == bytes_or_empty("text"),
    }
    return tokenized.withColumns(metric_cols).drop("text", "decoded_bytes")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("byte_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = scan_table(spark, sf_dir, "documents")
    checkpoint_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    main({"run": run})
