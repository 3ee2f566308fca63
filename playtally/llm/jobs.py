"""Jobs that apply the corpus operators to a source's tables using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtally.llm import byte_bpe
from playtally.llm.columns import bytes_or_empty
from playtally.llm.exact_dedup import exact_duplicates
from playtally.llm.extraction import extract_main_text
from playtally.llm.labels import in_fold
from playtally.llm.language import identify_language, fit_language_profiles
from playtally.llm.lexicon import Lexicon
from playtally.llm.mixing import plan_mix
from playtally.llm.quality import fit_rule_ensemble, score_quality
from playtally.llm.sharding import assign_shards
from playtally.llm.simhash import find_near_duplicates
from playtally.llm.top_products import quantize_vector, find_top_inner_products
from playtally.llm.toxicity import fit_lexicon, score_toxicity
from playtally.sources.tables import scan_table

NUM_SHARDS = 16
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
EXACT_DEDUP_OPTIONS = {"keep": "largest", "ignore_ascii_case": True}
NEAR_DEDUP_OPTIONS = {"shingle_words": 3, "radius": 3}
MIX_OPTIONS = {"weights": (3, 1, 2), "volume": 1.5, "max_copies": 2}
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3

# Each model's test fold, held out from training and used for evaluation.
LANGUAGE_TEST_FOLD = {"fold": 0, "folds": 5}
QUALITY_TEST_FOLD = {"fold": 1, "folds": 3}
TOXICITY_TEST_FOLD = {"fold": 2, "folds": 4}


def load_production_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual byte-level BPE tokenizer from a directory of rank files (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return byte_bpe.tokenizer_from_ranks(byte_bpe.read_ranks(path))


def fit_production_lexicon(spark: SparkSession, source: str) -> Lexicon:
    """Fit the toxicity lexicon on a source's labelled documents, excluding the test fold."""
    train_labels = scan_table(spark, source, "labels").filter(
        ~in_fold("doc_id", **TOXICITY_TEST_FOLD)
    )
    return fit_lexicon(scan_table(spark, source, "documents"), train_labels)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page, removing menus, adverts, comments and other boilerplate."""
    return extract_main_text(scan_table(spark, source, "pages"))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top five other embeddings by inner product for each embedding whose id is divisible by 50.

    Vectors are first quantized in steps of 1/256.
    """
    vectors = scan_table(spark, source, "embeddings").withColumn(
        "embedding", quantize_vector(F.col("embedding"), 256)
    )
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language using profiles fitted on all documents outside the test fold."""
    docs = scan_table(spark, source, "documents").withColumn(
        "held_out", in_fold("doc_id", **LANGUAGE_TEST_FOLD)
    )
    profiles = fit_language_profiles(docs.filter(~F.col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to its canonical document: the largest id with the same text, ignoring ASCII case."""
    return exact_duplicates(
        scan_table(spark, source, "documents"), **EXACT_DEDUP_OPTIONS
    )


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, co-locating identical texts.

    Adding a shard requires a full rebalance, so ``grown_shard`` (the assignment with one extra shard) is null.
    """
    docs = scan_table(spark, source, "documents").withColumn(
        "text_crc32", F.crc32(bytes_or_empty("text"))
    )
    return assign_shards(docs, NUM_SHARDS, columns=["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoded = byte_bpe.encode(
        scan_table(spark, source, "documents"),
        load_production_tokenizer(),
        offsets=False,
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each document is high quality, using rules fitted on labels outside the test fold."""
    docs = scan_table(spark, source, "documents")
    held_out = in_fold("doc_id", **QUALITY_TEST_FOLD)
    model = fit_rule_ensemble(
        docs, scan_table(spark, source, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the word count sampled per document for a mix 1.5 times the corpus size, with at most two copies each."""
    plan = plan_mix(scan_table(spark, source, "documents"), **MIX_OPTIONS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    clusters = find_near_duplicates(
        scan_table(spark, source, "documents"), **NEAR_DEDUP_OPTIONS
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each document is toxic, using a lexicon fitted on labels outside the test fold."""
    scored = score_toxicity(
        scan_table(spark, source, "documents"), fit_production_lexicon(spark, source)
    )
    return _select_predictions(
        scored, in_fold("doc_id", **TOXICITY_TEST_FOLD), TOXICITY_THRESHOLD
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
