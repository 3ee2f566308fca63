"""Score toxicity with a weighted lexicon, and fit that lexicon from labelled documents.

No word list covers every language, so terms, weights and exception phrases are learned from the labels. Terms are
words and stems that are far more frequent in toxic documents, weighted by the log of that frequency ratio.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from playtally.llm.columns import named, pack_row, text_or_empty, unpack_row
from playtally.llm.labels import sample_labelled_documents
from playtally.llm.lexicon import (
    ENGLISH_ABUSE,
    STEM_WILDCARD,
    TextNormalizer,
    Lexicon,
    LexiconMatcher,
)
from playtally.llm.simhash import iter_shingle_hashes
from playtally.llm.tasks import make_text_udf
from playtally.workspace import materialize, materialize_with_metrics, scratch_scope

_STEM_LENGTHS = range(3, 11)
_MAX_TERM_LENGTH = 100

# A term must be at least this many times as frequent in toxic documents as in clean ones.
_MIN_RATIO = 8

# A toxic document with this many hits is already covered and no longer counts as evidence for other terms.
_SUFFICIENT_HITS = 4

# Minimum number of supporting documents for a term or an exception.
_MIN_DOCUMENTS = 2


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that each document is toxic, without a shuffle.

    Null and empty texts have no hits and get the lowest score. All rows are returned, including duplicates.
    An existing ``score`` column is replaced.
    """
    density = make_text_udf(lambda: LexiconMatcher(lexicon).density, "double")(
        text_or_empty(text_column)
    )
    return docs.withColumn(
        "score", 1 / (1 + F.exp(-lexicon.intercept - lexicon.slope * F.sqrt(density)))
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the documents that score below ``threshold``, with all columns unchanged."""
    packed = docs.select(pack_row(docs.columns), named(text_column).alias("text"))
    return unpack_row(
        score_toxicity(packed, lexicon).filter(F.col("score") < threshold)
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    base_lexicon: Lexicon = ENGLISH_ABUSE,
    max_labelled_rows: int = 40_000,
    max_terms: int = 5000,
) -> Lexicon:
    """Extend ``base_lexicon`` using a sample of at most ``max_labelled_rows`` documents labelled 0 or 1.

    Adds at most ``max_terms`` terms and ``max_terms`` exceptions, and removes base terms that occur mostly in
    clean documents. Null and conflicting labels are ignored. If fewer than two classes remain, ``base_lexicon``
    is returned unchanged.
    """
    sample = sample_labelled_documents(
        docs, labels, label_column, max_labelled_rows, id_column, text_column
    )
    with scratch_scope(docs.sparkSession):
        examples, metrics = materialize_with_metrics(
            _normalize_and_deduplicate(sample),
            "examples",
            lowest=F.min("label"),
            highest=F.max("label"),
        )
        if metrics["lowest"] == metrics["highest"]:
            return base_lexicon

        candidates, prior_odds = _find_candidate_terms(examples, max_terms)
        hits = materialize(
            _find_term_matches(
                examples,
                [*base_lexicon.weights, *(row.term for row in candidates)],
                base_lexicon,
            ),
            "hits",
        )
        term_stats = {
            row.term: row for row in _aggregate_documents_by(hits, "term").collect()
        }
        benign_terms = {
            term
            for term, row in term_stats.items()
            if row.clean >= max(_MIN_DOCUMENTS, 2 * len(set(row.toxic)))
        }
        weights = {
            term: weight
            for term, weight in base_lexicon.weights.items()
            if term not in benign_terms
        }
        weights |= _select_terms(
            [row for row in candidates if row.term in term_stats],
            term_stats,
            prior_odds,
        )

        phrase_stats = _aggregate_documents_by(
            hits.filter(F.col("term").isin(list(weights))), "phrase"
        )
        benign_phrases = phrase_stats.filter(
            F.col("clean") >= F.greatest(F.lit(_MIN_DOCUMENTS), 2 * F.size("toxic"))
        )
        exceptions = (
            benign_phrases.orderBy(F.desc("clean"), "phrase")
            .select("phrase")
            .limit(max_terms)
            .collect()
        )
        lexicon = replace(
            base_lexicon,
            weights=weights,
            exceptions=(*base_lexicon.exceptions, *(row.phrase for row in exceptions)),
        )
        return _calibrate_lexicon(lexicon, examples)


def _normalize_and_deduplicate(sample: DataFrame) -> DataFrame:
    """Normalize texts and deduplicate them by label and minimum shingle hash.

    Otherwise, every word in a duplicated toxic text would become a term.
    """

    def make_preprocessor() -> Callable[[str], tuple[str, int]]:
        normalize = TextNormalizer()

        def preprocess(text: str) -> tuple[str, int]:
            normalized = normalize(text)
            hash_chunks = iter_shingle_hashes(normalized.encode(), shingle_words=5)
            return normalized, min(
                (hashes.view(np.int64).min() for hashes in hash_chunks), default=0
            )

        return preprocess

    processed = make_text_udf(make_preprocessor, "text string, lowest long")(
        F.col("text")
    )
    keyed = sample.select(
        "label",
        processed["text"].alias("text"),
        F.xxhash64("label", processed["lowest"]).alias("document"),
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("text"))
    return (
        keyed.withColumn("number", row_number)
        .filter(F.col("number") == 1)
        .drop("number")
    )


def _find_candidate_terms(examples: DataFrame, limit: int) -> tuple[list[Row], float]:
    """Return terms overrepresented in toxic documents, most significant first, and a word's prior toxic odds."""
    tokens = examples.select(
        "label", F.explode(F.array_distinct(F.split("text", " "))).alias("term")
    )
    words = tokens.filter(F.length("term").between(1, _MAX_TERM_LENGTH)).groupBy("term")
    words = words.agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    words, totals = materialize_with_metrics(
        words, "words", words=F.count("*"), toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    if not totals["toxic"] or not totals["clean"]:
        return [], 1.0
    prior_odds = totals["toxic"] / totals["clean"]

    prefixes = F.array_distinct(
        F.array(*(F.substring("term", 1, length) for length in _STEM_LENGTHS))
    )
    stems = words.filter(F.length("term") >= _STEM_LENGTHS[0]).withColumn(
        "term", F.explode(prefixes)
    )
    stems = stems.groupBy(F.concat("term", F.lit(STEM_WILDCARD)).alias("term")).agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        # Exclude a stem's most frequent word from its support, since that word may be a term itself.
        (F.sum("toxic") - F.max("toxic")).alias("support"),
    )
    terms = words.withColumn("support", F.col("toxic")).unionByName(stems)

    support = F.col("support")
    smoothed_clean = F.col("clean") + 0.5
    toxic_rate = support / (support + smoothed_clean)
    base_rate = prior_odds / (1 + prior_odds)
    log_likelihood_ratio = support * F.log(
        toxic_rate / base_rate
    ) + smoothed_clean * F.log((1 - toxic_rate) / (1 - base_rate))
    frequent = terms.filter(
        support >= _MIN_RATIO * prior_odds * smoothed_clean
    ).withColumn("evidence", log_likelihood_ratio)
    # Most words are too rare to reach significance, so the multiple-testing correction counts only a tenth of them.
    significant = frequent.filter(
        F.col("evidence") >= math.log(max(totals["words"] / 10, 10))
    )
    return (
        significant.orderBy(F.desc("evidence"), F.length("term").desc(), "term")
        .limit(limit)
        .collect(),
        prior_odds,
    )


def _find_term_matches(
    examples: DataFrame, terms: Iterable[str], base_lexicon: Lexicon
) -> DataFrame:
    """Return one row per document, matched ``term`` and distinct ``phrase`` (the match and its adjacent words)."""
    lexicon = replace(base_lexicon, weights=dict.fromkeys(terms, 1.0))

    def make_match_extractor() -> Callable[[str], list[tuple[str, str]]]:
        matcher = LexiconMatcher(lexicon)

        def extract_phrase(text: str, start: int, end: int) -> str:
            next_space = text.find(" ", text.find(" ", end) + 1)
            return text[text.rfind(" ", 0, start) + 1 : next_space].strip()[
                : 3 * _MAX_TERM_LENGTH
            ]

        return lambda text: list(
            {(term, extract_phrase(text, *span)) for term, *span in matcher.hits(text)}
        )

    matches = make_text_udf(
        make_match_extractor, "array<struct<term string, phrase string>>"
    )(F.col("text"))
    return examples.select("document", "label", F.inline(matches))


def _aggregate_documents_by(hits: DataFrame, key: str) -> DataFrame:
    """Count the ``clean`` documents and collect the ``toxic`` document ids for each key.

    A toxic id is repeated once per hit, up to ``_SUFFICIENT_HITS``. The sample size bounds both results.
    """
    is_toxic = F.col("label") == 1
    per_document = hits.groupBy(key, "document", "label").agg(
        F.least(F.count("*"), F.lit(_SUFFICIENT_HITS)).alias("hits")
    )
    toxic_ids = F.when(is_toxic, F.array_repeat("document", F.col("hits").cast("int")))
    return per_document.groupBy(key).agg(
        F.flatten(F.collect_list(toxic_ids)).alias("toxic"),
        F.count_if(~is_toxic).alias("clean"),
    )


def _select_terms(
    candidates: list[Row], term_stats: dict[str, Row], prior_odds: float
) -> dict[str, float]:
    """Greedily select candidates that match toxic documents not yet covered, and return their weights."""

    def stem_matches(stem: Row, other: Row) -> bool:
        return stem.term.endswith(STEM_WILDCARD) and other.term.startswith(
            stem.term[:-1]
        )

    def frequency_ratio(toxic_count: int, clean_count: int) -> float:
        return toxic_count / (clean_count + 0.5) / prior_odds

    selected: list[Row] = []
    hit_counts: Counter[int] = Counter()
    for candidate in candidates:
        doc_ids = term_stats[candidate.term].toxic
        uncovered_ids = {
            doc_id for doc_id in doc_ids if hit_counts[doc_id] < _SUFFICIENT_HITS
        }
        if len(uncovered_ids) < _MIN_DOCUMENTS or any(
            stem_matches(previous, candidate) for previous in selected
        ):
            continue
        subsumed = [
            previous for previous in selected if stem_matches(candidate, previous)
        ]
        marginal_toxic = candidate.toxic - sum(previous.toxic for previous in subsumed)
        marginal_clean = max(
            0, candidate.clean - sum(previous.clean for previous in subsumed)
        )
        if (
            2 * marginal_toxic >= candidate.toxic
            and frequency_ratio(marginal_toxic, marginal_clean) >= _MIN_RATIO
        ):
            selected.append(candidate)
            hit_counts.update(doc_ids)
    return {
        row.term: math.log(frequency_ratio(row.toxic, row.clean)) for row in selected
    }


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit the intercept and slope by logistic regression, weakly L2-regularized towards their current values."""
    sqrt_density = F.sqrt(
        make_text_udf(lambda: LexiconMatcher(lexicon).density, "double")(F.col("text"))
    )
    bins = (
        examples.groupBy(F.round(sqrt_density, 2))
        .agg(F.count("*"), F.sum("label"))
        .collect()
    )
    bin_values, counts, toxic_counts = np.array(sorted(bins)).T
    features = np.column_stack([np.ones_like(bin_values), bin_values])
    prior = np.array([lexicon.intercept, lexicon.slope])
    reg_param = 0.25

    def loss(coef: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, features @ coef)
            - toxic_counts @ features @ coef
            + reg_param / 2 * np.square(coef - prior).sum()
        )

    coef = prior
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ coef))
        gradient = features.T @ (counts * probs - toxic_counts) + reg_param * (
            coef - prior
        )
        step = np.linalg.solve(
            features.T * (counts * probs * (1 - probs)) @ features
            + reg_param * np.eye(2),
            gradient,
        )
        coef = min((coef - step / 2**halvings for halvings in range(12)), key=loss)
    return replace(lexicon, intercept=float(coef[0]), slope=float(coef[1]))
