"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams, for n from 1 to 3. Each document is assigned the language
with the smallest out-of-place distance: the sum of absolute rank differences over the document's n-grams. An
n-gram missing from the language profile incurs a penalty equal to the profile size.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.columns import named, text_or_empty
from playtally.llm.tasks import Batches, CharacterTable, make_text_udf, slice_by_size

UNDETERMINED = "und"

# Each n-gram is packed into a single integer, using this many bits per code point.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_WINDOW_SIZE = 2**18


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, in descending order of frequency. A space marks a word boundary."""

    grams: Mapping[str, Sequence[str]]
    size: int


def fit_language_profiles(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    *,
    size: int = 1000,
    max_languages: int = 2000,
) -> LanguageProfiles:
    """Fit n-gram profiles on the full text of all labelled documents. Frequency ties rank the shorter n-gram first.

    Null and empty texts are ignored, and duplicate rows are counted each time. Profiles are sent to every task, so
    more than ``max_languages`` languages raises ``ValueError``: such a column is unlikely to hold language labels.
    """
    texts = docs.select(
        named(language_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    )
    partial_counts = texts.filter(F.col("lang").isNotNull()).mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, n long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")),
    )
    sorted_ngrams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    rows = (
        ranked.filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(sorted_ngrams)
        .limit(max_languages + 1)
        .collect()
    )
    if len(rows) > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values")
    return LanguageProfiles(
        {language: [_decode_ngram(code) for code in codes] for language, codes in rows},
        size,
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, defined as 1 - distance / maximum possible distance.

    Texts are not truncated. Ties go to the first language in code point order. The result is ``und`` with score 0
    if the text is null or has no letters, or if there are no profiles. All rows are preserved, including
    duplicates, and existing columns with the output names are overwritten.
    """
    prediction = make_text_udf(
        lambda: _NearestProfileClassifier(profiles), "lang string, score double"
    )(text_or_empty(text_column))
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


class _NearestProfileClassifier:
    """Scores a text against all language profiles at once, using a sorted index of their n-grams."""

    def __init__(self, profiles: LanguageProfiles):
        self._size = profiles.size
        self._names = sorted(profiles.grams)
        self._letters = CharacterTable(_normalize_character)
        entries = [
            (_encode_ngram(ngram), language_index, rank)
            for language_index, language in enumerate(self._names)
            for rank, ngram in enumerate(profiles.grams[language])
        ]
        self._grams, self._languages, self._ranks = (
            np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
        )

    def __call__(self, text: str) -> tuple[str, float]:
        if not self._names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(self._letters, text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]

        match_starts = np.searchsorted(self._grams, profile)
        match_counts = (
            np.searchsorted(self._grams, profile, side="right") - match_starts
        )
        doc_ranks = np.repeat(np.arange(len(profile)), match_counts)
        match_indices = (match_starts + match_counts - np.cumsum(match_counts))[
            doc_ranks
        ] + np.arange(len(doc_ranks))
        penalty_reductions = self._size - np.abs(self._ranks[match_indices] - doc_ranks)

        max_distance = self._size * len(profile)
        distances = max_distance - np.bincount(
            self._languages[match_indices], penalty_reductions, len(self._names)
        )
        return self._names[distances.argmin()], 1 - distances.min() / max_distance


def _count_ngrams_by_language(batches: Batches) -> Batches:
    char_table = CharacterTable(_normalize_character)
    for batch in batches:
        for batch_slice in slice_by_size(pc.binary_length(batch["text"])):
            texts_by_language = defaultdict(list)
            for row in batch[batch_slice].to_pylist():
                texts_by_language[row["lang"]].append(row["text"])
            for language, texts in texts_by_language.items():
                ngrams, counts = _count_ngrams(char_table, " ".join(texts))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _count_ngrams(
    char_table: CharacterTable, text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-grams of a text's space-padded words in ascending order, along with their counts."""
    code_points = char_table(f" {text} ")
    is_letter = code_points != _SPACE
    code_points = code_points[is_letter | np.append(True, is_letter[:-1])]

    ngrams = counts = None
    for start in range(0, len(code_points), _WINDOW_SIZE):
        window = code_points[start : start + _WINDOW_SIZE + 2].astype(np.int64)
        bigrams = window[:-1] << _CODE_POINT_BITS | window[1:]
        trigrams = (bigrams[:-1] << _CODE_POINT_BITS | window[2:])[
            window[1:-1] != _SPACE
        ]
        unigrams = window[:_WINDOW_SIZE]
        new_ngrams, new_counts = np.unique(
            np.hstack([unigrams[unigrams != _SPACE], bigrams[:_WINDOW_SIZE], trigrams]),
            return_counts=True,
        )
        if start:
            new_ngrams, inverse = np.unique(
                np.append(ngrams, new_ngrams), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts)).astype(
                np.int64
            )
        ngrams, counts = new_ngrams, new_counts
    return ngrams, counts


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(character) << _CODE_POINT_BITS * i
        for i, character in enumerate(reversed(ngram))
    )


def _decode_ngram(code: int) -> str:
    return (
        _decode_ngram(code >> _CODE_POINT_BITS) + chr(code % 2**_CODE_POINT_BITS)
        if code
        else ""
    )
