"""Language-independent text quality features that measure composition and repetition."""

import operator
import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from playtally.llm.columns import text_or_empty
from playtally.llm.tasks import CharacterTable, make_text_udf

_CHARACTER_CLASSES = _LOWER, _UPPER, _DIGIT, _STOP, _SYMBOL, _SPACE = range(6)

# Punctuation that ends clauses and sentences in prose.
_PUNCTUATION_CHARACTERS = ".,;:?。、，"


class Statistics(NamedTuple):
    """Statistics for a single text. Ratios with a zero denominator are 0."""

    words: float
    word_length: float
    words_per_line: float
    letter_share: float
    upper_share: float
    digit_share: float
    symbol_share: float
    stops_per_word: float
    distinct_word_share: float
    top_word_share: float
    short_word_share: float
    echoed_word_share: float
    repeated_line_share: float


def text_statistics(text_column: str) -> Column:
    """Return a struct column of ``Statistics`` computed over the full text. Null text is treated as empty."""
    result_type = ", ".join(f"{name} double" for name in Statistics._fields)
    return make_text_udf(_StatisticsCalculator, result_type)(text_or_empty(text_column))


class _StatisticsCalculator:
    def __init__(self) -> None:
        self._kinds = CharacterTable(_classify_character)

    def __call__(self, text: str) -> Statistics:
        char_classes = self._kinds(f" {text} ")
        lower, upper, digits, punctuation, symbols, _ = np.bincount(
            char_classes, minlength=len(_CHARACTER_CLASSES)
        ).tolist()
        non_whitespace = lower + upper + digits + punctuation + symbols
        word_lengths = np.diff(np.flatnonzero(char_classes == _SPACE)) - 1
        words = text.split()
        word_counts = Counter(words)
        lines = list(filter(None, map(str.strip, text.splitlines())))
        line_characters = sum(map(len, lines))
        return Statistics(
            words=len(words),
            word_length=_safe_ratio(non_whitespace, len(words)),
            words_per_line=_safe_ratio(len(words), len(lines)),
            letter_share=_safe_ratio(lower + upper, non_whitespace),
            upper_share=_safe_ratio(upper, lower + upper),
            digit_share=_safe_ratio(digits, non_whitespace),
            symbol_share=_safe_ratio(symbols, non_whitespace),
            stops_per_word=_safe_ratio(punctuation, len(words)),
            distinct_word_share=_safe_ratio(len(word_counts), len(words)),
            top_word_share=_safe_ratio(
                max(word_counts.values(), default=0), len(words)
            ),
            short_word_share=_safe_ratio(
                np.count_nonzero((word_lengths > 0) & (word_lengths <= 3)), len(words)
            ),
            echoed_word_share=_safe_ratio(
                sum(map(operator.eq, words, words[1:])), len(words)
            ),
            repeated_line_share=_safe_ratio(
                line_characters - sum(map(len, set(lines))), line_characters
            ),
        )


def _safe_ratio(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _STOP if character in _PUNCTUATION_CHARACTERS else _SYMBOL
