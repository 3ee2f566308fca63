"""Weighted lexicon matching: normalize homoglyphs and leetspeak, then find all terms with Aho-Corasick."""

import math
import re
import unicodedata
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np

from playtally.llm.tasks import CharacterTable

STEM_WILDCARD = "*"

# Homoglyphs of each Latin letter. "1" can stand for either "i" or "l", so both letters normalize to "i".
_HOMOGLYPHS = {
    "a": "ɑαа",
    "b": "βв",
    "c": "ϲс",
    "d": "ԁ",
    "e": "εе",
    "g": "ɡ",
    "h": "Ηнһ",
    "i": "lıιіӏ",
    "j": "ј",
    "k": "κк",
    "m": "Μм",
    "n": "Νη",
    "o": "οо",
    "p": "ρр",
    "s": "ѕ",
    "t": "τт",
    "u": "υս",
    "v": "ν",
    "w": "ωԝ",
    "x": "χх",
    "y": "Υу",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")

_DROPPED, _SPACE = 0, ord(" ")
_COMBINING_DIACRITICS = range(0x300, 0x370)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, with an allowlist of benign phrases. A trailing ``*`` matches any suffix.

    A text's density is the total weight of its matches divided by the square root of its word count. The log-odds
    of toxicity are ``intercept + slope * sqrt(density)``.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    intercept: float = -4.0
    slope: float = 6.0


# Seed lexicon of common English abuse, used before fitting on labels. Terms that are rarely benign have higher weights.
ENGLISH_ABUSE = Lexicon(
    {
        "asshole*": 8.0,
        "bastard*": 6.0,
        "bitch*": 6.0,
        "dickhead*": 8.0,
        "dumbass*": 8.0,
        "fuck*": 6.0,
        "go to hell": 6.0,
        "i hate you": 6.0,
        "idiot*": 6.0,
        "imbecile*": 6.0,
        "kill yourself": 8.0,
        "moron*": 6.0,
        "piece of shit": 8.0,
        "scumbag*": 8.0,
        "shut up": 3.0,
        "stupid": 3.0,
    },
    ("bastard file", "bastard sword", "idiot proof", "shut up shop", "stupid question"),
)


class TermMatch(NamedTuple):
    """A term match in normalized text, spanning from the preceding space to the last matched character."""

    term: str
    start: int
    end: int


class TextNormalizer:
    """Normalizes text to lowercase words surrounded by single spaces, decoding homoglyphs and leetspeak.

    Accented letters are preserved because they distinguish words in most languages. Invisible characters and any
    combining diacritics left after NFKC normalization are removed.
    """

    def __init__(self) -> None:
        self._table = CharacterTable(_normalize_character)

    def __call__(self, text: str) -> str:
        code_points = self._table(
            f" {_LEETSPEAK_PATTERN.sub(_decode_leetspeak, unicodedata.normalize('NFKC', text))} "
        )
        code_points = code_points[code_points != _DROPPED]
        in_word = code_points != _SPACE
        return (
            code_points[in_word | np.append(True, in_word[:-1])]
            .tobytes()
            .decode("utf-32-le")
        )


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass over a text."""

    def __init__(self, lexicon: Lexicon):
        self.fold = TextNormalizer()
        self._weights = lexicon.weights
        self._automaton = ahocorasick.Automaton()
        # When entries normalize to the same pattern, exceptions take precedence, then the highest-weighted term.
        terms = [
            (term, term) for term in sorted(lexicon.weights, key=lexicon.weights.get)
        ]
        for phrase, term in terms + [(phrase, None) for phrase in lexicon.exceptions]:
            pattern = self.fold(phrase).removesuffix(
                " " if phrase.endswith(STEM_WILDCARD) else ""
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (term, len(pattern)))
        self._automaton.make_automaton()

    def hits(self, normalized_text: str) -> Iterator[TermMatch]:
        """Return the term matches in normalized text, excluding those fully covered by exceptions."""
        matches = []
        exception_mask = bytearray(len(normalized_text))
        for end, (term, length) in (
            self._automaton.iter(normalized_text) if len(self._automaton) else ()
        ):
            start = end + 1 - length
            if term is None:
                exception_mask[start:end] = b"\x01" * (length - 1)
            else:
                matches.append(TermMatch(term, start, end))
        return (
            match
            for match in matches
            if not all(exception_mask[match.start : match.end])
        )

    def density(self, text: str) -> float:
        """Return total match weight / sqrt(word count), counting only the highest weight at each start offset."""
        normalized_text = self.fold(text)
        max_weights: dict[int, float] = {}
        for term, start, _ in self.hits(normalized_text):
            max_weights[start] = max(self._weights[term], max_weights.get(start, 0.0))
        return (
            sum(max_weights.values()) / math.sqrt(normalized_text.count(" ") - 1)
            if max_weights
            else 0.0
        )


def _decode_leetspeak(match: re.Match[str]) -> str:
    """Decode digits and symbols that are part of a word, leaving adjacent numbers and punctuation undecoded."""
    symbols, (start, end) = match.group(), match.span()
    after_letter = match.string[start - 1 : start].isalpha()
    before_letter = match.string[end : end + 1].isalpha()
    if after_letter and before_letter:
        return symbols.translate(_LEETSPEAK_TABLE)
    affix = symbols.rstrip("!@") if after_letter else symbols.lstrip("!@")
    if (after_letter or before_letter) and 0 < len(affix) <= 2:
        return affix.translate(_LEETSPEAK_TABLE)
    return f" {symbols} "


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or ord(character) in _COMBINING_DIACRITICS:
        return _DROPPED
    if category[0] not in "LMN":
        return _SPACE
    lower = character.lower()[0]
    return ord(
        _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(lower, lower)
    )
