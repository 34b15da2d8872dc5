"""A weighted lexicon and an Aho-Corasick matcher that runs on normalised, de-obfuscated text."""

import re
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick

# Cyrillic and Greek homoglyphs of Latin letters, plus leetspeak digits and symbols.
_HOMOGLYPHS = {
    "a": "АаΑα4@",
    "b": "ВвΒβ8",
    "c": "Ссϲ",
    "d": "ԁ",
    "e": "ЕеΕε3",
    "g": "ɡ9",
    "h": "НнһΗ",
    "i": "ІіΙιı1!",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟοø0",
    "p": "РрΡρ",
    "s": "Ѕѕ5$",
    "t": "ТтΤτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Symbols used as punctuation rather than leetspeak: "!" outside a word, and long runs of "@" or "$".
_PUNCTUATION = re.compile(r"!(?!\w)|!(?<!\w!)|[@$]{3,}")
# Smoothing added to every word count, so that a single term cannot inflate the score of a very short text.
_DAMPING_WORDS = 20


@dataclass(frozen=True)
class Lexicon:
    """Term ``weights`` and ``exceptions``, an allowlist of phrases inside which term matches are ignored.

    A term is a word or phrase and matches whole words; a trailing "*" matches any suffix. A text is toxic
    when its total weight per word is at least ``threshold``.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.005

    def __post_init__(self) -> None:
        if not self.threshold > 0 or not all(
            weight >= 0 for weight in self.weights.values()
        ):
            raise ValueError(
                "the threshold must be positive, and no weight may be negative"
            )


class MatchResult(NamedTuple):
    """A text's total match weight per word, and the distinct terms that contribute to it."""

    density: float
    terms: list[str]


class TextNormaliser(dict):
    """Normalises text to lowercase words. Acts as a translation table that caches each character on first use."""

    def __missing__(self, codepoint: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(codepoint))
        visible = (
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        self[codepoint] = "".join(
            _HOMOGLYPH_TO_LATIN.get(char)
            or (char.casefold() if char.isalnum() else " ")
            for char in visible
        )
        return self[codepoint]

    def words(self, text: str) -> list[str]:
        """Return casefolded words, with accents and invisible characters removed and homoglyphs mapped to Latin."""
        if "!" in text or "@" in text or "$" in text:
            text = _PUNCTUATION.sub(" ", text)
        return text.translate(self).split()


class LexiconMatcher:
    """Matches all terms and exceptions of a lexicon in a single pass, using one automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._folder = TextNormaliser()
        self._automaton = ahocorasick.Automaton()
        entries = sorted(lexicon.weights.items(), key=lambda entry: entry[::-1])
        for term, weight in [
            *entries,
            *((phrase, 0.0) for phrase in lexicon.exceptions),
        ]:
            if normalised := " ".join(self._folder.words(term)):
                # The digit 1 is normalised to "i", but can also stand for "l".
                for variant in (normalised, normalised.replace("l", "i")):
                    suffix = "" if term.endswith("*") else " "
                    self._automaton.add_word(
                        f" {variant}{suffix}",
                        (len(variant) + len(suffix), term, weight),
                    )
        self._automaton.make_automaton()

    def scan(self, text: str) -> MatchResult:
        """Score the text, ignoring matches contained in a longer match, which may be a zero-weight exception."""
        words = self._folder.words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        total, terms, max_end = 0.0, set(), -1
        for _, neg_end, term, weight in sorted(
            (end - length, -end, *entry) for end, (length, *entry) in matches
        ):
            if -neg_end > max_end and weight:
                total += weight
                terms.add(term)
            max_end = max(max_end, -neg_end)
        return MatchResult(total / (len(words) + _DAMPING_WORDS), sorted(terms))
