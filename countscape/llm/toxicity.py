"""Toxicity scores from a weighted lexicon, matched in one Aho-Corasick pass on normalized text."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame

from countscape.llm import corpus

THRESHOLD = 0.3
LONG_TEXT_WORDS = 1000

# Benign phrases that contain a word which is also used as an insult.
ALLOWLIST_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "garbage collection",
    "garbage collector",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash folder",
)

# Map Cyrillic, Greek and uncommon Latin homoglyphs to ASCII letters.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухіјѕԁһԛԝ", "abekmhopctyxijsdhqw", strict=True)),
    **dict(zip("αβεζηικμνορτυχ", "abeznikmvoptux", strict=True)),
    **dict(zip("ΗΝΥ", "hny", strict=True)),
    **dict(zip("ɑɡıİȷ", "agiij", strict=True)),
    **dict(zip("ᴀʙᴄᴅᴇꜰɢʜɪᴊᴋʟᴍɴᴏᴘʀꜱᴛᴜᴠᴡʏᴢ", "abcdefghijklmnoprstuvwyz", strict=True)),
}
# Combining underline and strikethrough marks.
_COMBINING_STROKES = range(0x0332, 0x0339)
# Map leetspeak digits and symbols to the letters they represent inside a word.
_SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")
_SUBSTITUTE = re.compile(r"[0-9@$!]")


class _CharFoldingTable(dict):
    """A translation table that lazily computes and caches each character's normalized form."""

    def __missing__(self, codepoint: int) -> str:
        character = chr(codepoint)
        category = unicodedata.category(character)
        if category == "Cf" or codepoint in _COMBINING_STROKES:
            folded = ""
        elif category[0] in "LMN" or character in "@$!":
            lowered = _HOMOGLYPHS.get(character, character).casefold()
            folded = _HOMOGLYPHS.get(lowered, lowered)
        else:
            folded = " "
        self[codepoint] = folded
        return folded


_CHAR_FOLDING_TABLE = _CharFoldingTable()


def normalize_words(text: str, is_known: Callable[[str], bool] = bool) -> list[str]:
    """Split text into words, normalizing case, homoglyphs, invisible characters and leetspeak.

    An ambiguous word resolves to the most likely candidate that satisfies `is_known`, if any does.
    """
    text = unicodedata.normalize("NFKC", text).translate(_CHAR_FOLDING_TABLE)
    if not _SUBSTITUTE.search(text):
        return text.split()
    words = (
        word if word.isalpha() else _decode_leetspeak(word, is_known)
        for word in text.split()
    )
    return " ".join(words).split()


def _decode_leetspeak(word: str, is_known: Callable[[str], bool]) -> str:
    """Decode a word's digits and symbols as letters, leaving numbers unchanged.

    By default, trailing symbols are punctuation, all others are letters, and 1 is i. Fallbacks
    treat trailing symbols as letters, a leading @ as a mention, ! as a word separator, or 1 as l.
    """
    word = word.strip("!")
    stripped = word.rstrip("@$!")
    if word.isalpha() or not any(map(str.isalpha, word)):
        return stripped
    spellings = dict.fromkeys(
        [stripped, word, stripped.lstrip("@"), stripped.replace("!", " ")]
    )
    variants = (
        spelling.replace("1", letter) for spelling in spellings for letter in "il"
    )
    candidates = [
        variant.translate(_SUBSTITUTIONS) for variant in dict.fromkeys(variants)
    ]
    return next(filter(is_known, candidates), candidates[0])


def length_factor(n_words: int) -> float:
    """Return the length normalization divisor. It is sublinear so length does not mask abuse."""
    return math.sqrt(1 + n_words / LONG_TEXT_WORDS)


class Lexicon:
    """Terms with non-negative weights, and allowlisted phrases inside which matches are ignored.

    A term is a word or phrase, matched on word boundaries. A term ending in `+` is a prefix: it
    matches words that start with it and have at least one more character.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Sequence[str] = ALLOWLIST_PHRASES,
    ):
        if not all(weight >= 0 for weight in weights.values()):
            raise ValueError("a term's weight must not be negative")
        self.weights = dict(weights)
        self._automaton = ahocorasick.Automaton()
        self._words = set()
        for spelling, term in [
            *zip(weights, weights),
            *((phrase, "") for phrase in exceptions),
        ]:
            if words := normalize_words(spelling):
                pattern = f" {' '.join(words)}{'' if spelling.endswith('+') else ' '}"
                self._automaton.add_word(pattern, (len(pattern), term))
                self._words.update(words)
        self._automaton.make_automaton()

    def fold(self, text: str) -> list[str]:
        """Apply `normalize_words`, preferring candidates that match a lexicon word or prefix."""

        def is_known(candidate: str) -> bool:
            return candidate in self._words or any(
                self._automaton.iter(f" {candidate} ")
            )

        return normalize_words(text, is_known) if self._words else normalize_words(text)

    def hits(self, words: list[str]) -> Counter[str]:
        """Count each term's matches in normalized words, excluding those in allowlisted phrases."""
        term_counts: Counter[str] = Counter()
        if not len(self._automaton):
            return term_counts
        text = f" {' '.join(words)} "
        allowlist_start = len(text)
        # Visit matches by descending end offset, so a phrase comes before the terms inside it.
        for end, (length, term) in sorted(self._automaton.iter(text), reverse=True):
            if not term:
                allowlist_start = min(allowlist_start, end - length)
            elif end - length < allowlist_start and (
                text[end] == " " or text[end + 1] != " "
            ):
                term_counts[term] += 1
        return term_counts

    def score(self, text: str) -> tuple[float, list[str]]:
        """Return a text's toxicity score, from 0 to 1, and its matched terms in sorted order."""
        words = self.fold(text)
        term_counts = self.hits(words)
        weighted_sum = sum(
            self.weights[term] * count for term, count in term_counts.items()
        )
        return 1 - math.exp(-weighted_sum / length_factor(len(words))), sorted(
            term_counts
        )


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return doc_id, the `score` of the full text and the matched `terms` for each input row.

    Null or empty text scores 0, as does text with no matches. No shuffle is needed, and
    duplicate rows and null ids are scored like any other.
    """
    scored = documents.select("doc_id", _toxicity_column(lexicon).alias("rating"))
    return scored.select("doc_id", "rating.*")


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the input rows, including duplicates, that `score_toxicity` scores below `threshold`."""
    return documents.filter(_toxicity_column(lexicon)["score"] < threshold)


def _toxicity_column(lexicon: Lexicon) -> Column:
    def score_batch(texts: list[bytes]) -> list[tuple[float, list[str]]]:
        return [lexicon.score(corpus.decoded(text)) for text in texts]

    return corpus.map_texts(
        score_batch, "struct<score double, terms array<string>>", corpus.to_utf8_bytes()
    )
