"""Texts as templates: case-folded words, with numbers, names and units replaced by typed placeholders."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from shelfrank.llm.kernels.buffers import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    span_hashes,
    window_hashes,
)
from shelfrank.llm.names import GIVEN_NAMES

WORD, NUMBER, NAME, UNIT, _SHORT_UNIT, _FUNCTION_WORD = range(6)
_SEPARATOR, _LETTER, _DIGIT, _SIGN, _IDEOGRAPH = range(5)

# Spelled-out numbers.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million "
    "billion dozen"
).split()
# Units of length, mass, volume, time, currency, etc. Plurals formed by adding "s" also match.
UNITS = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile "
    "milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre pint quart gallon "
    "second minute hour day week month year cent dollar euro peso rupee yen degree percent acre hectare watt volt"
).split()
# Abbreviations that are treated as units only when they follow a number.
UNIT_ABBREVIATIONS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l gal s sec min h hr hrs mph kph usd eur gbp".split()


class Tokens(NamedTuple):
    """The kind and two hashes of each token (word or slot) in a batch of texts, with per-text offsets.

    `spellings` hashes all parts of a token. `values` is the same, except that names are hashed by their last word only.
    """

    kinds: np.ndarray
    values: np.ndarray
    spellings: np.ndarray
    offsets: np.ndarray

    def windows(self, length: int, as_templates: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window of `length` tokens within a single text.

        A window containing only slots is uninformative as a template, so it is always hashed by its spelling.
        """
        is_word = self.kinds == WORD
        text_indices = offsets_to_parent_indices(self.offsets)
        hashes = window_hashes(self.spellings, length)
        if as_templates:
            cumulative_words = lengths_to_offsets(is_word)
            has_word = cumulative_words[length:] > cumulative_words[: len(hashes)]
            hashes = np.where(
                has_word,
                window_hashes(np.where(is_word, self.values, self.kinds), length),
                hashes,
            )
        starts = np.flatnonzero(
            text_indices[: len(hashes)] == text_indices[length - 1 :]
        )
        return starts, hashes[starts]


class Canonicaliser:
    """Tokenizes texts into words, digit runs, currency signs and single ideographs, and identifies the slots.

    A name is a known given name, or a capitalized word that is not in `function_words`. Adjacent slots of the
    same kind, as in `1,250.50` or `Mary Ann`, are merged into one.
    """

    def __init__(self, function_words: Iterable[str]):
        characters = [chr(code) for code in range(1 << 16)]
        self._classes = np.array(
            [_classify_character(character) for character in characters], np.uint8
        )
        self._folded = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint16
        )
        lexicons = (
            (_FUNCTION_WORD, [word for word in function_words if word.isalpha()]),
            (_SHORT_UNIT, UNIT_ABBREVIATIONS),
            (UNIT, UNITS + [f"{unit}s" for unit in UNITS]),
            (NUMBER, NUMBER_WORDS),
            (NAME, [name for names in GIVEN_NAMES.values() for name in names]),
        )
        kind_by_word = {word: kind for kind, words in lexicons for word in words}
        offsets = lengths_to_offsets([len(word) for word in kind_by_word])
        hashes = self._hashes(
            np.frombuffer("".join(kind_by_word).encode("utf-16-le"), "<u2"),
            offsets[:-1],
            offsets[1:],
        )
        order = np.argsort(hashes)
        self._listed_hashes = hashes[order]
        self._listed_kinds = np.array(list(kind_by_word.values()), np.uint8)[order]

    def tokens(self, texts: Iterable[bytes | None]) -> Tokens:
        """Tokenize UTF-8 texts. Nulls produce no tokens."""
        encoded = [
            f"{(text or b'').decode(errors='replace')}  ".encode("utf-16-le")
            for text in texts
        ]
        code_units = np.frombuffer(b"".join(encoded), "<u2")
        char_classes = self._classes.take(code_units)
        boundaries = np.flatnonzero(
            (char_classes != np.roll(char_classes, 1)) | (char_classes >= _SIGN)
        )
        token_indices = np.flatnonzero(char_classes[boundaries] != _SEPARATOR)
        starts = boundaries[token_indices]
        ends = boundaries[token_indices + 1]
        hashes = self._hashes(code_units, starts, ends)
        kinds = self._kinds(code_units, starts, ends, hashes)

        is_continuation = np.zeros(len(kinds), bool)
        is_continuation[1:] = (
            (kinds[1:] == kinds[:-1])
            & (kinds[1:] != WORD)
            & (starts[1:] - ends[:-1] <= 1)
        )
        last_indices = np.flatnonzero(~np.roll(is_continuation, -1))
        spelling_hashes = np.diff(np.cumsum(hashes)[last_indices], prepend=np.uint64(0))
        hashes = np.where(
            kinds[last_indices] == NAME, hashes[last_indices], spelling_hashes
        )
        offsets = np.searchsorted(
            starts[last_indices], lengths_to_offsets(list(map(len, encoded))) // 2
        )
        return Tokens(kinds[last_indices], hashes, spelling_hashes, offsets)

    def _hashes(
        self, code_units: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return span_hashes(
            self._folded.take(code_units).view(np.uint8), 2 * starts, 2 * ends
        )

    def _kinds(
        self,
        code_units: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        lexicon_indices = np.searchsorted(self._listed_hashes[:-1], hashes)
        kinds = self._listed_kinds[lexicon_indices] * (
            self._listed_hashes[lexicon_indices] == hashes
        )
        first_char = code_units[starts]
        second_char = code_units[starts + 1]
        is_capitalized = (
            (self._folded[first_char] != first_char)
            & (self._folded[second_char] == second_char)
            & (ends - starts > 1)
        )
        kinds[is_capitalized & (kinds == WORD)] = NAME
        kinds[self._classes[first_char] == _DIGIT] = NUMBER
        kinds[
            (self._classes[first_char] == _SIGN)
            | ((kinds == _SHORT_UNIT) & _follows_number(kinds, starts, ends))
        ] = UNIT
        kinds[kinds > UNIT] = WORD
        return kinds


def _follows_number(
    kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    mask = np.zeros(len(kinds), bool)
    mask[1:] = (kinds[:-1] == NUMBER) & (starts[1:] - ends[:-1] <= 1)
    return mask


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    if category == "Sc" or character in "%°":
        return _SIGN
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SEPARATOR)
