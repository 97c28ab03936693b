"""Normalization of obfuscated spellings, such as leetspeak (``1d10t``) or Cyrillic homoglyphs."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from cellcohort.llm.ragged import lengths_to_bounds

# Maps lowercase Cyrillic, Greek and Latin homoglyphs to the ASCII letters they resemble. A 1 may
# stand for i or l, so both normalize to the same letter.
HOMOGLYPHS = {
    "а": "a",
    "в": "b",
    "е": "e",
    "к": "k",
    "м": "m",
    "н": "h",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "һ": "h",
    "ӏ": "i",
    "ԁ": "d",
    "ԝ": "w",
    "α": "a",
    "β": "b",
    "ε": "e",
    "η": "n",
    "ι": "i",
    "κ": "k",
    "ν": "v",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "u",
    "χ": "x",
    "ω": "w",
    "l": "i",
    "ø": "o",
    "ı": "i",
    "ł": "i",
    "ɑ": "a",
    "ɡ": "g",
}
# Maps leetspeak digits and symbols to the letters they represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_SPACE, _DROPPED = ord(" "), 0
# The first two Unicode planes contain every styled Latin letter. Higher code points are unchanged.
_LOOKUP_TABLE_SIZE = 0x20000


class TextNormalizer:
    """Normalizes texts to plain lowercase words, with one space before and after each word."""

    def __init__(self):
        self._plain = np.fromiter(
            map(_normalize_code_point, range(_LOOKUP_TABLE_SIZE)), np.uint32
        )
        self._meant = np.zeros(128, np.uint8)
        self._meant[[*map(ord, LEET_SUBSTITUTIONS)]] = [
            *map(ord, LEET_SUBSTITUTIONS.values())
        ]

    def __call__(self, texts: Sequence[str | None]) -> list[str]:
        padded = [f" {text or ''} " for text in texts]
        raw = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        codes = np.where(
            raw < _LOOKUP_TABLE_SIZE, self._plain.take(raw, mode="clip"), raw
        )
        bounds = lengths_to_bounds(np.array([*map(len, padded)], np.int64))
        codes, bounds = _drop_masked_codes(codes == _DROPPED, codes, bounds)
        self._substitute(codes)
        is_repeated_space = (codes == _SPACE) & (np.roll(codes, 1) == _SPACE)
        is_repeated_space[bounds[:-1]] = False
        codes, bounds = _drop_masked_codes(is_repeated_space, codes, bounds)
        normalized = codes.tobytes().decode("utf-32-le")
        return [normalized[start:stop] for start, stop in zip(bounds[:-1], bounds[1:])]

    def _substitute(self, codes: np.ndarray) -> None:
        """Decode leetspeak in place: digits next to a letter, @ and $ before one, ! between two.

        Other digits are left unchanged, and other symbols are replaced with spaces.
        """
        positions = np.flatnonzero(self._meant.take(codes, mode="clip"))
        is_run_start = np.diff(positions, prepend=-2) > 1
        run_ids = is_run_start.cumsum() - 1
        after_letter = (codes[positions[is_run_start] - 1] >= ord("a"))[run_ids]
        before_letter = (codes[positions[np.roll(is_run_start, -1)] + 1] >= ord("a"))[
            run_ids
        ]
        matched = codes[positions]
        is_digit = (matched >= ord("0")) & (matched <= ord("9"))
        is_letter = np.select(
            [is_digit, matched == ord("!")],
            [after_letter | before_letter, after_letter & before_letter],
            before_letter,
        )
        codes[positions] = np.select(
            [is_letter, is_digit], [self._meant[matched], matched], _SPACE
        )


def _normalize_code_point(code: int) -> int:
    """Normalize a code point, dropping accents and invisible characters.

    Punctuation and symbols map to a space unless they are leetspeak substitutes.
    """
    character = chr(code)
    if unicodedata.category(character) == "Cf" or 0x300 <= code < 0x370:
        return _DROPPED
    base = unicodedata.normalize("NFKD", character)[0].lower()[0]
    if base in LEET_SUBSTITUTIONS:
        return ord(base)
    if unicodedata.category(character)[0] not in "LMN":
        return _SPACE
    base = HOMOGLYPHS.get(base, base)
    return ord(base if base.isascii() and base.isalnum() else character.lower()[0])


def _drop_masked_codes(
    mask: np.ndarray, codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    return codes[~mask], bounds - np.searchsorted(np.flatnonzero(mask), bounds)
