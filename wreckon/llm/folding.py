"""Normalize obfuscated text for word list matching by folding case, homoglyphs and leetspeak."""

from __future__ import annotations

import re
import unicodedata

import numpy as np

from wreckon.arrays import register_pickle_by_value
from wreckon.llm.characters import build_character_table, look_up
from wreckon.llm.tasks import pieces

# Maps each Latin letter to its Cyrillic, Greek and other homoglyphs.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏł",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Maps leetspeak digits and symbols to the letters they represent.
LEET_SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")

_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_LEET_PATTERN = re.compile(r"[0-9@$!](?:(?<=[0-9])[0-9]*|(?<=@)@*|(?<=\$)\$*|!*)")
_SPACE, _NOTHING = ord(" "), 0


def _fold_strict(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return _NOTHING
    return (
        ord(_HOMOGLYPH_TO_LATIN.get(character) or character.lower()[0])
        if category[0] in "LMN"
        else _SPACE
    )


def _fold_loose(character: str) -> int:
    base, *marks = unicodedata.normalize("NFD", character)
    unaccented = (
        _HOMOGLYPH_TO_LATIN.get(base, base)
        if all(map(unicodedata.combining, marks))
        else character
    )
    return ord("i" if unaccented == "l" else unaccented)


def _decode_leet(match: re.Match) -> str:
    """Decode runs of up to two symbols or three digits adjacent to a letter; decode "!" only inside a word."""
    run, text = match[0], match.string
    neighbor_is_alpha = (
        text[match.start() - 1 : match.start()].isalpha(),
        text[match.end() : match.end() + 1].isalpha(),
    )
    is_leet = len(run) <= 2 + run.isdigit() and (
        all(neighbor_is_alpha) if "!" in run else any(neighbor_is_alpha)
    )
    return run.translate(LEET_SUBSTITUTIONS) if is_leet else run


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


class FoldingTables:
    """Lookup tables for strict and loose character folding."""

    def __init__(self):
        self.plain_table = build_character_table(_fold_strict, "<u4")
        self.outline_table = build_character_table(_fold_loose, "<u4")

    def fold(self, text: str) -> str:
        """Lowercase and deobfuscate the text, leaving a single space before and after each word."""
        folded = [" "]
        for chunk in pieces(text):
            code_points = look_up(
                self.plain_table,
                _LEET_PATTERN.sub(
                    _decode_leet, unicodedata.normalize("NFKC", f" {chunk} ")
                ),
            )
            code_points = code_points[code_points != _NOTHING]
            in_word = code_points != _SPACE
            folded.append(
                _decode_code_points(code_points[1:][in_word[1:] | in_word[:-1]])
            )
        return "".join(folded)

    def outline(self, folded: str) -> str:
        """Strip accents from folded text and map "l" to "i", since "1" can mean either. Length is preserved."""
        return _decode_code_points(look_up(self.outline_table, folded))


register_pickle_by_value(__name__)
