"""Document-level statistics for text quality filtering in any language with whitespace-delimited words."""

from __future__ import annotations

import operator
import unicodedata
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, SparkSession

from wreckon.arrays import register_pickle_by_value
from wreckon.llm.characters import build_character_table, look_up
from wreckon.llm.tasks import broadcast_model, map_text, pieces

SHORT_WORD_LENGTH = 3

# Punctuation found in ordinary prose; any other punctuation mark counts as a symbol.
_SENTENCE_TERMINATORS = (".", "!", "?", "…", "。", '"', "”")
_PUNCTUATION = frozenset(".,;:?'\"()-–—‘’“”«»¿¡、。，")


class _CharType(IntEnum):
    BLANK = 0
    LOWER = 1
    UPPER = 2
    DIGIT = 3
    PUNCTUATION = 4
    SYMBOL = 5


class Statistics(NamedTuple):
    """Quality metrics for one text.

    Shares are fractions of the non-whitespace characters, letters, words or non-empty lines, and are 0
    when the denominator is 0.
    """

    words: float
    mean_word_length: float
    words_per_line: float
    letter_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    upper_case_letter_share: float
    short_word_share: float
    letterless_word_share: float
    distinct_word_share: float
    commonest_word_share: float
    doubled_word_share: float
    word_variety: float
    repeated_line_share: float
    repeated_line_text_share: float
    unfinished_line_share: float


def _classify_char(character: str) -> _CharType:
    category = unicodedata.category(character)[0]
    if character.isspace():
        return _CharType.BLANK
    if category in "LM":
        return _CharType.UPPER if character.isupper() else _CharType.LOWER
    if category == "N":
        return _CharType.DIGIT
    return _CharType.PUNCTUATION if character in _PUNCTUATION else _CharType.SYMBOL


def measure(text: str, char_type_table: np.ndarray) -> Statistics:
    """Compute the statistics for one text.

    ``word_variety`` is the log type-token ratio, which is largely insensitive to text length.
    """
    char_counts = np.zeros(len(_CharType), np.int64)
    word_counts = Counter()
    num_short = 0
    num_with_letters = 0
    num_doubled = 0
    previous_tail = [""]
    for chunk in pieces(text):
        char_types = look_up(char_type_table, f" {chunk} ")
        char_counts += np.bincount(char_types, minlength=len(_CharType))
        word_boundaries = np.flatnonzero(np.diff(char_types == _CharType.BLANK))
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        has_letter = np.logical_or.reduceat(
            (char_types == _CharType.LOWER) | (char_types == _CharType.UPPER), starts
        )
        num_short += np.count_nonzero(has_letter & (ends - starts <= SHORT_WORD_LENGTH))
        num_with_letters += np.count_nonzero(has_letter)
        tokens = chunk.split()
        word_counts.update(tokens)
        num_doubled += sum(map(operator.eq, tokens, previous_tail + tokens))
        previous_tail = tokens[-1:] or previous_tail

    _, lower, upper, digits, punctuation, symbols = char_counts.tolist()
    non_whitespace = lower + upper + digits + punctuation + symbols
    num_words = word_counts.total()
    if not num_words:
        return Statistics(*[0.0] * len(Statistics._fields))
    line_counts = Counter(filter(None, map(str.strip, text.splitlines())))
    return Statistics(
        words=float(num_words),
        mean_word_length=non_whitespace / num_words,
        words_per_line=num_words / line_counts.total(),
        letter_share=(lower + upper) / non_whitespace,
        digit_share=digits / non_whitespace,
        punctuation_share=punctuation / non_whitespace,
        symbol_share=symbols / non_whitespace,
        upper_case_letter_share=upper / max(lower + upper, 1),
        short_word_share=num_short / num_words,
        letterless_word_share=1 - num_with_letters / num_words,
        distinct_word_share=len(word_counts) / num_words,
        commonest_word_share=max(word_counts.values()) / num_words,
        doubled_word_share=num_doubled / num_words,
        word_variety=np.log1p(len(word_counts)) / np.log1p(num_words),
        repeated_line_share=1 - len(line_counts) / line_counts.total(),
        repeated_line_text_share=sum(
            len(line) * (count - 1) for line, count in line_counts.items()
        )
        / len(text),
        unfinished_line_share=sum(
            n
            for line, n in line_counts.items()
            if not line.endswith(_SENTENCE_TERMINATORS)
        )
        / line_counts.total(),
    )


def text_statistics(spark: SparkSession, text: Column) -> Column:
    """Return a struct column of ``Statistics`` for each text. All fields are 0 for null or blank text."""
    char_type_table = broadcast_model(
        spark, build_character_table(_classify_char, np.uint8)
    )
    fields = ", ".join(f"{name}: double" for name in Statistics._fields)
    return map_text(
        text, lambda value: measure(value, char_type_table.value), f"struct<{fields}>"
    )


register_pickle_by_value(__name__)
