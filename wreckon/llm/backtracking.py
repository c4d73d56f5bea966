"""Backtracking byte-pair encoding of a single word (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding if and only if every adjacent pair is *compatible*: encoding
their concatenated text returns the same two tokens. Each word has exactly one such sequence. It is
found left to right, longest match first, without replaying the merges. The search never backtracks
from the same position twice, so it runs in linear time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import ahocorasick

from wreckon.arrays import register_pickle_by_value
from wreckon.llm.memo import BoundedCache

MAX_CACHED_PAIRS = 200_000

# Shift a word's last character into a private-use plane so it is treated as a distinct symbol.
_WORD_END_SHIFT = 0xF0000
_NO_TOKEN = -1


def _mark_word_end(char: str) -> str:
    return chr(ord(char) + _WORD_END_SHIFT)


class BacktrackingEncoder:
    """BPE word encoder for a byte-level vocabulary, with ``merges`` in training order.

    Token pairs are keyed as ``left * size + right``.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end_suffix: str = "",
    ):
        self.marks_word_end = bool(word_end_suffix)
        self.size = max(vocabulary.values()) + 1
        self.merge_ranks: dict[int, int] = {}
        self.compatibility = BoundedCache(self._are_compatible, MAX_CACHED_PAIRS)
        self.ranks, self.lefts, self.rights = (
            [_NO_TOKEN] * self.size for _ in range(3)
        )

        token_texts = {
            token: char for char, token in vocabulary.items() if len(char) == 1
        }
        if word_end_suffix:
            token_texts |= {
                vocabulary[char + word_end_suffix]: _mark_word_end(char)
                for char in token_texts.values()
            }
        for rank, (first, second) in enumerate(merges):
            left = vocabulary[first]
            right = vocabulary[second]
            merged = vocabulary[first + second]
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
                self.ranks[merged], self.lefts[merged], self.rights[merged] = (
                    rank,
                    left,
                    right,
                )
                self.merge_ranks[left * self.size + right] = rank

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.lengths, self.next_shorter = [0] * self.size, [_NO_TOKEN] * self.size
        for token, text in token_texts.items():
            self.automaton.add_word(text, token)
            self.lengths[token] = len(text)
        for token, text in token_texts.items():
            prefixes = (
                self.automaton.get(text[:end], _NO_TOKEN)
                for end in range(len(text) - 1, 0, -1)
            )
            self.next_shorter[token] = next(
                (prefix for prefix in prefixes if prefix != _NO_TOKEN), _NO_TOKEN
            )
        self.automaton.make_automaton()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, by undoing merges in reverse order."""
        rank_limit = float("inf")
        while self.merge_ranks.get(left * self.size + right, rank_limit) >= rank_limit:
            if self.ranks[left] > self.ranks[right]:
                rank_limit = self.ranks[left]
                left = self.rights[left]
            elif self.ranks[right] != _NO_TOKEN:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = self.ranks[right] + 1
                right = self.lefts[right]
            else:
                return True
        return False

    def _are_compatible(self, pair_key: int) -> bool:
        return self._stay_apart(*divmod(pair_key, self.size))

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word, which must be non-empty and use the vocabulary's alphabet."""
        if self.marks_word_end:
            word = word[:-1] + _mark_word_end(word[-1])
        lengths = self.lengths
        next_shorter = self.next_shorter
        compatibility = self.compatibility
        size = self.size
        candidates = [_NO_TOKEN] * len(word)
        for end_index, token in self.automaton.iter(word):
            candidates[end_index + 1 - lengths[token]] = token

        # ``candidates`` holds the longest untried token at each position; ``_NO_TOKEN`` triggers backtracking.
        tokens, position = [], 0
        while position < len(word):
            token = candidates[position]
            if token == _NO_TOKEN:
                position -= lengths[tokens.pop()]
                continue
            candidates[position] = next_shorter[token]
            if not tokens or compatibility[tokens[-1] * size + token]:
                tokens.append(token)
                position += lengths[token]
        return tokens


register_pickle_by_value(__name__)
