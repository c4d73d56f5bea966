"""A weighted lexicon with allowlisted phrases, matched in a single pass using Aho-Corasick."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import ahocorasick

from wreckon.arrays import register_pickle_by_value
from wreckon.llm.folding import FoldingTables


class Term(NamedTuple):
    """A weighted word or phrase, matched as a word prefix if ``stem`` is set.

    A ``strict`` term is accent-sensitive and distinguishes "l" from "i". This is useful for learned
    terms, where that may be the only difference from a harmless word.
    """

    text: str
    weight: float
    stem: bool = False
    strict: bool = False


# Common English insults and abusive phrases. Terms that also have a harmless meaning get lower weights.
INSULTS = (
    *(
        Term(word, 1.0, stem=True)
        for word in ("asshole", "bitch", "dumbass", "fuck", "idiot", "imbecil", "moron")
    ),
    *(
        Term(word, 1.0)
        for word in (
            "bastard",
            "cretin",
            "kill yourself",
            "piece of shit",
            "scum",
            "scumbag",
        )
    ),
    *(
        Term(word, 0.7)
        for word in ("dumb", "hate you", "jerk", "loser", "losers", "shut up", "stupid")
    ),
    *(
        Term(word, 0.4)
        for word in (
            "clown",
            "disgusting",
            "garbage",
            "pathetic",
            "trash",
            "ugly",
            "worthless",
        )
    ),
)

# Phrases in which those words are harmless.
ALLOWLIST_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "ugly duckling",
)


class Matcher:
    """Matches the normalized forms of all terms and allowlisted phrases with a single automaton."""

    def __init__(
        self,
        folding: FoldingTables,
        terms: Iterable[Term],
        allowlist: Iterable[str] = (),
    ):
        self.folding = folding
        entries = defaultdict(list)
        for text, term in [
            *((term.text, term) for term in terms),
            *((phrase, None) for phrase in allowlist),
        ]:
            pattern = folding.fold(text)
            if not pattern.isspace():
                pattern = pattern.rstrip() if term and term.stem else pattern
                entries[folding.outline(pattern)].append((pattern, term))
        self.entries = list(entries.values())
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, match_key in enumerate(entries):
            self.automaton.add_word(match_key, index)
        self.automaton.make_automaton()

    def scan(self, text: str) -> tuple[list[Term], int]:
        """Return the highest-weight term starting at each word outside allowlisted phrases, and the word count."""
        folded = self.folding.fold(text)
        matches, allowed_offsets = {}, set()
        for end, index in (
            self.automaton.iter(self.folding.outline(folded)) if self.entries else ()
        ):
            for pattern, term in self.entries[index]:
                start = end + 1 - len(pattern)
                if term is None:
                    allowed_offsets.update(range(start, end))
                elif not term.strict or folded.startswith(pattern, start):
                    if start not in matches or term.weight > matches[start].weight:
                        matches[start] = term
        return [
            term for start, term in matches.items() if start not in allowed_offsets
        ], folded.count(" ") - 1


register_pickle_by_value(__name__)
