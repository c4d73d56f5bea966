"""A keyed permutation of mixed-radix numbers, as a Spark column expression.

This is an alternating Feistel network with symbol-wise addition (Bellare, Rogaway and Spies, 2010).
Each round shifts every other symbol by a keyed hash of the remaining ones, modulo its radix, so
the round is invertible and every symbol stays in range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_ROUNDS = 10


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once, which Spark does not guarantee inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def permute(
    symbols: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Map an array with ``0 <= symbols[i] < radices[i]`` one-to-one to another such array.

    ``key`` and ``tweak`` select the permutation; ``inverse`` applies its inverse.
    """
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != round_index % 2)
        message = F.concat_ws(
            ":",
            key_digest,
            tweak,
            round_index,
            F.size(state),
            fixed_half.cast("array<string>"),
        )

        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws(":", seed, index), 256), 1, 15), 16, 10
            ).cast("bigint")
            shifted = F.pmod(
                symbol - shift if inverse else symbol + shift, radices[index]
            ).cast("int")
            return F.when(index % 2 == round_index % 2, shifted).otherwise(symbol)

        return evaluate_once(
            F.sha2(message, 256),
            lambda seed: F.transform(state, lambda s, i: shift_symbol(seed, s, i)),
        )

    rounds = F.sequence(F.lit(0), F.lit(NUM_ROUNDS - 1))
    return F.aggregate(
        F.reverse(rounds) if inverse else rounds,
        symbols.cast("array<int>"),
        apply_round,
    )
