"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Each block of 64 fingerprints is transposed into 64 bit planes, one word per bit position. A single
XOR compares one bit of a probe against the whole block, and bit-sliced counters track the
mismatches in each of the 64 lanes.
"""

from __future__ import annotations

import numpy as np

from wreckon.arrays import register_pickle_by_value

BITS = 64
PLANES_PER_CHECK = 8

_LOWER_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(BITS + 1)], np.uint64)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Return a matrix whose word ``[b, k]`` holds bit ``b`` of fingerprints ``64 k`` to ``64 k + 63``."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _get_probe_blocks(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probe indices, block indices and lane masks that cover all pairs ``i < j < ends[i]``."""
    starts = np.arange(1, len(ends) + 1)
    counts = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    probes = np.repeat(np.arange(len(ends)), counts)
    blocks = (
        starts[probes] // BITS
        + np.arange(len(probes))
        - (np.cumsum(counts) - counts)[probes]
    )
    start_lanes, end_lanes = (
        np.clip(bound[probes] - blocks * BITS, 0, BITS) for bound in (starts, ends)
    )
    return (
        probes,
        blocks,
        _LOWER_LANE_MASKS[end_lanes] & ~_LOWER_LANE_MASKS[start_lanes],
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the index pairs ``i < j < ends[i]`` within Hamming distance ``radius``, as a two-row array.

    Lane counters are initialized to overflow as soon as the distance exceeds the radius.
    A block is pruned once all its lanes have overflowed.
    """
    planes = to_bit_planes(fingerprints)
    probes, blocks, active_lanes = _get_probe_blocks(ends)
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counters = np.stack(
        [
            np.full_like(active_lanes, _LOWER_LANE_MASKS[BITS * (bias >> digit & 1)])
            for digit in range(width)
        ]
    )

    for start_bit in range(0, BITS, PLANES_PER_CHECK):
        values = fingerprints[probes]
        for bit in range(start_bit, start_bit + PLANES_PER_CHECK, 2):
            low_diff, high_diff = (
                planes[b, blocks] ^ -(values >> b & 1) for b in (bit, bit + 1)
            )
            # Add both planes with a carry-save adder, so only the carry propagates to the higher digits.
            partial_sum = low_diff ^ high_diff
            carry = low_diff & high_diff | counters[0] & partial_sum
            counters[0] ^= partial_sum
            for digit in range(1, width):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            active_lanes &= ~carry
        keep = np.flatnonzero(active_lanes)
        probes, blocks, active_lanes, counters = (
            probes[keep],
            blocks[keep],
            active_lanes[keep],
            counters[:, keep],
        )

    rows, lanes = np.nonzero(unpack_bits(active_lanes))
    return np.stack([probes[rows], blocks[rows] * BITS + lanes])


register_pickle_by_value(__name__)
