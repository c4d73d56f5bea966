"""Code point arrays and lookup tables for vectorized character classification and folding."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from wreckon.arrays import register_pickle_by_value

# All letters, digits and spaces are in the first four Unicode planes, and the table's last code point is unassigned.
_TABLE_SIZE = 0x34000


def to_code_points(text: str) -> np.ndarray:
    """Convert the text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_character_table(
    func: Callable[[str], int], dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Build a table for ``look_up`` by applying ``func`` to each character."""
    return np.fromiter(map(func, map(chr, range(_TABLE_SIZE))), dtype, _TABLE_SIZE)


def look_up(table: np.ndarray, text: str) -> np.ndarray:
    """Return the table entry for each character of the text."""
    return table.take(to_code_points(text), mode="clip")


register_pickle_by_value(__name__)
