"""A size-bounded cache that computes values on demand."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from sys import getsizeof

from wreckon.arrays import register_pickle_by_value

MAX_KEY_BYTES = 160


class BoundedCache(dict):
    """Memoizes ``compute`` for small keys. Evicts the newest entries when full, since frequent keys appear early."""

    def __init__(self, compute: Callable, max_entries: int):
        self.compute = compute
        self.max_entries = max_entries

    def __missing__(self, key: Hashable):
        value = self.compute(key)
        if getsizeof(key) <= MAX_KEY_BYTES:
            if len(self) >= self.max_entries:
                for _ in range(self.max_entries // 4 + 1):
                    self.popitem()
            self[key] = value
        return value


register_pickle_by_value(__name__)
