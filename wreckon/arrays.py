"""Moving columns between Arrow and NumPy inside tasks."""

from __future__ import annotations

import gc
import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Enough rows to outweigh the cost of a NumPy call, and few enough to stay in the processor's cache.
BATCH_ROWS = 20_000

Batches = Iterable[pa.RecordBatch]


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's code along with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def freeze_worker_gc() -> None:
    """Exempt what a Python worker has imported from the garbage collection that follows each task.

    That collection takes longer than a short task does, and an iterative fit runs thousands of them.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def to_column_matrix(
    data: pa.RecordBatch | pa.Table, names: Sequence[str]
) -> np.ndarray:
    """Non-null numeric columns as a matrix with one contiguous row per column."""
    return np.stack([np.asarray(data.column(name)) for name in names])


def with_arrays(
    data: pa.RecordBatch | pa.Table, keep: Sequence[str], arrays: dict[str, np.ndarray]
):
    """The ``keep`` columns of ``data`` followed by new columns."""
    return type(data).from_pydict(
        {**{name: data.column(name) for name in keep}, **arrays}
    )


def coalesce_batches(batches: Batches, rows: int = BATCH_ROWS) -> Batches:
    """Join consecutive batches until they hold ``rows`` rows; empty ones are skipped."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if size:
        yield pa.concat_batches(waiting)


def to_binary_row(arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row that holds the bytes of each array in a binary column."""
    return pa.RecordBatch.from_pydict(
        {name: [array.tobytes()] for name, array in arrays.items()}
    )


def from_binary(cell: pa.Scalar, dtype: np.typing.DTypeLike) -> np.ndarray:
    """A read-only, flat view of an array that ``binary_row`` stored."""
    return np.frombuffer(cell.as_buffer(), dtype)


register_pickle_by_value(__name__)
