"""Executor-side CSV parsing: track quote state and assemble records within each file split."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wreckon.arrays import Batches, register_pickle_by_value

SPLIT_KEYS = ["file_path", "split_start", "split_length"]

# A longer record is an error. This limits how much data is buffered after an unclosed quote.
MAX_RECORD_BYTES = 8 << 20


def track_quote_state(
    opens: np.ndarray, stays_open: np.ndarray, starts_inside: bool
) -> np.ndarray:
    """Return whether a quoted field is open before the first text segment and after each segment.

    A segment's end state is ``opens`` if it starts outside a quoted field, or ``stays_open`` if inside.
    When the two are equal, it resets the state to that value; otherwise it preserves or toggles the state.
    """
    opens = np.r_[starts_inside, opens]
    stays_open = np.r_[starts_inside, stays_open]
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    n_toggles = np.cumsum(opens & ~stays_open)
    return opens[last_reset] ^ ((n_toggles - n_toggles[last_reset]) % 2 == 1)


class SplitRecordAssembler:
    """Assembles a split's lines into records numbered from 1. A record continued from an earlier split is 0."""

    def __init__(self, starts_inside: bool):
        self.inside, self.begun = starts_inside, 0
        self.unfinished: list[bytes | None] = []

    def feed(self, lines: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        """Consume lines and return the numbers and texts of completed records. Oversized records have null text."""
        opens, stays_open, is_blank = (
            np.asarray(lines[name]) for name in ("opens", "stays_open", "blank")
        )
        in_quotes = track_quote_state(opens, stays_open, self.inside)
        record_nos = self.begun + np.cumsum(~in_quotes[:-1] & ~is_blank)
        end_indices = np.flatnonzero(~in_quotes[1:])

        fragments = pa.concat_arrays(
            [pa.array(self.unfinished, lines["line"].type), lines["line"]]
        )
        offsets = np.r_[0, end_indices + 1 + len(self.unfinished), len(fragments)]
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, fragments),
            pa.scalar(b"\n", fragments.type),
        )
        texts = pc.if_else(
            pc.less_equal(pc.binary_length(texts), MAX_RECORD_BYTES), texts, None
        )

        self.inside, self.begun = bool(in_quotes[-1]), int(record_nos[-1])
        self.unfinished = [texts[-1].as_py()] if self.inside else []
        is_record = in_quotes[end_indices] | ~is_blank[end_indices]
        return record_nos[end_indices][is_record], texts[:-1].filter(is_record)


def _group_by_split(batches: Batches) -> Iterator[tuple[dict, Batches]]:
    """Group a task's input by split, yielding each split's ``SPLIT_KEYS`` values and batches of lines."""

    def slice_by_split(batch: pa.RecordBatch) -> Batches:
        key_changes = [
            np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
            for name in SPLIT_KEYS
        ]
        offsets = [0, *np.flatnonzero(np.any(key_changes, axis=0)) + 1, batch.num_rows]
        return (
            batch.slice(start, end - start)
            for start, end in pairwise(offsets)
            if end > start
        )

    chunks = (chunk for batch in batches for chunk in slice_by_split(batch))
    return groupby(
        chunks, key=lambda chunk: chunk.select(SPLIT_KEYS).slice(0, 1).to_pylist()[0]
    )


def summarize_splits(batches: Batches, schema: pa.Schema) -> Batches:
    """Yield the final quote state and number of records started, for each split and possible start state.

    ``pieces`` holds the few texts that other tasks need: fragments of the records that cross the
    split's boundaries, and its first record, which may be the file's header.
    """
    for split, split_batches in _group_by_split(batches):
        start_states = (False, True) if split["split_start"] else (False,)
        assemblers, fragment_lists = [
            SplitRecordAssembler(state) for state in start_states
        ], [[] for _ in start_states]
        for lines in split_batches:
            for assembler, fragments in zip(assemblers, fragment_lists, strict=True):
                record_nos, texts = assembler.feed(lines)
                fragments += [
                    (int(n), bool(n == 0), text.as_py())
                    for n, text in zip(record_nos[record_nos <= 1], texts)
                ]
        summaries = [
            {
                **split,
                "starts_inside": state,
                "ends_inside": assembler.inside,
                "n_begun": assembler.begun,
                "pieces": fragments
                + [(assembler.begun, True, text) for text in assembler.unfinished],
            }
            for state, assembler, fragments in zip(
                start_states, assemblers, fragment_lists, strict=True
            )
        ]
        yield pa.RecordBatch.from_pylist(summaries, schema)


def whole_records(batches: Batches) -> Batches:
    """Yield the records fully contained in each split, using its ``starts_inside`` state and ``n_before`` offset."""
    for _, split_batches in _group_by_split(batches):
        assembler = None
        for lines in split_batches:
            assembler = assembler or SplitRecordAssembler(
                lines["starts_inside"][0].as_py()
            )
            record_nos, texts = assembler.feed(lines)
            records = lines.select(SPLIT_KEYS).slice(0, len(record_nos))
            records = records.append_column(
                "record_no", pa.array(record_nos + lines["n_before"][0].as_py() - 1)
            )
            yield records.append_column("text", texts).filter(record_nos > 0)


register_pickle_by_value(__name__)
