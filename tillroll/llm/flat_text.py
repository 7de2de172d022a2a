"""Text columns as flat byte arrays, for operators that work on bytes with NumPy.

Arrow hands a task many texts at once; one very long text or many texts together can
be large, so ``text_blocks`` cuts a column into runs of rows with a bounded number of
bytes (one text longer than the bound forms a run of its own).
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than the space and the ASCII controls 9 to 13."""

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and where each row starts (and the
    last ends). Null rows are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, row after the last, bytes, row offsets in them)."""
    data, offsets = flat_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; empty segments give zero."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0)
    return out


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, most_rows: int, keep_first: bool = False) -> Iterator[pa.Table]:
    """Tables of whole runs of equal ``key``, from a partition sorted by it. A run of more than
    ``most_rows`` is cut, which bounds the memory that one very common key takes; with
    ``keep_first``, the run's first row is put before each further part."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        keys = table[key].to_numpy()
        last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1]) if len(keys) else 0
        if last:
            yield table.slice(0, last)
        held = table.slice(last)
        if len(held) > most_rows:
            yield held
            held = held.slice(0, 1) if keep_first else None
    if held is not None and len(held):
        yield held


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task function that gives its memory back to the system at the end. Python workers live on for
    later tasks, and several idle ones beside a busy one could otherwise fill an executor."""
    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return run
