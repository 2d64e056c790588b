"""Vectorised work on the UTF-8 bytes of many texts at once.

Arrow keeps a column of texts as one byte buffer with row boundaries. These helpers cut
that buffer into slices of whole rows and find words and hashes in a slice with numpy,
so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Rows are handled in slices of about this many bytes, which keeps temporary arrays small.
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, last_row + 1, bytes, bounds)`` for runs of whole rows; null is empty.

    Row ``i`` of a run is ``bytes[bounds[i]:bounds[i + 1]]``. A row longer than
    ``slice_bytes`` makes a run of its own.
    """
    n = len(column)
    if n == 0:
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(_MULTIPLIER, -1, 2**64)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _MULTIPLIER, dtype=np.uint64)])
        _inverse_powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, inverse, dtype=np.uint64)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash, from which ``span_hash`` reads the hash of any span."""
    _grow_powers(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes ``[start, stop)`` of every span; equal bytes give equal hashes."""
    return mix((prefix[stop] - prefix[start]) * _inverse_powers[start] + (stop - start).astype(np.uint64))


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that stay within a row: their starts, stops and rows."""
    n = len(inside)
    if n == 0:
        return (np.zeros(0, dtype=np.int64),) * 3
    first = np.zeros(n + 1, dtype=bool)
    first[bounds] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | first[1:n]
    closes[:-1] &= ~inside[1:] | first[1:n]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(bounds, starts, side="right") - 1


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many bytes are true in each row."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and did it occur before?"""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    again = np.zeros(len(keys), dtype=bool)
    again[1:] = ordered[1:] == ordered[:-1]
    shared = again.copy()
    shared[:-1] |= again[1:]
    seen, before = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    seen[order], before[order] = shared, again
    return seen, before


Scan = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def filter_rows(docs: DataFrame, scan: Scan, kept: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """Rows of ``docs`` for which ``kept`` is true of what ``scan`` says of their ``doc_id`` and ``text``.

    ``scan`` gives one row for each row it gets, in order, so no join is needed.
    """
    at = docs.columns.index("doc_id"), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = scan(iter([pa.RecordBatch.from_arrays([batch.column(i) for i in at], ["doc_id", "text"])]))
            verdicts = [kept(part) for part in judged]
            yield batch.filter(pa.concat_arrays(verdicts)) if verdicts else batch

    # By number, since a name with a dot in it can't be passed on.
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return numbered.mapInArrow(keep, numbered.schema).toDF(*docs.columns)
