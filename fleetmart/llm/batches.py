"""Helpers for processing Arrow record batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 64


def slice_batches(
    batches: Batches, size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``size`` bytes or items of ``column``.

    Temporary NumPy arrays are many times larger than the text, so this bounds task memory usage.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = length_fn(batch[column]).fill_null(0).to_numpy()
        yield from _split_by_label(
            batch, np.cumsum(lengths + ROW_OVERHEAD_BYTES) // size
        )


def group_sorted_batches(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer ``column``. The input must be sorted by it."""
    buffer = []
    for batch in batches:
        for run in _split_by_label(batch, batch[column].to_numpy()):
            if buffer and buffer[0][column][0] != run[column][0]:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(run)
    if buffer:
        yield pa.concat_batches(buffer)


def coalesce_batches(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``size`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += max(len(batch), 1)
        if num_rows >= size:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def append_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return ``batch`` with the given arrays appended as columns."""
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns, strict=True)) | columns
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    offsets = counts_to_offsets(counts)
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
    return np.repeat(np.arange(len(counts)), counts), positions


def _split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    split_points = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)
