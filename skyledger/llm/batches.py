"""Conversion between Arrow batches and flat NumPy arrays, and size-bounded rebatching."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import sizes_to_offsets, slice_by_size, run_start_mask

Batches = Iterable[pa.RecordBatch]


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets into that buffer."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary array whose entry `i` holds the raw bytes of the next `sizes[i]` values."""
    offsets = sizes_to_offsets(sizes) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Split `values` into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split texts into chunks of at most `max_bytes`. An oversized text gets its own chunk."""
    return (texts[chunk] for chunk in slice_by_size(byte_sizes(texts), max_bytes))


def rebatch_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `max_bytes` in `column`. An oversized row gets its own batch."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slice_by_size(byte_sizes(batch[column]), max_bytes)
        )


def rebatch_by_group(
    batches: Batches, key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key to about `target_rows`, without splitting a group."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(run_start_mask(rows[key].to_numpy()))
        for chunk in slice_by_size(np.diff(group_starts), target_rows):
            yield rows[group_starts[chunk.start] : group_starts[chunk.stop]]
        pending = [rows[group_starts[-1] :]]
    yield from pending
