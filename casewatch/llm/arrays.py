"""NumPy helpers for ragged arrays, stored as flat values plus segment offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(
            values, offsets[non_empty], axis=0, dtype=dtype
        )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any column differs from the previous row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def rolling_sums(values: np.ndarray, size: int) -> np.ndarray:
    """Return the sum of every full sliding window of ``size`` values."""
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[size:] - prefix_sums[:-size]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range."""
    start_counts, end_counts = (
        np.bincount(positions, minlength=size + 1) for positions in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an Arrow string or binary array."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment's bytes into one element of an Arrow binary array."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets packed by ``pack_binary_array``."""
    data, offsets = get_bytes_and_offsets(to_contiguous_array(column))
    return (
        np.require(data.view(dtype), requirements="A"),
        offsets // np.dtype(dtype).itemsize,
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def unlisted(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, which must not contain nulls."""
    lists = to_contiguous_array(column)
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """Flatten an Arrow list-of-structs array into parent row indices and one array per field."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return offsets_to_segment_ids(sizes_to_offsets(sizes)), lists.flatten().flatten()


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a table or record batch column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def encode_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack counts like ``pack_binary_array``, but encoded as LEB128 varints.

    Each byte holds seven value bits, so counts below 128 take one byte.
    """
    sizes = np.ones(len(counts), np.uint8)
    for shift in range(7, int(counts.max(initial=0)).bit_length(), 7):
        sizes += counts >= 1 << shift
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(counts):
        has_more = counts > 0x7F
        data[positions] = counts.astype(np.uint8) | has_more * np.uint8(0x80)
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    return pack_binary_array(data, byte_offsets[offsets])


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by ``encode_varints`` into a flat array of counts in row order."""
    data, _ = get_bytes_and_offsets(to_contiguous_array(column))
    starts = np.flatnonzero(np.roll(data < 0x80, 1))
    counts = (data[starts] & 0x7F).astype(np.int64)
    pending = np.flatnonzero(data[starts] > 0x7F)
    shift = 7
    while len(pending):
        next_bytes = data[starts[pending] + shift // 7]
        counts[pending] |= (next_bytes & 0x7F).astype(np.int64) << shift
        pending = pending[next_bytes > 0x7F]
        shift = shift + 7
    return counts
