"""Arrow and NumPy helpers for processing texts in slices of bounded size within a task."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes of memory for each byte of a slice.
SLICE_BYTES = 1 << 19

# Whitespace after a visible ASCII character is a safe split point: no word or token spans it.
_SAFE_SPLIT_PATTERN = re.compile(rb"(?<=[!-~])[ \n]")


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, max_end, "right")))
        yield slice(start, stop)
        start = stop


def release_memory_after(batches: Iterable) -> Iterator:
    """Yield a task's batches, then release unused memory to the operating system.

    Spark reuses Python workers across tasks. The Arrow and glibc allocators would otherwise keep
    each worker at its peak memory usage, while its executor needs that memory for shuffles.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def rebatch_texts(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split each batch of texts into slices based on ``SLICE_BYTES``, preserving order."""
    for texts in batches:
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
            yield texts[chunk]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list for each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each flattened element, the index of the item that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def split_in_chunks(
    split_fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``split_fn``, which maps (bytes, offsets) to (items, offsets), to one slice of texts.

    A single text longer than ``SLICE_BYTES`` is cut before whitespace and processed in chunks.
    """
    data, offsets = to_byte_buffer(texts)
    if len(texts) > 1 or len(data) <= SLICE_BYTES:
        return split_fn(data, offsets)
    items, start = [], 0
    while start < len(data):
        boundary = _SAFE_SPLIT_PATTERN.search(data, start + SLICE_BYTES)
        stop = boundary.start() if boundary else len(data)
        items.append(split_fn(data[start:stop], np.array([0, stop - start]))[0])
        start = stop
    return np.concatenate(items), np.array([0, sum(map(len, items))])


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 into its code points and the byte offset at which each starts."""
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero((data & 0xC0) != 0x80)


def all_characters() -> pa.Array:
    """Return every code point as a string, for building lookup tables; surrogates become U+FFFD."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0xFFFD
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    return from_byte_buffer(
        data, np.append(decode_code_points(data)[1], len(data))
    ).cast(pa.large_string())


def to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Build a matrix whose rows are the given ranges of ``data``, zero-padded to ``width``."""
    padded = np.concatenate([data, np.zeros(width, data.dtype)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    return windows * np.tri(width + 1, width, -1, data.dtype)[sizes]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
