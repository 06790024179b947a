"""Distributed suffix sorting: sample sort across tasks, multikey quicksort within each task.

A *record* is a NumPy structured value whose first fields are ``key`` (the suffix's leading bytes)
and ``size`` (the key length). The remaining fields break ties during range partitioning, so many
identical suffixes spread over several buckets. Records are shuffled in compressed blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairline.llm.arrays import (
    sizes_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    concat_ranges,
)
from fairline.operators.ranking import with_global_row_number
from fairline.session import materialize

SAMPLES_PER_BUCKET = 32
# Caps the splitters broadcast to every task. Past this limit, buckets grow but stay balanced.
MAX_BUCKETS = 1 << 18
RECORDS_PER_SHUFFLE_BATCH = 1 << 16


class Draw:
    """Bernoulli sampler that selects each record with probability ``fraction`` (default: all)."""

    def __init__(self, fraction: float = 1.0, seed: int = 0) -> None:
        self.share = fraction
        self._chance = np.random.default_rng(seed)

    def among(self, count: int, weights: np.ndarray | float = 1.0) -> np.ndarray:
        """Sample indices from ``range(count)``, scaling each probability by ``weights``."""
        return np.flatnonzero(self._chance.random(count) < self.share * weights)


# Yields the sampled records of a partition's batches. A row must always map to the same records.
ExtractFn = Callable[[Iterator[pa.RecordBatch], Draw], Iterator[np.ndarray]]
# Takes a bucket id, its sorted records and the longest common prefix (LCP) lengths of neighbours.
FinishFn = Callable[[int, np.ndarray, np.ndarray], pa.Table]


def record_type(key_bytes: int, *fields: tuple) -> np.dtype:
    """Build the dtype for records with zero-padded keys of up to ``key_bytes`` bytes."""
    key_field = ("key", "u1", (8 * math.ceil(key_bytes / 8),))
    return np.dtype([key_field, ("size", ">i4"), *fields, ("guest", "?")])


def pack_records(records: np.ndarray) -> bytes:
    """Serialize records into a zstd block prefixed with its uncompressed size."""
    compressed = pa.compress(records.view(np.uint8), "zstd", asbytes=True)
    return records.nbytes.to_bytes(8, "little") + compressed


def unpack_records(blocks: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Decompress blocks into a single record array."""
    buffers = (
        pa.decompress(b[8:], int.from_bytes(b[:8], "little"), "zstd") for b in blocks
    )
    return np.frombuffer(b"".join(buffers), dtype)


def sort_in_buckets(
    df: DataFrame,
    extract_fn: ExtractFn,
    dtype: np.dtype,
    finish_fn: FinishFn,
    schema: str,
    bucket_size: int,
) -> DataFrame:
    """Range-partition records into buckets, sort each bucket and apply ``finish_fn`` to it.

    Buckets hold about ``bucket_size`` records. Each splitter is the first record of its bucket,
    and a copy flagged ``guest`` is added as the last record of the previous one. Every pair of
    records that is adjacent in the global order therefore appears together in some bucket.
    """
    bytes_dtype = f"S{dtype.itemsize}"
    splitters = _sample_splitters(df, extract_fn, dtype, bucket_size).view(bytes_dtype)
    splitters_bc = df.sparkSession.sparkContext.broadcast(np.unique(splitters))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_records(extract_fn(batches, Draw()), dtype):
            bucket_ids = np.searchsorted(
                splitters_bc.value, records.view(bytes_dtype), "right"
            )
            yield _pack_bucket_blocks(records, bucket_ids)
            is_splitter = (
                np.searchsorted(splitters_bc.value, records.view(bytes_dtype), "left")
                < bucket_ids
            )
            if is_splitter.any():
                splitter_copies = records[is_splitter]
                splitter_copies["guest"] = True
                yield _pack_bucket_blocks(splitter_copies, bucket_ids[is_splitter] - 1)

    def sort_bucket(group_key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        records = unpack_records(blocks["records"].to_pylist(), dtype)
        sort_keys = np.column_stack(
            [records["key"].view(">u8"), records["size"].astype(np.uint64)]
        )
        records = records.take(multikey_quicksort(sort_keys))
        return finish_fn(group_key[0].as_py(), records, _common_prefix_lengths(records))

    bucketed_df = df.mapInArrow(assign_buckets, "bucket bigint, records binary")
    return bucketed_df.groupBy("bucket").applyInArrow(sort_bucket, schema)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each range is partitioned three ways on one column, and only the part equal to the pivot moves
    to the next column. A range whose values are all equal skips to the first column that differs.
    Each iteration is vectorized over all unsorted ranges.
    """
    num_rows, num_columns = keys.shape
    order = np.arange(num_rows)
    rng = np.random.default_rng(0)
    start = np.array([0])
    size = np.array([num_rows])
    column = np.array([0])
    while len(active := np.flatnonzero((size > 1) & (column < num_columns))):
        start = start[active]
        size = size[active]
        column = column[active]
        positions = concat_ranges(start, size)
        row_ids = order.take(positions)
        values = keys.take(row_ids * num_columns + column.repeat(size))
        pivot = values[sizes_to_offsets(size)[:-1] + rng.integers(size)].repeat(size)
        part_ids = (
            np.arange(0, 3 * len(size), 3).repeat(size)
            + (values >= pivot)
            + (values > pivot)
        )
        order[positions] = row_ids.take(np.argsort(part_ids, kind="stable"))
        part_sizes = np.bincount(part_ids, minlength=3 * len(size)).reshape(-1, 3)
        next_columns = column[:, None] + [0, 1, 0]
        tied = np.flatnonzero(part_sizes[:, 1] == size)
        tied_rows = keys.take(
            order.take(concat_ranges(start[tied], size[tied])), axis=0
        )
        next_columns[tied, 1] = _common_prefix_per_range(
            tied_rows, sizes_to_offsets(size[tied])
        )
        start = (start[:, None] + part_sizes.cumsum(axis=1) - part_sizes).ravel()
        size = part_sizes.ravel()
        column = next_columns.ravel()
    return order


def _common_prefix_per_range(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the leading columns shared by all rows in each range delimited by ``offsets``."""
    prefix_lengths = np.append(_adjacent_common_columns(rows), 0)
    prefix_lengths[offsets[1:] - 1] = rows.shape[1]
    return np.minimum.reduceat(prefix_lengths, offsets[:-1])


def _adjacent_common_columns(rows: np.ndarray) -> np.ndarray:
    """Count the leading columns that each row shares with the next row."""
    mismatches = rows[1:] != rows[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        (first_mismatch > 0) | mismatches[:, 0], first_mismatch, rows.shape[1]
    )


def _sample_splitters(
    df: DataFrame, extract_fn: ExtractFn, dtype: np.dtype, bucket_size: int
) -> np.ndarray:
    """Sort a random sample in Spark and return evenly spaced records from it as raw bytes."""
    fraction = min(1.0, SAMPLES_PER_BUCKET / bucket_size)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sampled in extract_fn(
            batches, Draw(fraction, TaskContext.get().partitionId())
        ):
            offsets = np.arange(len(sampled) + 1) * dtype.itemsize
            values = from_byte_buffer(sampled.view(np.uint8), offsets).cast(pa.binary())
            yield pa.record_batch({"record": values})

    sample_df = materialize(df.mapInArrow(sample_partition, "record binary"))
    sample_size = sample_df.count()
    step = max(
        min(SAMPLES_PER_BUCKET, bucket_size), math.ceil(sample_size / MAX_BUCKETS)
    )
    if sample_size < step:
        return np.empty(0, np.uint8)
    splitters_df = with_global_row_number(sample_df, ["record"]).filter(
        col("position") % step == 0
    )
    return to_byte_buffer(
        splitters_df.select("record").toArrow()["record"].combine_chunks()
    )[0]


def _coalesce_records(
    chunks: Iterator[np.ndarray], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Combine small record arrays into larger batches, which compress better.

    The buffer is reused, so each yielded array is valid only until the next one is requested.
    """
    buffer = np.empty(RECORDS_PER_SHUFFLE_BATCH, f"V{dtype.itemsize}")
    count = 0
    for chunk in chunks:
        while len(chunk):
            head, chunk = np.split(chunk, [len(buffer) - count])
            buffer[count : count + len(head)] = head.view(buffer.dtype)
            count = (count + len(head)) % len(buffer)
            if not count:
                yield buffer.view(dtype)
    if count:
        yield buffer[:count].view(dtype)


def _pack_bucket_blocks(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket_ids, kind="stable")
    unique_ids, starts = np.unique(bucket_ids[order], return_index=True)
    blocks = [
        pack_records(records.take(indices)) for indices in np.split(order, starts[1:])
    ]
    return pa.record_batch(
        {"bucket": unique_ids, "records": pa.array(blocks, pa.binary())}
    )


def _common_prefix_lengths(records: np.ndarray) -> np.ndarray:
    sizes = records["size"].astype(np.int64)
    return np.minimum(
        _adjacent_common_columns(records["key"]), np.minimum(sizes[1:], sizes[:-1])
    )
