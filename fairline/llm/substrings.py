"""Exact substring deduplication with a sparse, distributed suffix array.

A *window* is ``length`` consecutive bytes of one text. A byte is removed if any window covering it
also occurs elsewhere (Lee et al., "Deduplicating training data makes language models better",
2022). Sorting every suffix would shuffle ``length`` times the corpus size. Two sparse sorts give
the same result:

1. Each window selects an *anchor* (minimizer), its position with the lowest hash. Equal windows
   have their anchors at the same offset, and adjacent windows usually share one. Sorting the
   suffixes at anchors yields every *branching depth*, at which a suffix diverges from another.
   These are all the positions where a repeat through that anchor can end.
2. The text is read backwards from those positions, and the reversed suffixes are sorted too. If
   one has a longest common prefix (LCP) of at least ``length`` bytes with a neighbour, exactly
   those bytes are marked as repeated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    nvl2,
    octet_length,
    struct,
    substr,
    zip_with,
)

from fairline.llm.arrays import (
    SLICE_BYTES,
    to_padded_matrix,
    to_byte_buffer,
    concat_ranges,
    chunk_by_size,
    splitmix64,
)
from fairline.llm.frames import (
    join_document_results,
    document_key,
    finish_pass,
    bind_once,
    merge_spans,
    null_to_empty,
    spans_or_empty,
)
from fairline.llm.suffix_sort import (
    Draw,
    pack_records,
    record_type,
    sort_in_buckets,
    unpack_records,
)

MIN_REPEAT_BYTES = 200
SUFFIXES_PER_BUCKET = 1 << 16
# Minimum number of bytes from an anchor to the end of its window. The anchor's hash covers 8 bytes.
PREFIX_BYTES = 32
RECORDS_PER_BLOCK = 1 << 11

_LOCATION_FIELDS = (("id", ">i8"), ("check", ">i8"), ("position", ">i4"))
_BUCKET_SUMMARY_SCHEMA = (
    "bucket bigint, first binary, last binary, through bigint, records binary"
)
_REPEATS_SCHEMA = "id bigint, check bigint, start int, end int"


def find_repeated_spans(
    docs_df: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    bucket_size: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Return the maximal ``spans`` of repeated bytes for each ``document`` that has any.

    ``bucket_size`` is the number of suffixes a task sorts at a time. It does not affect the result.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    finder = _RepeatFinder(length, min(PREFIX_BYTES, max(8, length // 2)))
    texts_df = docs_df.filter(octet_length("text") >= length).select(
        document_key().alias("key"), "text"
    )
    branches_df = finish_pass(
        sort_in_buckets(
            texts_df,
            finder.anchored,
            finder.forward,
            finder.part,
            _BUCKET_SUMMARY_SCHEMA,
            bucket_size,
        )
    )
    boundary_depths = docs_df.sparkSession.sparkContext.broadcast(
        _cross_bucket_depths(branches_df)
    )
    generate_reversed = partial(finder.turned, boundary_depths)
    repeats_df = sort_in_buckets(
        branches_df,
        generate_reversed,
        finder.backward,
        finder.match,
        _REPEATS_SCHEMA,
        bucket_size,
    )
    by_document = repeats_df.groupBy(struct("id", "check").alias("document"))
    return finish_pass(by_document.agg(merge_spans().alias("spans")))


def remove_repeats(
    docs_df: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    bucket_size: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Add ``repeats``, the maximal spans of repeated UTF-8 bytes, and ``kept``, the remaining bytes.

    Every occurrence is removed, including overlapping ones and those within a single text. Repeats
    are detected on the original input and never cross document boundaries. ``kept`` is binary
    because a span may end mid-character. A null text is treated as empty, and a text shorter than
    ``length`` is unchanged. A duplicate row counts as a repeat of its text. Texts may have any
    length, and empty input gives empty output.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        data = null_to_empty("text").cast("binary")
        deduplicated = bind_once(
            data, lambda text_bytes: _remove_spans(text_bytes, result["spans"])
        )
        return {
            "repeats": spans_or_empty(result["spans"]),
            "kept": nvl2(result, deduplicated, data),
        }

    return join_document_results(
        docs_df, find_repeated_spans(docs_df, length, bucket_size), build_output_columns
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side steps that run before and after each of the two sorts."""

    length: int
    lead: int

    @property
    def slack(self) -> int:
        """Maximum number of bytes in a window before its anchor."""
        return self.length - self.lead

    @property
    def forward(self) -> np.dtype:
        """Record dtype for an anchor's suffix and reversed preceding bytes, within its windows."""
        return record_type(
            self.length,
            *_LOCATION_FIELDS,
            ("back", "u1", (self.slack,)),
            ("behind", ">i4"),
        )

    @property
    def parted(self) -> np.dtype:
        """Record dtype for a suffix, its branching depths and its LCP with each end of the bucket."""
        depths_field = ("depths", "?", (self.length + 1,))
        return np.dtype(
            [("suffix", self.forward), depths_field, ("first", "i4"), ("last", "i4")]
        )

    @property
    def backward(self) -> np.dtype:
        """Record dtype for the reversed bytes preceding a ``position``."""
        return record_type(self.length + self.slack, *_LOCATION_FIELDS)

    def anchored(
        self, batches: Iterator[pa.RecordBatch], sampler: Draw
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes at anchors. Only texts longer than ``SLICE_BYTES`` are split.

        At low sampling rates, few texts are read: they are selected with probability proportional
        to size, and their anchors are oversampled to compensate.
        """
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            sampled = sampler.among(len(batch), sizes / self.lead)
            sample_weights = np.maximum(1, self.lead / (sampler.share * sizes[sampled]))
            for chunk in chunk_by_size(sizes[sampled], SLICE_BYTES):
                keys = batch["key"].take(sampled[chunk])
                data, text_offsets = to_byte_buffer(batch["text"].take(sampled[chunk]))
                for offset in range(0, len(data) - self.length + 1, SLICE_BYTES):
                    data_slice = data[offset : offset + SLICE_BYTES + self.length - 1]
                    yield from self._anchored_in(
                        data_slice,
                        text_offsets - offset,
                        keys,
                        sampler,
                        sample_weights[chunk],
                    )

    def _anchored_in(
        self,
        data: np.ndarray,
        text_offsets: np.ndarray,
        keys: pa.Array,
        sampler: Draw,
        sample_weights: np.ndarray,
    ) -> Iterator[np.ndarray]:
        anchors = _minimizer_positions(data, self.slack + 1)[
            : len(data) - self.length + 1
        ]
        # Group windows into runs by anchor, also splitting where they start or stop spanning two texts.
        anchor_changes = np.flatnonzero(np.diff(anchors)) + 1
        run_bounds = np.concatenate(
            [anchor_changes, text_offsets, text_offsets - self.length + 1]
        )
        run_bounds = np.unique(run_bounds.clip(0, len(anchors)))
        text_indices = np.searchsorted(text_offsets, run_bounds[:-1], "right") - 1
        valid_runs = np.flatnonzero(
            run_bounds[:-1] + self.length <= text_offsets[text_indices + 1]
        )
        valid_runs = valid_runs[
            sampler.among(len(valid_runs), sample_weights[text_indices[valid_runs]])
        ]
        for chunk in np.array_split(
            valid_runs, len(valid_runs) // SUFFIXES_PER_BUCKET + 1
        ):
            starts = run_bounds[chunk]
            stops = run_bounds[chunk + 1]
            chunk_text_indices = text_indices[chunk]
            positions = anchors[starts]
            bytes_after = stops - 1 + self.length - positions
            bytes_before = positions - starts
            records = np.zeros(len(chunk), self.forward)
            records["key"][:, : self.length] = to_padded_matrix(
                data, positions, bytes_after, self.length
            )
            records["back"] = to_padded_matrix(
                data[::-1], len(data) - positions, bytes_before, self.slack
            )
            records["size"], records["behind"] = bytes_after, bytes_before
            records["position"] = positions - text_offsets[chunk_text_indices]
            for field in ("id", "check"):
                records[field] = keys.field(field).to_numpy()[chunk_text_indices]
            yield records

    def part(self, bucket: int, suffixes: np.ndarray, lcp: np.ndarray) -> pa.Table:
        """Keep suffixes that share a ``lead``-byte prefix with another, with their branching depths.

        A suffix branches at depth d if the run of neighbours sharing d bytes with it contains a
        pair whose LCP is exactly d. The bucket's first and last suffixes are always kept, since
        they may match suffixes in other buckets.
        """
        shares_prefix = np.concatenate([[True], lcp >= self.lead, [True]])
        candidates = np.flatnonzero(shares_prefix[:-1] | shares_prefix[1:])
        lcp = lcp[candidates[:-1]]
        records = np.zeros(len(candidates), self.parted)
        records["suffix"] = suffixes.take(candidates)
        records["depths"][_branching_depths(lcp, self.lead)] = True
        records["first"] = np.minimum.accumulate(np.append(suffixes["size"][0], lcp))
        records["last"] = np.minimum.accumulate(
            np.append(lcp, suffixes["size"][-1])[::-1]
        )[::-1]
        summary = {
            "bucket": bucket,
            "first": np.packbits(records["depths"][0], bitorder="little").tobytes(),
            "last": np.packbits(records["depths"][-1], bitorder="little").tobytes(),
            "through": int(records["first"][-1]),
        }
        records = records.compress(~records["suffix"]["guest"])
        blocks = np.array_split(records, len(records) // RECORDS_PER_BLOCK + 1)
        return pa.Table.from_pylist(
            [summary | {"records": pack_records(block)} for block in blocks]
        )

    def turned(
        self,
        boundary_depths: Broadcast,
        batches: Iterator[pa.RecordBatch],
        sampler: Draw,
    ) -> Iterator[np.ndarray]:
        """Yield a reversed suffix for every branching depth preceded by a full window."""
        depth_range = np.arange(self.length + 1)
        for batch in batches:
            for bucket, block in zip(batch["bucket"].to_pylist(), batch["records"]):
                records = unpack_records([block.as_py()], self.parted)
                records = records.take(sampler.among(len(records)))
                depth_mask = records["depths"].copy()
                for boundary, bitset in zip(
                    ("first", "last"), boundary_depths.value[bucket]
                ):
                    boundary_mask = np.array(
                        [bitset >> d & 1 for d in range(len(depth_range))], bool
                    )
                    depth_mask |= boundary_mask & (
                        depth_range <= records[boundary][:, None]
                    )
                depth_mask &= (
                    depth_range + records["suffix"]["behind"][:, None] >= self.length
                )
                yield self._backwards(records["suffix"], *np.nonzero(depth_mask))

    def _backwards(
        self, suffixes: np.ndarray, row_indices: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        width = self.length + self.slack
        reversed_text = np.hstack(
            [suffixes["key"][:, self.length - 1 :: -1], suffixes["back"]]
        ).ravel()
        starts = row_indices * width + self.length - depths
        sizes = depths + suffixes["behind"][row_indices]
        records = np.zeros(len(row_indices), self.backward)
        records["key"][:, :width] = to_padded_matrix(
            reversed_text, starts, sizes, width
        )
        records["size"], records["position"] = (
            sizes,
            suffixes["position"][row_indices] + depths,
        )
        for field in ("id", "check"):
            records[field] = suffixes[field][row_indices]
        return records

    def match(self, bucket: int, suffixes: np.ndarray, lcp: np.ndarray) -> pa.Table:
        """Return spans of at least ``length`` bytes that reversed suffixes share with a neighbour."""
        max_lcp = np.maximum(np.append(lcp, 0), np.append(0, lcp))
        is_repeat = max_lcp >= self.length
        end = suffixes["position"][is_repeat].astype(np.int32)
        return pa.table(
            {
                "id": suffixes["id"][is_repeat].astype(np.int64),
                "check": suffixes["check"][is_repeat].astype(np.int64),
                "start": end - max_lcp[is_repeat].astype(np.int32),
                "end": end,
            }
        )


def _minimizer_positions(data: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost position of the minimum 8-gram hash in each run of ``width`` positions."""
    ngrams = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    minima = splitmix64(ngrams) << 32 | np.arange(len(ngrams), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _branching_depths(lcp: np.ndarray, min_depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (suffix indices, depths) for every branching depth of at least ``min_depth``.

    Two adjacent suffixes branch at their LCP, as do all surrounding suffixes up to the nearest
    smaller LCP on either side.
    """
    padded_lcp = np.concatenate([[-1], lcp, [-1]])
    pair_indices = np.flatnonzero(padded_lcp >= min_depth)

    def find_nearest_smaller(step: int) -> np.ndarray:
        pointers = np.arange(len(padded_lcp)) + step
        active = pair_indices
        while len(active := active[padded_lcp[pointers[active]] >= padded_lcp[active]]):
            pointers[active] = pointers[pointers[active]]
        return pointers[pair_indices]

    starts = find_nearest_smaller(-1)
    stops = find_nearest_smaller(1)
    depths = padded_lcp[pair_indices]
    _, unique_indices = np.unique(starts << 32 | depths, return_index=True)
    sizes = (stops - starts)[unique_indices]
    return concat_ranges(starts[unique_indices], sizes), depths[unique_indices].repeat(
        sizes
    )


def _cross_bucket_depths(branches_df: DataFrame) -> dict[int, tuple[int, int]]:
    """Map each bucket to bitsets of the depths where its ends branch from earlier and later buckets.

    Scans one summary per bucket. A depth propagates through a bucket if all of its suffixes share a
    prefix at least that long.
    """
    summaries = sorted(
        branches_df.drop("records").distinct().collect(), key=lambda row: row.bucket
    )

    def propagate_depths(rows: list, boundary: str) -> dict[int, int]:
        incoming_depths, bitset = {}, 0
        for row in rows:
            incoming_depths[row.bucket] = bitset
            bitset = bitset & ((2 << row.through) - 1) | int.from_bytes(
                row[boundary], "little"
            )
        return incoming_depths

    from_earlier = propagate_depths(summaries, "last")
    from_later = propagate_depths(summaries[::-1], "first")
    return {
        bucket: (from_earlier[bucket], from_later[bucket]) for bucket in from_earlier
    }


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``, which must be sorted in ascending order."""
    starts = array_prepend(spans["end"], 0)
    stops = array_append(spans["start"], F.length(data))
    parts = zip_with(
        starts,
        stops,
        lambda start, stop: substr(data, start + 1, stop - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")
