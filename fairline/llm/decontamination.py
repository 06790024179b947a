"""Detect benchmark contamination in training documents using spaced seeds.

A document *overlaps* a benchmark item when a window of its words matches a window of the item's
words, allowing a few substitutions. A seed hashes only the positions selected by a fixed mask, and
the masks are chosen so that at least one always avoids every substitution (Kucherov, Noe and
Roytberg, "Multiseed lossless filtration", 2005). Documents and items are joined on seed, and each
candidate is verified by comparing the surrounding words. Skewed seeds, which many items share, are
matched with denser masks instead to avoid a join explosion. There are no false negatives. Words
are tokenized by ``fairline.llm.words`` and compared by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    bit_count,
    col,
    explode,
    expr,
    getbit,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from fairline.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    release_memory_after,
    chunk_by_size,
)
from fairline.llm.frames import (
    join_document_results,
    document_key,
    long_array_literal,
    merge_spans,
    spans_or_empty,
    sanitize_utf8,
)
from fairline.llm.words import pattern_hashes, word_hasher
from fairline.session import materialize

# The Bloom filter of benchmark seeds is capped at 2^28 bits (32 MB). Beyond that capacity, more
# false positives reach the join, but the result is unchanged.
BLOOM_BITS_PER_SEED = 256
MAX_FILTER_BITS = 1 << 28
# Each shift derives one Bloom filter bit index from a seed.
BLOOM_HASH_SHIFTS = (0, 18, 36)
SEEDS_PER_BATCH = 1 << 15
# Skew threshold: seeds with more benchmark contexts than this use ``_match_skewed_windows``.
CROWDED = 256


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria and seed masks. In a mask, ``#`` is hashed and ``-`` is ignored."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##--####", "###-#-##")

    def __post_init__(self) -> None:
        if self.window > 32 or not all(m[:1] == m[-1:] == "#" for m in self.masks):
            raise ValueError(
                "the window has at most 32 words, and masks start and end with #"
            )
        seed_placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seed_placements):
                raise ValueError(f"the masks would miss substitutions at {substituted}")

    @property
    def offsets(self) -> list[list[int]]:
        """The positions that each mask hashes."""
        return [
            [i for i, char in enumerate(mask) if char == "#"] for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum number of words between the start of a window and a seed it contains."""
        return self.window - min(map(len, self.masks))


def mark_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``contaminated``, ``overlaps`` and ``first_item`` columns to every document.

    ``benchmark_df`` must have ``item_id`` and ``text``. ``overlaps`` lists the merged word spans
    (0-based, end-exclusive) covered by matching windows. ``first_item`` is the smallest matching
    item id, or null. Text on either side that is null or shorter than the window never matches.
    An empty benchmark leaves all documents clean, and duplicate items do not affect the result.
    """
    items_df = _extract_seeds(
        benchmark_df.select(col("item_id").alias("owner"), "text"), config
    )
    items_df = items_df.groupBy("seed", col("context").alias("item_context"))
    items_df = materialize(items_df.agg(F.min("owner").alias("item_id")))
    texts_df = docs_df.select(document_key().alias("owner"), "text")
    overlaps_df = (
        _find_overlapping_windows(
            _extract_seeds(texts_df, config, _build_bloom_filter(items_df)),
            items_df,
            config,
        )
        .groupBy(col("owner").alias("document"))
        .agg(merge_spans().alias("overlaps"), F.min("item_id").alias("first_item"))
    )
    return join_document_results(
        docs_df,
        materialize(overlaps_df),
        lambda result: {
            "contaminated": result.isNotNull(),
            "overlaps": spans_or_empty(result["overlaps"]),
            "first_item": result["first_item"],
        },
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents flagged by ``mark_contamination``, preserving the input columns."""
    packed_df = docs_df.select("doc_id", "text", struct("*").alias("row"))
    return (
        mark_contamination(packed_df, benchmark_df, config)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _extract_seeds(
    texts_df: DataFrame, config: OverlapConfig, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract each ``owner``'s seeds with the surrounding word hashes as context.

    If ``bloom_filter`` is given, only seeds that pass it are returned. The context is zero-padded
    beyond either end of the text.
    """
    hash_words, masks = word_hasher(), config.offsets
    context_offsets = np.arange(-config.reach, config.window)

    def process_chunk(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        word_hashes, text_offsets = hash_words(batch["text"])
        for mask_offsets in masks:
            seeds = pattern_hashes(word_hashes, mask_offsets)
            candidates = (
                _probe_bloom_filter(seeds, bloom_filter.value)
                if bloom_filter
                else np.arange(len(seeds))
            )
            for batch_start in range(0, len(candidates), SEEDS_PER_BATCH):
                positions = candidates[batch_start : batch_start + SEEDS_PER_BATCH]
                positions = positions[
                    positions + mask_offsets[-1]
                    < text_offsets[np.searchsorted(text_offsets, positions, "right")]
                ]
                row_idx = np.searchsorted(text_offsets, positions, "right") - 1
                context_idx = positions[:, None] + context_offsets
                in_bounds = (context_idx >= text_offsets[row_idx, None]) & (
                    context_idx < text_offsets[row_idx + 1, None]
                )
                context = (
                    (word_hashes.take(context_idx, mode="clip") * in_bounds)
                    .view(np.int64)
                    .ravel()
                )
                columns = {
                    "owner": batch["owner"].take(row_idx),
                    "seed": seeds[positions].view(np.int64),
                    "position": (positions - text_offsets[row_idx]).astype(np.int32),
                    "context": to_list_array(
                        context, np.arange(len(positions) + 1) * len(context_offsets)
                    ),
                }
                yield pa.record_batch(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in release_memory_after(batches):
            for chunk in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                yield from process_chunk(batch[chunk])

    null_col = lit(None)
    schema = texts_df.select(
        "owner",
        null_col.cast("bigint").alias("seed"),
        null_col.cast("int").alias("position"),
        null_col.cast("array<bigint>").alias("context"),
    ).schema
    return texts_df.withColumn("text", sanitize_utf8("text")).mapInArrow(
        process_partition, schema
    )


def _build_bloom_filter(items_df: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of benchmark seeds to prune most non-matches before the join."""
    num_bits = min(
        MAX_FILTER_BITS, BLOOM_BITS_PER_SEED << items_df.count().bit_length()
    )
    bit_indices = [
        shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in BLOOM_HASH_SHIFTS
    ]
    cells = (
        items_df.select(explode(array(*bit_indices)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS content"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[cells["cell"].to_numpy()] = cells["content"].to_numpy()
    return items_df.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def _probe_bloom_filter(seeds: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    indices = np.arange(len(seeds))
    for shift in BLOOM_HASH_SHIFTS:
        bit_indices = ((seeds >> shift) & (8 * len(bitset) - 1)).view(np.int64)
        hits = np.flatnonzero((bitset.take(bit_indices >> 3) >> (bit_indices & 7)) & 1)
        indices, seeds = indices[hits], seeds[hits]
    return indices


def _find_overlapping_windows(
    seeds_df: DataFrame, items_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Find the word spans (``start``, ``end``) where an ``owner`` overlaps an ``item_id``."""
    hot_keys_df = materialize(
        items_df.groupBy("seed").count().filter(col("count") > CROWDED).select("seed")
    )
    if hot_keys_df.isEmpty():
        return _verify_candidate_windows(seeds_df.join(items_df, "seed"), config)
    seeds_df = materialize(seeds_df)
    candidates_df = seeds_df.join(
        items_df.join(hot_keys_df, "seed", "left_anti"), "seed"
    )
    skewed_dfs = (
        df.join(hot_keys_df, "seed", "left_semi") for df in (seeds_df, items_df)
    )
    return _verify_candidate_windows(candidates_df, config).unionByName(
        _match_skewed_windows(*skewed_dfs, config)
    )


def _match_skewed_windows(
    seeds_df: DataFrame, items_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Match windows around skewed seeds using every mask that ignores ``substitutions`` words.

    Equal hashes then imply an overlap without further verification. Items are deduplicated by
    hash, so each hash joins to at most one row regardless of how many items share it.
    """
    bit_combinations = combinations(
        [1 << position for position in range(config.window)], config.substitutions
    )
    ignore_masks = long_array_literal(map(sum, bit_combinations))

    def add_dense_seeds(df: DataFrame, context_col: str) -> DataFrame:
        masked_words = transform(
            "words", lambda word, i: word * (1 - getbit("ignored", i))
        )
        return (
            df.withColumn("skipped", explode(lit(list(range(config.reach + 1)))))
            .withColumn(
                "words", F.slice(context_col, col("skipped") + 1, config.window)
            )
            .filter(~array_contains("words", 0))
            .withColumn("ignored", explode(ignore_masks))
            .withColumn("dense_seed", xxhash64(masked_words))
        )

    lookup_df = (
        add_dense_seeds(items_df, "item_context")
        .groupBy("dense_seed")
        .agg(expr("min(item_id) item_id"))
    )
    start = col("position") - config.reach + col("skipped")
    span_cols = start.alias("start"), (start + config.window).alias("end")
    return (
        add_dense_seeds(seeds_df, "context")
        .join(lookup_df, "dense_seed")
        .select("owner", "item_id", *span_cols)
    )


def _verify_candidate_windows(
    candidates_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the spans of candidate windows within both texts and the substitution limit."""
    context_width = config.reach + config.window
    word_pairs = [
        (col("context")[i], col("item_context")[i]) for i in range(context_width)
    ]

    def to_bitmask(flags: list[Column]) -> Column:
        bits = (shiftleft(flag.cast("bigint"), i) for i, flag in enumerate(flags))
        return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    def get_match_start(offset: int) -> Column:
        window_mask = ((1 << config.window) - 1) << offset
        is_match = (
            bit_count(col("differing").bitwiseAND(window_mask)) <= config.substitutions
        )
        in_bounds = col("outside").bitwiseAND(window_mask) == 0
        return when(is_match & in_bounds, col("position") - config.reach + offset)

    compared_df = candidates_df.withColumns(
        {
            "differing": to_bitmask(
                [doc_word != item_word for doc_word, item_word in word_pairs]
            ),
            "outside": to_bitmask(
                [
                    (doc_word == 0) | (item_word == 0)
                    for doc_word, item_word in word_pairs
                ]
            ),
        }
    )
    # Every window contains the seed, so the matching windows form one contiguous span.
    starts = array(*map(get_match_start, range(config.reach + 1)))
    span_cols = {"start": array_min(starts), "end": array_max(starts) + config.window}
    return (
        compared_df.withColumns(span_cols)
        .filter("start IS NOT NULL")
        .select("owner", "item_id", *span_cols)
    )
