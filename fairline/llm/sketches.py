"""Document fingerprinting with FracMinHash sketches.

A sketch is the sorted set of a text's shingle hashes that fall in the lowest fixed fraction of the
hash range (Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash",
2022). Its size grows with the text, and each shingle is sampled independently. Sketches can
therefore be merged by union and can estimate the containment of a short text in a very long one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    count,
    explode,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
)

from fairline.functions.columns import ColumnOrName
from fairline.llm.arrays import to_list_array, offsets_to_parent_indices, rebatch_texts
from fairline.llm.frames import join_document_results, document_key, sanitize_utf8
from fairline.llm.words import pattern_hashes, word_hasher

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8


def compute_sketch(
    text: ColumnOrName,
    fraction: float = SAMPLE_FRACTION,
    shingle_size: int = SHINGLE_WORDS,
) -> Column:
    """Sketch a full text of any length as an ascending array of distinct 63-bit hashes.

    Tokenization follows ``fairline.llm.words``. A text with fewer than ``shingle_size`` words forms
    one shingle. The sketch is empty for a null text or one without words, and may be empty by
    chance for a short text. Equal texts have equal sketches. Sketches are only comparable if they
    were computed with the same parameters.
    """
    if not 0 < fraction <= 1 or shingle_size < 1:
        raise ValueError(
            "the fraction must be above 0 and at most 1, and a shingle needs a word"
        )
    hash_words = word_hasher()
    threshold = np.uint64(fraction * 2**63)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        word_hashes, offsets = hash_words(texts)
        # Zero-pad each text to complete short shingles and stop shingles from spanning two texts.
        starts = offsets + np.arange(len(offsets)) * shingle_size
        padded = np.zeros(starts[-1], np.uint64)
        padded[
            np.arange(len(word_hashes))
            + offsets_to_parent_indices(offsets) * shingle_size
        ] = word_hashes
        hashes = pattern_hashes(padded, range(shingle_size)) >> 1
        positions = np.flatnonzero(hashes < threshold)
        row_indices = np.searchsorted(starts, positions, "right") - 1
        word_counts = np.diff(offsets)
        is_valid = (
            positions - starts[row_indices]
            < np.maximum(word_counts - shingle_size + 1, word_counts > 0)[row_indices]
        )
        return _to_sorted_sets(
            row_indices[is_valid],
            hashes[positions[is_valid]].view(np.int64),
            len(texts),
        )

    # Unlike iterator UDFs, multiple scalar UDFs in one projection share a Python worker.
    @arrow_udf("array<bigint>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_batch(batch) for batch in rebatch_texts([texts])]
        )

    return sketch_texts(sanitize_utf8(text))


def merge(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Merge two sketches into the sketch of their combined shingles."""
    return sort_array(array_union(left, right))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``, from 0 to 1.

    An empty ``query`` gives no evidence: it scores 1 against an empty ``reference``, otherwise 0.
    """
    ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """Format a sketch as a string of space-separated hexadecimal hashes."""
    return array_join(transform(hashes, lambda value: F.hex(value)), " ")


def union_sketches(sketches_df: DataFrame) -> DataFrame:
    """Union the ``sketch`` column, returning one row per ``hash`` since the result is unbounded."""
    return sketches_df.select(explode("sketch").alias("hash")).distinct()


def with_containment(sketches_df: DataFrame, corpus_hashes_df: DataFrame) -> DataFrame:
    """Add each document's ``containment`` in a corpus, given as the output of ``union_sketches``.

    ``sketches_df`` must have a ``sketch`` column. The estimate is null for a null or empty sketch.
    """
    hashes_df = sketches_df.select(
        document_key().alias("document"), explode("sketch").alias("hash")
    )
    flagged_df = hashes_df.join(
        corpus_hashes_df.select("hash", lit(True).alias("known")), "hash", "left"
    )
    containment_df = flagged_df.groupBy("document").agg(
        (count("known") / count("*")).alias("share")
    )
    return join_document_results(
        sketches_df, containment_df, lambda result: {"containment": result["share"]}
    )


def _to_sorted_sets(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> pa.ListArray:
    order = np.lexsort((values, row_indices))
    row_indices = row_indices[order]
    values = values[order]
    is_first = (np.diff(row_indices, prepend=-1) != 0) | (
        np.diff(values, prepend=-1) != 0
    )
    return to_list_array(
        values[is_first],
        np.searchsorted(row_indices[is_first], np.arange(num_rows + 1)),
    )
