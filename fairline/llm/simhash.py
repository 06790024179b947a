"""Near-duplicate detection by 64-bit SimHash and multi-index hashing.

Fingerprints are split into segments, each the key of one hash table. Two fingerprints within
Hamming distance d differ by at most d // segments bits in some segment. Each fingerprint probes
that small Hamming ball in every table, and candidates are verified on the full distance (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Only distinct
fingerprints are indexed, and hot buckets are linked without enumerating pairs or losing matches.

Fingerprint joins are hinted as sort-merge joins. Spark estimates size from the small files and
would otherwise broadcast them, even the probes, which take over 100 times that space in the memory
of a single process.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
)

from fairline.functions.columns import ColumnOrName
from fairline.llm.arrays import release_memory_after
from fairline.llm.frames import (
    join_document_results,
    document_key,
    finish_pass,
    long_array_literal,
    null_to_empty,
)
from fairline.operators.graph import connected_components
from fairline.operators.skew import skew_join
from fairline.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENT_BITS = 32
SEGMENT_SHIFTS = (0, SEGMENT_BITS)
# Buckets with more fingerprints than this are handled by ``_link_hot_buckets``.
CROWDED = 512
SHINGLES_PER_CHUNK = 1 << 16

_BUCKET_KEYS = ["shift", "segment"]


def simhash(text: ColumnOrName, shingle: int = SHINGLE_WORDS) -> Column:
    """Compute a full text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, ASCII-lowercased and joined with a single space. Every
    occurrence of a shingle counts. A text with fewer than ``shingle`` words forms one shingle. A
    null text or one without words hashes to zero.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = zip(
            *(islice(words, i, None) for i in range(min(shingle, len(words))))
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while chunk := b"".join(islice(hashes, SHINGLES_PER_CHUNK)):
            bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.int32)
            num_shingles += len(bits)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    @arrow_udf("bigint")
    def simhash_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in release_memory_after(batches):
            packed = b"".join(compute_fingerprint(value.as_py()) for value in texts)
            yield pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return simhash_texts(null_to_empty(text).cast("binary"))


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = CROWDED,
) -> DataFrame:
    """Return (``node``, ``other``) edges that connect similar distinct ``fingerprint`` values.

    Every edge spans at most ``max_distance`` bits, and any two values within that Hamming distance
    are connected, directly or transitively.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("the distance must be from 0 to 7 bits")
    shift = explode(lit(list(SEGMENT_SHIFTS)))
    entries_df = fingerprints_df.select("fingerprint", shift.alias("shift"))
    entries_df = entries_df.withColumn("segment", _extract_segment(col("shift")))
    hot_buckets_df = materialize(
        entries_df.groupBy(_BUCKET_KEYS)
        .count()
        .filter(col("count") > hot_bucket_threshold)
        .select(_BUCKET_KEYS)
    )

    # Probe each pair of buckets in one direction only, from the greater segment value.
    probes_df = entries_df.withColumn(
        "flips", explode(_hamming_ball_masks(max_distance // len(SEGMENT_SHIFTS)))
    )
    probe_segment = col("segment").bitwiseXOR(col("flips"))
    probes_df = probes_df.filter(probe_segment <= col("segment")).withColumn(
        "segment", probe_segment
    )

    no_hot_buckets = hot_buckets_df.isEmpty()
    index_df = (
        entries_df
        if no_hot_buckets
        else materialize(entries_df.join(hot_buckets_df, _BUCKET_KEYS, "left_anti"))
    )
    index_df = index_df.withColumnRenamed("fingerprint", "other")
    distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
    edges_df = probes_df.join(index_df.hint("merge"), _BUCKET_KEYS).filter(
        distance.between(1, max_distance)
    )
    edges_df = edges_df.select(col("fingerprint").alias("node"), "other")
    if no_hot_buckets:
        return edges_df
    hot_dfs = (
        df.join(hot_buckets_df, _BUCKET_KEYS, "left_semi")
        for df in (entries_df, probes_df)
    )
    return edges_df.unionByName(_link_hot_buckets(*hot_dfs, max_distance))


def mark_near_duplicates(
    docs_df: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, so all
    documents without words share a cluster. Null ids are clustered too, but ``component_id`` is
    null only if every id in the cluster is. Duplicate rows are preserved, and empty input gives
    empty output.
    """
    clusters_df = _cluster_documents(docs_df, shingle, max_distance)
    return join_document_results(
        docs_df,
        clusters_df,
        lambda result: {
            "fingerprint": result["fingerprint"],
            "component_id": result["first"]["id"],
        },
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per ``mark_near_duplicates`` cluster, with its columns unchanged.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text.
    Texts are shuffled once. Only rows with the same id and text then need a sort to deduplicate.
    """
    representatives_df = _cluster_documents(docs_df, shingle, max_distance).filter(
        "document = first.document"
    )
    representatives_df = finish_pass(representatives_df.select("document", "count"))
    keyed_df = docs_df.select(
        document_key().alias("document"), struct("*").alias("row")
    )
    retained_df = skew_join(
        keyed_df, representatives_df.hint("shuffle_hash"), "document"
    )
    deduplicated_df = retained_df.filter("count > 1").dropDuplicates(["document"])
    return retained_df.filter("count = 1").unionByName(deduplicated_df).select("row.*")


def _cluster_documents(
    docs_df: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    """Return each ``document``, its row ``count``, ``fingerprint`` and cluster's ``first`` member."""
    fingerprint = simhash("text", shingle).alias("fingerprint")
    document = document_key().alias("document")
    fingerprints_df = docs_df.select(document, "doc_id", fingerprint)
    fingerprints_df = finish_pass(
        fingerprints_df.groupBy(fingerprints_df.columns).count()
    )
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), col("doc_id").alias("id"), "document"
    )
    nodes_df = finish_pass(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components_df = connected_components(
        link_fingerprints(nodes_df, max_distance), groups=[]
    )
    components_df = components_df.withColumnRenamed("node", "fingerprint")
    linked_df = materialize(nodes_df.join(components_df.hint("merge"), "fingerprint"))
    leaders_df = linked_df.groupBy("component").agg(F.min("first").alias("leader"))
    node_leaders_df = skew_join(
        linked_df.drop("first"), leaders_df.hint("merge"), "component"
    )
    representatives_df = nodes_df.join(
        node_leaders_df.hint("merge"), "fingerprint", "left"
    )
    representatives_df = materialize(
        representatives_df.select(
            "fingerprint", coalesce("leader", "first").alias("first")
        )
    )
    return skew_join(
        fingerprints_df.drop("doc_id"), representatives_df.hint("merge"), "fingerprint"
    )


def _link_hot_buckets(
    entries_df: DataFrame, probes_df: DataFrame, max_distance: int
) -> DataFrame:
    """Link the probes of hot buckets to their entries at a fixed cost per fingerprint.

    Both sides enumerate Hamming balls in the other segment, with radii that sum to the remaining
    distance. Two fingerprints match if and only if their balls intersect. All fingerprints that
    share a point are within ``max_distance`` of that point's smallest entry, so linking them to it
    gives the same connected components as linking all pairs.
    """
    entry_radius = max_distance // 2

    def explode_points(df: DataFrame, masks: Column) -> DataFrame:
        exploded_df = df.repartition("fingerprint").withColumn("move", explode(masks))
        point = _extract_segment(SEGMENT_BITS - col("shift")).bitwiseXOR(col("move"))
        return exploded_df.select(
            *_BUCKET_KEYS, point.alias("point"), col("fingerprint").alias("node")
        )

    min_entries_df = (
        explode_points(entries_df, _hamming_ball_masks(entry_radius))
        .groupBy(*_BUCKET_KEYS, "point")
        .agg(F.min("node").alias("other"))
    )
    probe_masks = array(
        *(
            _hamming_ball_masks(max_distance - entry_radius - num_flips)
            for num_flips in range(entry_radius + 1)
        )
    )
    probe_points_df = explode_points(probes_df, probe_masks[bit_count("flips")])
    matches_df = probe_points_df.join(
        min_entries_df.hint("merge"), [*_BUCKET_KEYS, "point"]
    )
    return matches_df.filter("node != other").select("node", "other")


def _extract_segment(shift: Column) -> Column:
    shifted = call_function("shiftrightunsigned", col("fingerprint"), shift)
    return shifted.bitwiseAND((1 << SEGMENT_BITS) - 1)


def _hamming_ball_masks(radius: int) -> Column:
    """Return all XOR masks that flip at most ``radius`` bits of a segment."""
    bits = [1 << bit for bit in range(SEGMENT_BITS)]
    return long_array_literal(
        sum(c) for count in range(radius + 1) for c in combinations(bits, count)
    )
