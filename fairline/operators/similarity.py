"""Exact similarity joins that avoid comparing all pairs within a group.

The joins use prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search",
2007). Each item's features are sorted by ascending frequency. Two items can only reach the
threshold if they share one of their first few features, so only that prefix is used for join keys.

Each join takes two subsets of the same ``index_features`` table, in which ``name`` is unique
within its group. It returns ``name`` (left), ``other_name`` (right) and their ``similarity``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    expr,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fairline.functions.numbers import TOLERANCE
from fairline.operators.ranking import union_by_name
from fairline.session import materialize

# Items that share a feature are salted into buckets of about this size to spread them across tasks.
ITEMS_PER_PORTION = 500

# Number of 64-bit words in the bitmap signature of a feature set.
SIGNATURE_WORDS = 4

# Matches at this threshold are cheap to find, and matched items skip the lower-threshold search.
CLOSE_MATCH_THRESHOLD = 0.7

# Squared L2 norm of an item's vector.
_SQUARED_NORM_SQL = (
    "aggregate(features, 0D, (sum, f) -> sum + f.weight * f.weight / f.frequency)"
)


def index_features(features: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Materialize one row per item with its ``features`` as 64-bit hashes, rarest in group first.

    The input has one row per item and distinct ``feature``, plus a positive ``weight`` for cosine
    similarity. The remaining columns identify the item.
    """
    feature_cols = [name for name in ("feature", "weight") if name in features.columns]
    item_cols = [name for name in features.columns if name not in feature_cols]
    hashed_df = features.withColumn("feature", xxhash64("feature"))
    frequency_df = hashed_df.groupBy(*groups, "feature").agg(
        count("*").alias("frequency")
    )
    sorted_features = sort_array(
        collect_list(struct("frequency", *feature_cols))
    ).alias("features")
    return materialize(
        hashed_df.join(frequency_df, [*groups, "feature"])
        .groupBy(item_cols)
        .agg(sorted_features)
    )


def _prefix_filter_join(
    left: DataFrame,
    right: DataFrame,
    groups: Sequence[str],
    length: Column,
    *extra_fields: str,
) -> DataFrame:
    """Generate one candidate pair for each feature shared by two items' prefixes of ``length``.

    Structs ``a`` and ``b`` hold each item's name, its ``extra_fields`` and the feature's ``rank``
    within that item.
    """

    def build_postings(items: DataFrame, side: str, salt_sql: str) -> DataFrame:
        item_struct = expr(f"struct({', '.join(['name', *extra_fields])}) AS item")
        return (
            items.select(
                *groups, item_struct, F.slice("features", 1, length).alias("prefix")
            )
            .selectExpr("*", "posexplode(prefix) AS (rank, entry)")
            .withColumn("portions", ceil(col("entry.frequency") / ITEMS_PER_PORTION))
            .withColumn(side, col("item").withField("rank", col("rank")))
            .selectExpr(*groups, "entry.feature", f"{salt_sql} AS portion", side)
        )

    join_keys = [*groups, "feature", "portion"]
    salted_df = build_postings(left, "a", "pmod(xxhash64(item.name), portions)")
    replicated_df = build_postings(right, "b", "explode(sequence(0, portions - 1))")
    # Fix the partition count: Spark sizes tasks by input bytes, but the cost depends on pair count.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_df.repartition(num_partitions, *join_keys).join(
        replicated_df, join_keys
    )


def jaccard_pairs(
    left: DataFrame, right: DataFrame, groups: Sequence[str], threshold: float
) -> DataFrame:
    """Return pairs with Jaccard similarity of at least ``threshold``, possibly with duplicates."""
    num_features = size("features")
    prefix_length = (
        num_features - ceil(num_features * threshold - TOLERANCE) + 1
    ).cast("int")
    word_indices = range(SIGNATURE_WORDS)
    signature_exprs = (f"""aggregate(features.feature, 0L, (bits, f) -> IF(
            pmod(f div 64, {SIGNATURE_WORDS}) = {word}, bits | shiftleft(1L, int(f & 63)), bits
        )) AS bits{word}""" for word in word_indices)
    extra_fields = (
        "size(features) AS size",
        "features.feature AS features",
        *signature_exprs,
    )

    # Two cheap bounds prune most candidates before the intersection. Positional filter: both items
    # need enough features left from their first shared one. Bitmap filter: each differing signature
    # bit implies an unshared feature.
    total_size = expr("a.size + b.size")
    min_overlap = total_size * (threshold / (1 + threshold)) - TOLERANCE
    hamming_distance = expr(
        " + ".join(f"bit_count(a.bits{w} ^ b.bits{w})" for w in word_indices)
    )
    overlap = size(array_intersect("a.features", "b.features"))
    return (
        _prefix_filter_join(left, right, groups, prefix_length, *extra_fields)
        .filter(expr("least(a.size - a.rank, b.size - b.rank)") >= min_overlap)
        .filter(hamming_distance <= total_size - 2 * min_overlap)
        .filter(overlap >= min_overlap)
        .withColumn("similarity", overlap / (total_size - overlap))
        .selectExpr(*groups, "a.name", "b.name AS other_name", "similarity")
    )


def best_jaccard_matches(
    left: DataFrame, right: DataFrame, groups: Sequence[str], threshold: float
) -> DataFrame:
    """Return each left item's best match in ``jaccard_pairs``, breaking ties by smallest name."""

    def find_best_matches(items: DataFrame, min_similarity: float) -> DataFrame:
        best_name = expr(
            "min_by(other_name, struct(-similarity, other_name)) AS other_name"
        )
        pairs = jaccard_pairs(items, right, groups, min_similarity)
        return pairs.groupBy(*groups, "name").agg(
            best_name, F.max("similarity").alias("similarity")
        )

    close_matches = materialize(
        find_best_matches(left, max(CLOSE_MATCH_THRESHOLD, threshold))
    )
    return union_by_name(
        [
            close_matches,
            find_best_matches(
                left.join(close_matches, [*groups, "name"], "left_anti"), threshold
            ),
        ]
    )


def cosine_pairs(
    left: DataFrame, right: DataFrame, groups: Sequence[str], threshold: float
) -> DataFrame:
    """Return distinct pairs whose ``cosine_similarities`` score is at least ``threshold``."""
    dfs_with_norm = (
        items.withColumn("energy", expr(_SQUARED_NORM_SQL)) for items in (left, right)
    )
    # The prefix ends once the norm of the remaining suffix is too small to reach the threshold.
    prefix_length = expr(f"""aggregate(
        features,
        named_struct('length', 0, 'rest', energy),
        (walk, f) -> named_struct(
            'length', walk.length + int(walk.rest >= energy * {threshold**2 - TOLERANCE:.17e}),
            'rest', walk.rest - f.weight * f.weight / f.frequency
        ),
        walk -> walk.length
    )""")
    candidates = _prefix_filter_join(*dfs_with_norm, groups, prefix_length)
    pairs = candidates.selectExpr(*groups, "a.name", "b.name AS other_name")
    return cosine_similarities(pairs, left, right, groups).filter(
        col("similarity") >= threshold
    )


def cosine_similarities(
    pairs: DataFrame, left: DataFrame, right: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Compute the cosine similarity of each distinct (``name``, ``other_name``) pair.

    Each weight is first divided by the square root of the number of items in the group that have
    the feature, so rare features contribute most.
    """
    left, right = (
        items.withColumn("energy", expr(_SQUARED_NORM_SQL)) for items in (left, right)
    )
    unit_vector_sql = """map_from_arrays(
        features.feature, transform(features, f -> f.weight / sqrt(f.frequency * energy))
    )"""
    left_vectors = left.selectExpr(*groups, "name", f"{unit_vector_sql} AS x")
    right_vectors = right.selectExpr(
        *groups, "name AS other_name", f"{unit_vector_sql} AS y"
    )
    products_sql = (
        "map_values(map_zip_with(x, y, (feature, u, v) -> coalesce(u * v, 0)))"
    )
    cosine_sql = (
        f"least(aggregate({products_sql}, 0D, (sum, product) -> sum + product), 1)"
    )
    return (
        pairs.select(*groups, "name", "other_name")
        .distinct()
        .join(left_vectors, [*groups, "name"])
        .join(right_vectors, [*groups, "other_name"])
        .selectExpr(*groups, "name", "other_name", f"{cosine_sql} AS similarity")
    )
