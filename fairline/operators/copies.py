"""Aggregate duplicate wide rows while keeping partition sizes bounded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fairline.operators.ranking import union_by_name
from fairline.operators.skew import estimate_num_partitions

BYTES_PER_TASK = 64 << 20

# How many of the most frequent keys to check for having too many duplicates to shuffle directly.
MAX_HOT_KEYS = 1_000


def aggregate_duplicates(
    df: DataFrame,
    key_cols: Sequence[str],
    *agg_exprs: Column,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Return one row per distinct key, with ``agg_exprs`` computed over its duplicates.

    A plain ``groupBy`` first holds all distinct rows of a scan task in memory, at many times their
    on-disk size. This shuffles first instead, choosing the partition count from the estimated data
    size. Only hot keys, with more rows than an average partition, are pre-aggregated before the
    shuffle. Hashes and estimates only affect routing; ``key_cols`` are compared in full. ``df`` is
    read more than once.
    """
    hashed_df = df.withColumn("_mark", xxhash64(*key_cols))
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in df.schema
    )
    top_k_expr = expr(f"approx_top_k(_mark, {MAX_HOT_KEYS})")
    row_count, total_bytes, top_hashes = hashed_df.agg(
        F.count("*"), F.sum(row_bytes), top_k_expr
    ).first()
    num_partitions = estimate_num_partitions(
        df.sparkSession, total_bytes or 0, bytes_per_task
    )
    hot_hashes = [
        key_hash
        for key_hash, count in top_hashes or ()
        if count > max(1, row_count / num_partitions)
    ]
    is_hot_key = col("_mark").isin(hot_hashes)
    branches = [hashed_df.filter(~is_hot_key).repartition(num_partitions, "_mark")]
    if hot_hashes:
        branches.append(hashed_df.filter(is_hot_key))
    return union_by_name(
        branch.groupBy("_mark", *key_cols).agg(*agg_exprs) for branch in branches
    ).drop("_mark")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("bigint")
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    else:
        return lit(8)
    return coalesce(payload_bytes, lit(0)) + 16
