"""Helpers for sizing partitions and mitigating data skew."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Up to this many partitions, Spark streams shuffle output to disk; above it, rows are buffered.
STREAMING_SHUFFLE_PARTITIONS = 200

# Partitions may exceed their target size by this factor to stay within the streaming shuffle limit.
MAX_OVERFILL_FACTOR = 4


def estimate_num_partitions(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Estimate the shuffle partition count that gives each partition about ``target_size``.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, which is a poor measure for
    nested or repetitive rows.
    """
    ideal_partitions = math.ceil(total_size / target_size)
    num_partitions = max(
        min(ideal_partitions, STREAMING_SHUFFLE_PARTITIONS),
        math.ceil(ideal_partitions / MAX_OVERFILL_FACTOR),
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join in a way that lets AQE split a hot key of ``df`` across tasks.

    Spark skips skew join optimization when a downstream step on the same key could reuse the join's
    partitioning, leaving the hot key in one task. Adding a hash of the key to the join keys
    prevents that reuse. The downstream step then aggregates each split separately and shuffles only
    the partial results.
    """
    left, right = (
        side.withColumn("_key_hash", F.hash(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` only if its scan has too few partitions to use half the cores.

    A few compressed megabytes are read as a single task but may contain millions of quotes.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )
