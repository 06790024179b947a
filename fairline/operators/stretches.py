"""Split per-key histories into bounded partitions, in one shuffle that later steps can reuse.

The ``stretch`` column identifies the part of a key's history assigned to one task: the full history
for most keys, or a single time bucket for hot keys that are too large for one task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from fairline.functions.times import HOUR, time_bucket
from fairline.operators.skew import estimate_num_partitions
from fairline.session import materialize

# Sentinel ``stretch`` value for keys that are not split. Never collides with a real time bucket.
UNSPLIT_BUCKET = -1

# Keys that exceed this fraction of a task's target load are split by time bucket.
HOT_KEY_SHARE = 0.25


def partition_by_time_bucket(
    df: DataFrame,
    key: str,
    time_col: str,
    items_col: str,
    items_per_task: int,
    lookup_df: DataFrame | None = None,
    bucket_width: timedelta = HOUR,
) -> DataFrame:
    """Add ``stretch`` and repartition by it and ``key``, weighting rows by ``items_col`` length.

    Rows are shuffled with their item arrays still nested. Windows and aggregations keyed on both
    columns need no further shuffle. ``lookup_df`` must have one row per key and is inner-joined
    without reshuffling ``df``, which is read twice. Only hot keys, a few per task, are broadcast.
    """
    bucket_bounds = (
        time_bucket(agg_func(time_col), bucket_width) for agg_func in (F.min, F.max)
    )
    agg_exprs = F.sum(array_size(items_col)).alias("_items"), array(
        *bucket_bounds
    ).alias("_ends")
    key_stats_df = materialize(df.groupBy(key).agg(*agg_exprs))
    num_partitions = estimate_num_partitions(
        df.sparkSession,
        key_stats_df.agg(F.sum("_items")).first()[0] or 0,
        items_per_task,
    )
    hot_keys_df = broadcast(
        key_stats_df.filter(col("_items") > HOT_KEY_SHARE * items_per_task).drop(
            "_items"
        )
    )

    bucket = when(isnull("_ends"), UNSPLIT_BUCKET).otherwise(
        time_bucket(time_col, bucket_width)
    )
    bucketed_df = df.join(hot_keys_df, key, "left").withColumn(
        "stretch", coalesce(bucket, lit(UNSPLIT_BUCKET))
    )
    partitioned_df = bucketed_df.drop("_ends").repartition(
        num_partitions, key, "stretch"
    )
    if lookup_df is None:
        return partitioned_df
    all_buckets = coalesce(
        sequence(col("_ends")[0], col("_ends")[1]), array(lit(UNSPLIT_BUCKET))
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, key, "left")
        .withColumn("stretch", explode(all_buckets))
        .drop("_ends")
    )
    # Without distinct() between this shuffle and the join, Spark resets the partition count.
    copartitioned_df = replicated_df.repartition(
        num_partitions, key, "stretch"
    ).distinct()
    return partitioned_df.join(copartitioned_df.hint("shuffle_hash"), [key, "stretch"])
