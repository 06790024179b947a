"""Row numbering, ranking and top-k operators that avoid sorting a whole group in one task."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from fairline.functions.columns import ColumnOrName
from fairline.session import reliable_checkpoint, materialize

# Low bits of monotonically_increasing_id() that hold the row number; the rest is the partition ID.
ROW_BITS = 33


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_global_row_number(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort ``df`` and prepend a ``position`` column of consecutive row numbers starting at 1.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions.
    A materialized unique ID breaks ties, so rows with equal sort keys can span many partitions.
    The sorted rows are checkpointed so that counting and numbering see the same range bounds.
    """
    monotonic_id = monotonically_increasing_id()
    indexed_df = materialize(df.withColumn("_id", monotonic_id))
    sorted_df = reliable_checkpoint(
        indexed_df.orderBy(*order, "_id").withColumn("_id", monotonic_id)
    )
    partition_id = shiftright("_id", ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    position = offset + col("_id").bitwiseAND((1 << ROW_BITS) - 1)
    return sorted_df.select(position.alias("position"), *df.columns)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based ``position``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark limits each
    group to ``k`` rows per task before the shuffle, so a skewed group costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_k_df = df.withColumn("position", row_number).filter(col("position") <= k)
    return top_k_df.withColumn("position", col("position").cast("bigint"))


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's greatest row by ``order``, then by the other columns. Nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    greatest_df = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_row")
    )
    return greatest_df.select(*keys, "_row.*").select(df.columns)


def with_rank(df: DataFrame, group_cols: Sequence[str], score_col: str) -> DataFrame:
    """Add the rank ``standing``: 1 plus the count of the group's rows with a higher non-null score.

    The window runs over one row per distinct score, so for rounded prices it stays small regardless
    of group size. ``df`` is read twice.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc(score_col))
    rank = F.sum("count").over(window) - col("count") + 1
    counts_df = df.groupBy(*group_cols, score_col).count()
    return df.join(
        counts_df.select(*group_cols, score_col, rank.alias("standing")),
        [*group_cols, score_col],
    )
