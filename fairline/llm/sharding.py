"""Sharding by weighted rendezvous hashing, using only DataFrame operations.

Each shard gets an exponentially distributed score for a record's key, with the shard's weight as
the rate, and the lowest score wins (Schindelhauer and Schomaker, "Weighted distributed hash
tables", 2005). A score depends only on the key and the shard. Adding a shard or increasing its
weight therefore only moves records into that shard, and removing one only moves its own records.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from fairline.functions.columns import ColumnOrName, as_column
from fairline.llm.frames import unique_column_name

# Approximate number of cells (hash ranges) per shuffle partition, to balance row numbering tasks.
CELLS_PER_PARTITION = 16


def equal_weights(num_shards: int) -> dict[int, float]:
    """Return uniform weights for shards numbered from 0."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: ColumnOrName, weights: Mapping[int, float]) -> Column:
    """Return the shard for ``key``. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so integer width does not matter. All nulls count as the same key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    key_string = as_column(key).cast("string")

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_string, shard), 12) + 0.5) / 2.0**52
        return struct((-log(uniform) / weight).alias("wait"), shard.alias("shard"))

    scores = zip_with(
        lit(list(weights)), lit([float(w) for w in weights.values()]), score_shard
    )
    return array_min(scores)["shard"]


def assign_shards(
    df: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same ``key`` share a shard. Slots are ordered by a hash of ``id_cols``, which is
    pseudorandom but deterministic and spreads even a hot key across all tasks. Rows with equal
    ``id_cols``, such as duplicates or nulls, get consecutive slots. Empty input gives empty output.
    """
    order_col, cell_col, start_col = (
        unique_column_name(df, name) for name in ("_order", "_cell", "_start")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell_bits = max(
        1, (CELLS_PER_PARTITION * num_partitions // len(weights)).bit_length()
    )
    id_hash = xxhash64(*(col(name).cast("string") for name in id_cols))
    sharded_df = df.withColumns(
        {order_col: id_hash, "shard": shard_for_key(key, weights)}
    )
    sharded_df = sharded_df.withColumn(cell_col, shiftright(order_col, 64 - cell_bits))

    # A cell is a hash range. Number rows within each cell, then add the preceding cells' row count.
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(cell_col)
    ) - col("count")
    starts_df = (
        sharded_df.groupBy("shard", cell_col)
        .count()
        .select("shard", cell_col, preceding_count.alias(start_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", cell_col).orderBy(order_col, *id_cols)
    )
    indexed_df = sharded_df.join(starts_df, ["shard", cell_col]).withColumn(
        "slot", col(start_col) + row_number - 1
    )
    return indexed_df.drop(order_col, cell_col, start_col)


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output to a new path, partitioned by shard, and read it back."""
    sharded_df.write.parquet(path, partitionBy="shard")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
