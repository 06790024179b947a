"""Run streaming queries over the data that has arrived since their last checkpoint.

Jobs keep their state in tables instead of watermarked operators because late rows must never be
dropped. Spark replays an unfinished micro-batch on restart. The replay reuses the same load id,
which makes its writes idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring_index

from fairline.sources.warehouse import Warehouse


def batch_number(load_id_column: str) -> Column:
    """Extract the micro-batch id from a load id column."""
    return substring_index(load_id_column, "-", -1).cast("bigint")


def run_available_now(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call ``process_batch(batch_df, load_id)`` on each new micro-batch of the stream, then stop."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=warehouse.path("progress", name)).awaitTermination()
