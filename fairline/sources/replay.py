"""Backfill incremental jobs by replaying historical data in arrival order."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fairline.functions.times import EPOCH, utc_literal
from fairline.session import run_concurrently
from fairline.sources.warehouse import AppendOnlyTable

NUM_REPLAY_BATCHES = 3


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal time ranges of the non-null ``arrival_col``.

    Each row appears unchanged in exactly one batch. Rows with the same arrival time share a batch.
    """
    min_ts, max_ts = (
        ts or EPOCH for ts in df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    )
    batches = []
    for i in range(1, num_batches):
        before_cutoff = col(arrival_col) < utc_literal(
            min_ts + (max_ts - min_ts) * i / num_batches
        )
        batches.append(df.filter(before_cutoff))
        df = df.filter(~before_cutoff)
    return [*batches, df]


def replay(
    inputs: Mapping[AppendOnlyTable, list[DataFrame]], *jobs: Callable[[], object]
) -> None:
    """Publish one batch to each table per round, running the jobs in order after each round.

    All batches are staged concurrently up front, but are not visible until published.
    """
    spark = next(iter(inputs)).spark
    rounds = list(zip(*inputs.values(), strict=True))
    writes = (
        partial(table.stage, df)
        for batches in rounds
        for table, df in zip(inputs, batches)
    )
    staged = iter(run_concurrently(spark, *writes))
    for _ in rounds:
        for table in inputs:
            table.publish(next(staged))
        for job in jobs:
            job()
