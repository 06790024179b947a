"""Per-document token counts for flat token files that have no index.

A token file is an array of fixed-width ids in which a separator terminates each document. Blocks
are searched for separators independently. A prefix scan over per-block summaries then gives each
block the number of preceding documents and the start of the document that continues into it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
)

from fairline.llm.arrays import to_list_array
from fairline.llm.storage import list_files, open_file
from fairline.session import materialize

BLOCK_TOKENS = 1 << 21
BLOCKS_PER_TASK = 32


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    token_dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files at or under ``path``.

    ``token_dtype`` is the NumPy dtype of the ids. ``document`` is the zero-based index within the
    ``file``, ``first_token`` is the start offset, and ``n_tokens`` excludes the separator.
    Consecutive separators produce an empty document. Tokens after the last separator form a
    document with ``terminated`` set to false. A document may span any number of blocks, but not
    files. Trailing bytes that do not fill an id are ignored, and an empty file or directory
    produces no rows.
    """
    dtype = np.dtype(token_dtype)
    if block_tokens < 1 or not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(
            "a block needs a token, and the separator must fit the token type"
        )

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                start_byte, stop_byte = (
                    dtype.itemsize * block[key] for key in ("start", "stop")
                )
                with open_file(block["file"]) as file:
                    tokens = np.frombuffer(
                        file.read_at(stop_byte - start_byte, start_byte), dtype
                    )
                ends = np.flatnonzero(tokens == separator) + block["start"]
                ends_array = to_list_array(ends, np.array([0, len(ends)]))
                yield batch[i : i + 1].append_column("ends", ends_array)

    schema = (
        "file string, start bigint, stop bigint, is_last boolean, ends array<bigint>"
    )
    blocks = _split_into_blocks(list_files(spark, path), dtype.itemsize, block_tokens)
    return _merge_block_documents(
        materialize(blocks.mapInArrow(find_separators, schema))
    )


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Split files into token ranges, repartitioned so that a large file is read in parallel."""
    file_sizes = files.selectExpr("file", f"length div {token_bytes} AS tokens").filter(
        "tokens > 0"
    )
    starts = sequence(lit(0), col("tokens") - 1, lit(block_tokens))
    stop = least(col("start") + block_tokens, "tokens")
    blocks = file_sizes.withColumn("start", explode(starts)).select(
        "file", "start", stop.alias("stop"), (stop == col("tokens")).alias("is_last")
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(blocks.count() / BLOCKS_PER_TASK))
    return blocks.repartition(num_partitions, "file", "start")


def _merge_block_documents(blocks: DataFrame) -> DataFrame:
    summaries = blocks.select(
        "file",
        "start",
        size("ends").alias("found"),
        array_max("ends").alias("last_end"),
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = summaries.select(
        "file",
        "start",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    # Pair each separator with the previous one. The last pair is the block's unterminated document.
    pairs = arrays_zip(
        array_prepend("ends", col("end_before")).alias("previous"), "ends"
    )
    documents = blocks.join(block_offsets, ["file", "start"]).select(
        "file",
        "stop",
        "is_last",
        "documents_before",
        posexplode(pairs).alias("number", "pair"),
    )
    start = col("pair.previous") + 1
    end = col("pair.ends")
    return documents.filter(
        end.isNotNull() | (col("is_last") & (start < col("stop")))
    ).select(
        "file",
        (col("documents_before") + col("number")).alias("document"),
        start.alias("first_token"),
        (coalesce(end, "stop") - start).alias("n_tokens"),
        end.isNotNull().alias("terminated"),
    )
