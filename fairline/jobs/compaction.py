"""Compact the small files that frequent and late loads leave in bronze, preserving every row."""

from collections import defaultdict
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, regexp_extract
from pyspark.sql.types import StructType

from fairline.jobs.ingest import bronze
from fairline.session import run_concurrently
from fairline.sources import files
from fairline.sources.feeds import FEEDS
from fairline.sources.warehouse import (
    ORIGIN_LOAD_COLUMN,
    AppendOnlyTable,
    Warehouse,
    partition_checksums,
    new_load_id,
    partition_folder,
)

TARGET_FILE_BYTES = 128 << 20

# Prefix of the load IDs written by compaction.
COMPACTED_PREFIX = "compacted-"

_DATA_FILE_PATTERN = r"load_id=([^/]+)/snapshot_date=([^/]+)/[^/]+$"


def list_data_files(table: AppendOnlyTable) -> DataFrame:
    """List a bronze table's files: relative ``name``, ``load_id``, ``snapshot_date``, ``length``."""
    if not files.exists(table.spark, table.path):
        listing = table.spark.createDataFrame([], "path string, length bigint").limit(0)
    else:
        listing = table.spark.read.load(
            table.path, "binaryFile", recursiveFileLookup=True
        )
    relative_path = regexp_extract("path", _DATA_FILE_PATTERN, 0).alias("name")
    return listing.select(relative_path, *_parse_partition_values("path"), "length")


def compact(
    table: AppendOnlyTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact files under half of ``target_bytes`` by date, and return the dates rewritten.

    A date is skipped unless it has multiple small files, at least one added since the last
    compaction. The compacted files replace the originals in a single swap once their checksums
    match. All columns are preserved, and each row records its original load ID so that streams
    count it once. Compaction must not overlap with a load or an unfinished streaming micro-batch.

    Dates are compacted concurrently. Rows are copied to the new files without sorting.
    """
    table.swaps.complete()
    small_files = list_data_files(table).filter(2 * col("length") < target_bytes)
    is_new = ~col("load_id").startswith(COMPACTED_PREFIX)
    date_status = small_files.groupBy("snapshot_date").agg(
        ((count("*") > 1) & bool_or(is_new)).alias("due")
    )
    files_to_compact = small_files.join(
        date_status.filter("due"), "snapshot_date", "left_semi"
    ).collect()
    files_by_date = defaultdict(list)
    for file in files_to_compact:
        files_by_date[file.snapshot_date].append(file)
    if files_to_compact:
        relative_paths = [file.name for file in files_to_compact]
        load_id = COMPACTED_PREFIX + new_load_id()
        staging_dir = table.swaps.new_stage()
        source_df = _read_files(table, relative_paths)
        output_dir = f"{staging_dir}/load_id={load_id}"

        def compact_partition(day: date) -> None:
            partition_df = _read_files(
                table, [file.name for file in files_by_date[day]], source_df.schema
            )
            num_files = max(
                1, round(sum(file.length for file in files_by_date[day]) / target_bytes)
            )
            output_df = _one_task_per_file(
                _with_lineage(partition_df).drop("snapshot_date"), num_files
            )
            output_df.write.parquet(
                f"{output_dir}/{partition_folder('snapshot_date', day)}"
            )

        parallelism = table.spark.sparkContext.defaultParallelism
        run_concurrently(
            table.spark,
            *(partial(compact_partition, day) for day in files_by_date),
            at_once=parallelism,
        )
        expected_df = _with_lineage(source_df)
        compacted_df = (
            table.spark.read.schema(expected_df.schema)
            .parquet(output_dir)
            .select(expected_df.columns)
        )
        expected_checksums, actual_checksums = partition_checksums(
            [expected_df, compacted_df], "snapshot_date"
        )
        if expected_checksums != actual_checksums:
            raise RuntimeError(
                f"the merged files of {table.path} hold other rows; nothing changed"
            )
        table.swaps.commit(staging_dir, load_id, relative_paths)
    return sorted(files_by_date)


def compact_bronze(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, list[date]]:
    """Compact both bronze tables, and return the dates rewritten in each."""
    jobs = (partial(compact, bronze(warehouse, feed), target_bytes) for feed in FEEDS)
    dates_per_feed = run_concurrently(warehouse.spark, *jobs)
    return {
        feed.bronze_table: dates
        for feed, dates in zip(FEEDS, dates_per_feed, strict=True)
    }


def _parse_partition_values(path_col: str) -> tuple[Column, Column]:
    load_id, day = (
        regexp_extract(path_col, _DATA_FILE_PATTERN, group) for group in (1, 2)
    )
    return load_id.alias("load_id"), day.try_cast("date").alias("snapshot_date")


def _read_files(
    table: AppendOnlyTable, relative_paths: list[str], schema: StructType | None = None
) -> DataFrame:
    reader = (
        table.spark.read.schema(schema)
        if schema
        else table.spark.read.option("mergeSchema", True)
    )
    return reader.parquet(*(f"{table.path}/{path}" for path in relative_paths))


def _with_lineage(df: DataFrame) -> DataFrame:
    load_id, day = _parse_partition_values("_metadata.file_path")
    origin_load_id = (
        coalesce(ORIGIN_LOAD_COLUMN, load_id)
        if ORIGIN_LOAD_COLUMN in df.columns
        else load_id
    )
    return df.withColumns({ORIGIN_LOAD_COLUMN: origin_load_id, "snapshot_date": day})


def _one_task_per_file(df: DataFrame, num_files: int) -> DataFrame:
    """Resize ``df`` to ``num_files`` partitions, shuffling only if it has fewer than that."""
    if num_files > 1 and df.rdd.getNumPartitions() < num_files:
        return df.repartition(num_files)
    return df.coalesce(num_files)
