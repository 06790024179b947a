"""File-based warehouse tables, stored under ``<root>/<layer>/<name>``.

An ``AppendOnlyTable`` grows one load at a time. A ``Table`` is overwritten in full or by partition,
and supports one writer at a time. Writes take a ``load_id`` so that retries are idempotent.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from fairline.operators.ranking import union_by_name
from fairline.session import materialize, new_scratch_path
from fairline.sources import files
from fairline.sources.swaps import SwapManager

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "mode": "FAILFAST",
    },
}

# Column that records the original load id of a compacted row.
ORIGIN_LOAD_COLUMN = "origin_load_id"

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_load_id() -> str:
    """Generate a unique load id."""
    return uuid.uuid4().hex


def validate_path_segment(name: str) -> str:
    """Return ``name`` if it is a single safe path segment. This prevents path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(f"{name!r} must be letters and digits, joined by _ or -")
    return name


def partition_folder(column: str, value: object) -> str:
    """Return the partition directory name for a value that needs no escaping, such as a date."""
    return f"{column}={NULL_PARTITION if value is None else value}"


def collect_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column. Assumes only a few per calendar day."""
    return [row[0] for row in df.select(column).distinct().collect()]


def filter_partitions(df: DataFrame, column: str, values: Collection) -> DataFrame:
    """Filter to the given partitions with a predicate that allows partition pruning."""
    condition = col(column).isin([value for value in values if value is not None])
    return df.filter(condition | isnull(column) if None in values else condition)


def partition_checksums(dfs: Sequence[DataFrame], column: str) -> list[dict]:
    """Return the row count and an order-independent checksum per partition of each DataFrame."""
    row_hash = xxhash64(to_json(struct("*"), FORMAT_OPTIONS["json"])).cast(
        "decimal(20)"
    )
    hashed_dfs = (
        df.select(lit(index).alias("side"), column, row_hash.alias("digest"))
        for index, df in enumerate(dfs)
    )
    totals = (
        union_by_name(hashed_dfs)
        .groupBy("side", column)
        .agg(count("*"), F.sum("digest"))
        .collect()
    )
    return [
        {row[1]: row[2:] for row in totals if row.side == index}
        for index in range(len(dfs))
    ]


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table. Each load is a single directory that is published atomically.

    An ``indexed`` table maintains an index from each day to the loads that contain it, so reading
    one day does not require listing the table's full history.
    """

    spark: SparkSession
    path: str
    columns: str
    day_column: str | None = None
    format: str = "parquet"
    indexed: bool = False

    @property
    def swaps(self) -> SwapManager:
        """The swap manager that replaces files during compaction."""
        return SwapManager(self.spark, self.path)

    @property
    def schema(self) -> str:
        """The DDL schema: the declared columns followed by the partition columns."""
        day_field = f", {self.day_column} DATE" if self.day_column else ""
        return f"{self.columns}, load_id STRING{day_field}"

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` as one load. Does nothing if a load with this id already exists."""
        if not (load_id and files.exists(self.spark, self._folder(load_id))):
            self.publish(self.stage(df), load_id)

    def stage(self, df: DataFrame) -> str:
        """Write a load to a staging directory that readers ignore, and return its path."""
        staging_path = f"{self.path}/_pending-{new_load_id()}"
        writer = df.write.format(self.format).options(**FORMAT_OPTIONS[self.format])
        writer.save(staging_path, partitionBy=self.day_column)
        return staging_path

    def publish(self, staging_path: str, load_id: str | None = None) -> None:
        """Atomically make a staged load visible to readers."""
        load_path = self._folder(load_id or new_load_id())
        if self.indexed:
            self._index(staging_path, load_path.rpartition("/")[2])
        files.rename(self.spark, staging_path, load_path)

    def append_loads(self, df: DataFrame) -> None:
        """Append multiple new loads, identified by the ``load_id`` column, in a single write job."""
        staging_path = f"{self.path}/_pending-{new_load_id()}"
        partition_columns = ["load_id", self.day_column]
        writer = df.hint("rebalance", *partition_columns).write.options(
            **FORMAT_OPTIONS[self.format]
        )
        writer.save(staging_path, self.format, partitionBy=partition_columns)
        for name in files.names(self.spark, staging_path):
            self.publish(f"{staging_path}/{name}", name.removeprefix("load_id="))

    def days_of(self, load_id: str) -> list:
        """List the day partitions of a stored load."""
        return self._days_in(self._folder(load_id))

    def read(self) -> DataFrame:
        """Read all loads. Returns an empty DataFrame if there are none."""
        return self.swaps.read(lambda path: self._read_folders(path, [path]))

    def read_all_columns(self) -> DataFrame:
        """Read all loads with schema merging. Columns missing from a load are null."""
        try:
            return self.spark.read.load(self.path, self.format, mergeSchema=True)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.read()

    def read_load(self, load_id: str) -> DataFrame:
        """Read a single load."""
        return self._read_folders(self.path, [self._folder(load_id)]).drop("load_id")

    def read_days(self, days: Collection) -> DataFrame:
        """Read the given day partitions across all loads."""
        if not files.exists(self.spark, f"{self.path}/_days/_whole"):
            return filter_partitions(self.read(), self.day_column, days)
        paths = [
            f"{self.path}/{load_dir}/{day_dir}"
            for day_dir in {partition_folder(self.day_column, day) for day in days}
            for load_dir in files.names(self.spark, f"{self.path}/_days/{day_dir}")
        ]
        return self._read_folders(self.path, paths)

    def read_days_from(self, start_date: date) -> DataFrame:
        """Read the day partitions on or after ``start_date``."""
        if not files.exists(self.spark, f"{self.path}/_days/_whole"):
            return self.read().filter(col(self.day_column) >= start_date)
        days = self._days_in(f"{self.path}/_days")
        return self.read_days([day for day in days if day and day >= start_date])

    def stream(self) -> DataFrame:
        """Read the table as a stream. A load is never split across micro-batches."""
        return self.stream_with_origin().drop(ORIGIN_LOAD_COLUMN)

    def stream_with_origin(self) -> DataFrame:
        """Stream rows with their original load id, for tables where compaction redelivers rows."""
        files.ensure_dir(self.spark, self.path)
        schema = f"{ORIGIN_LOAD_COLUMN} STRING, {self.schema}"
        options = FORMAT_OPTIONS[self.format]
        df = self.spark.readStream.load(self.path, self.format, schema, **options)
        return df.withColumn(
            ORIGIN_LOAD_COLUMN, coalesce(ORIGIN_LOAD_COLUMN, "load_id")
        ).drop("load_id")

    def _folder(self, load_id: str) -> str:
        return f"{self.path}/load_id={validate_path_segment(load_id)}"

    def _days_in(self, path: str) -> list[date | None]:
        values = (name.partition("=")[2] for name in files.names(self.spark, path))
        return [
            None if day == NULL_PARTITION else date.fromisoformat(day) for day in values
        ]

    def _read_folders(self, base_path: str, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        options = FORMAT_OPTIONS[self.format]
        return self.spark.read.load(
            existing_paths, self.format, self.schema, basePath=base_path, **options
        )

    def _index(self, staging_path: str, load_dir: str) -> None:
        """Add a load to the day index. On first use, backfill the index for existing loads."""
        completion_marker = f"{self.path}/_days/_whole"
        load_paths = {load_dir: staging_path}
        if not files.exists(self.spark, completion_marker):
            load_paths |= {
                name: f"{self.path}/{name}"
                for name in files.names(self.spark, self.path)
            }
        for name, path in load_paths.items():
            for day_dir in files.names(self.spark, path):
                files.ensure_dir(self.spark, f"{self.path}/_days/{day_dir}/{name}")
        files.ensure_dir(self.spark, completion_marker)


@dataclass(frozen=True)
class Table:
    """A Parquet table updated by overwriting. A failed write leaves its contents unchanged."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None

    @property
    def swaps(self) -> SwapManager:
        """The swap manager that replaces stored data with staged data."""
        return SwapManager(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current contents. Returns an empty DataFrame before the first write."""
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).limit(0)
        stored_df = self.swaps.read(
            lambda path: self.spark.read.schema(self.schema).parquet(path)
        )
        return stored_df.select(self.schema.names)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the current contents of the given partitions."""
        return filter_partitions(self.read(), self.partition_by, values)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        staging_path = self._stage(df)
        self.swaps.commit(
            staging_path, new_load_id(), files.names(self.spark, self.path)
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.merge(df)

    def merge(
        self, df: DataFrame, load_id: str | None = None, covers: Collection = ()
    ) -> None:
        """Overwrite partitions with ``df``, which may be derived from this table.

        The write is idempotent per ``load_id``. Partitions listed in ``covers`` are cleared if
        ``df`` has no rows for them.
        """
        load_id = validate_path_segment(load_id or new_load_id())
        if self.swaps.has(load_id):
            self.swaps.complete()
            return
        staging_path = self._stage(df)
        replaced_dirs = {partition_folder(self.partition_by, value) for value in covers}
        replaced_dirs.update(files.names(self.spark, staging_path))
        self.swaps.commit(
            staging_path,
            load_id,
            replaced_dirs.intersection(files.names(self.spark, self.path)),
        )

    def revise(
        self,
        unchanged_df: DataFrame,
        old_df: DataFrame,
        new_df: DataFrame,
        load_id: str | None = None,
    ) -> None:
        """Replace the rows of ``old_df`` with ``new_df``, rewriting only partitions that differ.

        ``unchanged_df`` must contain all other stored rows of the partitions that either touches.
        """
        if not files.exists(self.spark, self.path):
            self.merge(new_df, load_id)
            return
        columns = self.schema.names
        partition_column = self.partition_by
        new_df = materialize(new_df.select(columns))
        old, new = partition_checksums(
            [old_df.select(columns), new_df], partition_column
        )
        if changed_partitions := [
            value for value in old | new if old.get(value) != new.get(value)
        ]:
            df = union_by_name([unchanged_df.select(columns), new_df])
            self.merge(
                filter_partitions(df, partition_column, changed_partitions),
                load_id,
                changed_partitions,
            )

    def upsert_by(
        self,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        updates_df: DataFrame,
        load_id: str | None = None,
    ) -> None:
        """Like ``upsert``, but supports updates that move a key to another partition."""
        updates_df, stored_df = (
            materialize(combine(updates_df.select(self.schema.names))),
            self.read(),
        )
        unchanged_df, old_df = (
            stored_df.join(updates_df, key, how) for how in ("left_anti", "left_semi")
        )
        self.revise(
            unchanged_df, old_df, combine(old_df.unionByName(updates_df)), load_id
        )

    def upsert(
        self,
        combine: Callable[[DataFrame], DataFrame],
        updates_df: DataFrame,
        load_id: str | None = None,
    ) -> None:
        """Upsert ``updates_df`` into the affected partitions.

        ``combine`` takes the union of the stored rows and the updates and returns one row per key.
        """
        stored_df = self.read_partitions(
            collect_partition_values(updates_df, self.partition_by)
        )
        self.merge(
            combine(stored_df.unionByName(updates_df.select(self.schema.names))),
            load_id,
        )

    def _stage(self, df: DataFrame) -> str:
        """Write ``df`` to a staging directory, finish any pending swap, and return the staging path."""
        df = df.select(self.schema.names)
        staging_path = self.swaps.new_stage()
        if self.partition_by:
            # Rebalancing avoids small files while still splitting a large partition across tasks.
            df = df.hint("rebalance", self.partition_by)
        df.write.parquet(staging_path, partitionBy=self.partition_by)
        self.swaps.complete()
        return staging_path


@dataclass(frozen=True)
class Warehouse:
    """The root directory where jobs store their tables and streaming checkpoints."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, layer: str, name: str) -> str:
        """Return the directory path of a table."""
        return (
            f"{self.root}/{validate_path_segment(layer)}/{validate_path_segment(name)}"
        )

    def log(
        self,
        layer: str,
        name: str,
        columns: str,
        day_column: str | None = None,
        format: str = "parquet",
        indexed: bool = False,
    ) -> AppendOnlyTable:
        """Return an append-only table, optionally partitioned by an additional date column."""
        return AppendOnlyTable(
            self.spark, self.path(layer, name), columns, day_column, format, indexed
        )

    def table(
        self, layer: str, name: str, schema: str, partition_by: str | None = None
    ) -> Table:
        """Return an overwritable table, optionally partitioned by one of its columns."""
        return Table(
            self.spark, self.path(layer, name), StructType.fromDDL(schema), partition_by
        )

    def write(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as an unpartitioned table, overwriting any existing one, and read it back."""
        table = Table(self.spark, self.path(layer, name), df.schema)
        table.replace(df)
        return table.read()
