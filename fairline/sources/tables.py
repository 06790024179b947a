"""Readers for source tables stored in a Parquet data directory."""

from pyspark.sql import DataFrame, SparkSession

from fairline.operators.skew import repartition_small_scan
from fairline.sources import files
from fairline.sources.schemas import SCHEMAS, SPLIT_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema, falling back to the ``<name>`` directory.

    Warehouse bronze tables keep their ``snapshot_date`` column to allow partition pruning.
    """
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        path = f"{data_dir}/{name}"
    return spark.read.schema(SCHEMAS[name]).parquet(path).drop("load_id")


def read_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze odds, with one nested row per event per run."""
    return read_table(spark, data_dir, "bookmaker_odds")


def read_odds_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze odds with enough partitions to parallelize expensive per-quote processing."""
    return repartition_small_scan(read_odds(spark, data_dir), "event_id", "snapshot_ts")


def read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze prediction markets, with one row per market per run."""
    return read_table(spark, data_dir, "prediction_markets")


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read bronze odds and bronze prediction markets."""
    return read_odds(spark, data_dir), read_markets(spark, data_dir)


def read_split_odds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four normalized bronze odds tables, keyed by name in parent-to-child order."""
    return {name: read_table(spark, data_dir, name) for name in SPLIT_TABLES}
