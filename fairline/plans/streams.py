"""Backfills of the streaming jobs, which are restarted for each input batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairline.functions.times import snapshot_date
from fairline.jobs.build import mart_table
from fairline.jobs.ingest import bronze
from fairline.models.competitions import title_lookup
from fairline.operators.ranking import union_by_name
from fairline.sources.feeds import MARKETS, ODDS, Feed
from fairline.sources.replay import split_by_arrival, replay
from fairline.sources.tables import read_markets, read_table
from fairline.sources.warehouse import AppendOnlyTable, Warehouse
from fairline.streaming import alerts, divergence, ticks


def _tick_batches(
    warehouse: Warehouse, data_dir: str
) -> dict[AppendOnlyTable, list[DataFrame]]:
    messages = read_table(warehouse.spark, data_dir, "market_ticks")
    return {ticks.tick_landing(warehouse): split_by_arrival(messages, "received_at")}


def _bronze_batches(
    warehouse: Warehouse, data_dir: str, feed: Feed
) -> dict[AppendOnlyTable, list[DataFrame]]:
    bronze_df = read_table(warehouse.spark, data_dir, feed.bronze_table)
    dated_df = bronze_df.withColumn("snapshot_date", snapshot_date())
    return {bronze(warehouse, feed): split_by_arrival(dated_df, "loaded_at")}


def _replay_ticks(
    spark: SparkSession, data_dir: str, *jobs: Callable[[Warehouse], None]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay(
        _tick_batches(warehouse, data_dir), *(partial(job, warehouse) for job in jobs)
    )
    return warehouse


def tick_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade feed into the trade and quarantine tables; return one row per message."""
    warehouse = _replay_ticks(spark, data_dir, ticks.ingest_ticks)
    ingested_df = union_by_name(
        [ticks.trade_table(warehouse).read(), ticks.tick_quarantine(warehouse).read()]
    )
    return ingested_df.select(
        "tick_id", "market_id", "tick_ts", "side", "price", "shares", "status"
    )


def tick_candles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly price candles per market from the trade stream."""
    warehouse = _replay_ticks(spark, data_dir, ticks.ingest_ticks, ticks.update_candles)
    return (
        ticks.candle_table(warehouse)
        .read()
        .drop("first_trade", "last_trade", "tick_date")
    )


def latest_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each market's last traded price from the trade stream."""
    warehouse = _replay_ticks(spark, data_dir, ticks.update_latest_prices)
    return ticks.latest_price_table(warehouse).read().drop("tick_date")


def price_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts on five-point price moves in the trade stream, with a six-hour cooldown."""
    warehouse = _replay_ticks(
        spark, data_dir, ticks.ingest_ticks, alerts.update_price_alerts
    )
    return alerts.price_alerts(warehouse)


def divergence_mart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the gold mart incrementally by streaming both bronze tables."""
    warehouse = Warehouse.scratch(spark)
    inputs = _bronze_batches(warehouse, data_dir, ODDS) | _bronze_batches(
        warehouse, data_dir, MARKETS
    )
    replay(inputs, partial(divergence.update_mart, warehouse))
    return mart_table(warehouse).read()


def live_divergence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each streamed title market trade with the streamed odds as of the trade time."""
    warehouse = Warehouse.scratch(spark)
    lookup = warehouse.write(
        "silver", "title_lookup", title_lookup(read_markets(spark, data_dir))
    )
    inputs = _tick_batches(warehouse, data_dir) | _bronze_batches(
        warehouse, data_dir, ODDS
    )
    replay(inputs, partial(divergence.update_live_divergence, warehouse, lookup))
    return divergence.live_divergence(warehouse)
