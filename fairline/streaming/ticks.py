"""Streaming jobs that build the trade, candle and latest price tables from the live trade feed."""

from functools import partial

from pyspark.sql import DataFrame

from fairline.models.trades import (
    filter_accepted_ticks,
    combine_candles,
    trades_to_candles,
    with_tick_status,
)
from fairline.operators.ranking import greatest_per_key
from fairline.session import run_concurrently
from fairline.sources.schemas import MARKET_TICKS_SCHEMA
from fairline.sources.warehouse import (
    AppendOnlyTable,
    Table,
    Warehouse,
    collect_partition_values,
)
from fairline.streaming.runner import run_available_now

VALIDATED_TICK_SCHEMA = f"{MARKET_TICKS_SCHEMA}, status STRING"

CANDLE_SCHEMA = """
    market_id BIGINT, hour_start TIMESTAMP_NTZ, open_price DOUBLE, high_price DOUBLE,
    low_price DOUBLE, close_price DOUBLE, trades BIGINT, shares DOUBLE, vwap DOUBLE,
    first_trade STRUCT<tick_ts: TIMESTAMP_NTZ, tick_id: BIGINT>,
    last_trade STRUCT<tick_ts: TIMESTAMP_NTZ, tick_id: BIGINT>, tick_date DATE
"""

LATEST_PRICE_SCHEMA = """
    market_id BIGINT, tick_id BIGINT, tick_ts TIMESTAMP_NTZ, side STRING, price DOUBLE,
    tick_date DATE
"""


def tick_landing(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the landing table for raw ticks."""
    return warehouse.log("landing", "market_ticks", MARKET_TICKS_SCHEMA)


def trade_table(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the table of valid, deduplicated trades."""
    return warehouse.log(
        "silver", "trades", VALIDATED_TICK_SCHEMA, "tick_date", indexed=True
    )


def tick_quarantine(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the table of deduplicated invalid ticks, with the rejection reason in ``status``."""
    return warehouse.log(
        "quarantine", "market_ticks", VALIDATED_TICK_SCHEMA, "tick_date", indexed=True
    )


def candle_table(warehouse: Warehouse) -> Table:
    """Return the table of hourly price candles per market."""
    return warehouse.table("gold", "hourly_candles", CANDLE_SCHEMA, "tick_date")


def latest_price_table(warehouse: Warehouse) -> Table:
    """Return the table of each market's latest trade.

    It is partitioned by trade date to avoid rewriting idle markets.
    """
    return warehouse.table("gold", "latest_prices", LATEST_PRICE_SCHEMA, "tick_date")


def append_unseen(table: AppendOnlyTable, ticks: DataFrame, load_id: str) -> None:
    """Deduplicate ticks by ``tick_id`` and append those not already in the table.

    A redelivered tick keeps its original trade time. However late it arrives, it only has to be
    checked against that day's partition, so no global set of ids is needed.
    """
    existing_df = table.read_days(collect_partition_values(ticks, "tick_date"))
    table.append(
        ticks.dropDuplicates(["tick_id"]).join(existing_df, "tick_id", "left_anti"),
        load_id,
    )


def ingest_ticks(warehouse: Warehouse) -> None:
    """Route newly landed ticks to the trade or quarantine table, dropping duplicates."""

    def process_batch(ticks: DataFrame, load_id: str) -> None:
        is_valid = ticks["status"] == "accepted"
        run_concurrently(
            warehouse.spark,
            partial(
                append_unseen, trade_table(warehouse), ticks.filter(is_valid), load_id
            ),
            partial(
                append_unseen,
                tick_quarantine(warehouse),
                ticks.filter(~is_valid),
                load_id,
            ),
        )

    ticks = with_tick_status(tick_landing(warehouse).stream())
    run_available_now(warehouse, "tick_ingest", ticks, process_batch)


def update_candles(warehouse: Warehouse) -> None:
    """Upsert newly ingested trades into the hourly candles, without rereading older trades."""
    table = candle_table(warehouse)
    candles_df = trades_to_candles(trade_table(warehouse).stream())
    run_available_now(
        warehouse, "hourly_candles", candles_df, partial(table.upsert, combine_candles)
    )


def update_latest_prices(warehouse: Warehouse) -> None:
    """Upsert newly landed trades into the latest price table.

    Duplicates do not change which trade is the latest, so this reads the raw feed and does not
    depend on ``ingest_ticks``.
    """
    table = latest_price_table(warehouse)
    trades_df = filter_accepted_ticks(tick_landing(warehouse).stream())
    select_latest = partial(
        greatest_per_key, keys=["market_id"], order=["tick_ts", "tick_id"]
    )
    run_available_now(
        warehouse,
        "latest_prices",
        trades_df,
        partial(table.upsert_by, "market_id", select_latest),
    )
